"""Runnable jobs: each takes a session and the folder holding the input
tables (``case_log.parquet``, ``supply_log.parquet``, ``area_pages.parquet``,
``history_docs.parquet``, ``consumer_offsets.parquet``, ``ledger_batches.parquet``) and returns the
DataFrame its report consists of.

Jobs that keep tables current write them below the cluster's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiboard.functions.dates import calendar_over
from epiboard.operators import (archive, backfill, case_quality, cases, decode, delivery, elements, offsets,
                                 snapshots, supply, supply_planning)
from epiboard.operators.batch_ledgers import batch_ledgers
from epiboard.plans import case_tables as ct
from epiboard.plans.dashboard import chart_documents
from epiboard.plans.withdrawal import withdraw
from epiboard.session import run_dir, shared_dir
from epiboard.sources.folds import fold_batches, read_deltas, read_fold
from epiboard.sources.keyed_tables import merge_by_key, read_keyed
from epiboard.sources.logs import (read_consumer_offsets, read_history_docs,
                                   read_ledger_batches, read_pages, read_published,
                                   read_topic_log, read_topic_stream, segments_glob, table_path)
from epiboard.sources.sinks import path_exists, publish_json
from epiboard.streaming import (case_streams, dashboard_history, national_revisions, supply_streams,
                                topic_archive)


def case_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic_log(spark, table_path(tables_dir, "case_log"))


def supply_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic_log(spark, table_path(tables_dir, "supply_log"))


def case_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.decode_case_reports(case_log(spark, tables_dir))


def supply_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.decode_supply_movements(supply_log(spark, tables_dir))


# --- decoding -------------------------------------------------------------

def case_message_decode_job(spark, tables_dir):
    """Typed case reports: every decodable case-topic message as one row."""
    return case_reports(spark, tables_dir)


def case_message_rejects_job(spark, tables_dir):
    """Case messages that cannot be decoded, with the first reason that applies."""
    return decode.case_message_rejects(case_log(spark, tables_dir))


def supply_message_decode_job(spark, tables_dir):
    """Typed supply movements: item, kind and quantity of every decodable message."""
    return supply_movements(spark, tables_dir)


def supply_message_rejects_job(spark, tables_dir):
    """Supply messages that cannot be decoded, with the first reason that applies."""
    return decode.supply_message_rejects(supply_log(spark, tables_dir))


# --- case views and aggregates -------------------------------------------

def province_rows_job(spark, tables_dir):
    """Province-level reports (no city), snapshot and history alike."""
    return cases.province_rows(case_reports(spark, tables_dir))


def city_rows_job(spark, tables_dir):
    """City-level reports, pseudo-cities and empty names included."""
    return cases.city_rows(case_reports(spark, tables_dir))


def city_daily_job(spark, tables_dir):
    """City reports as day, province, city and the five counts, repeats kept."""
    return cases.city_daily(case_reports(spark, tables_dir))


def province_daily_job(spark, tables_dir):
    """Current province snapshots: province reports carrying a history URL."""
    return cases.province_daily(case_reports(spark, tables_dir))


def imported_rows_job(spark, tables_dir):
    """City reports of imported-case pseudo-cities."""
    return cases.imported_rows(case_reports(spark, tables_dir))


def focus_city_daily_job(spark, tables_dir):
    """City reports of the focus province, without cities still to be determined."""
    return cases.focus_city_daily(case_reports(spark, tables_dir))


def national_daily_job(spark, tables_dir):
    """National totals per day over all province reports; every message counts."""
    return cases.national_daily(case_reports(spark, tables_dir))


def imported_daily_job(spark, tables_dir):
    """Imported confirmed cases per day, parent area and province."""
    return cases.imported_daily(case_reports(spark, tables_dir))


def imported_ranking_job(spark, tables_dir):
    """All imported groups over all days, ranked by confirmed, largest first."""
    return ct.imported_ranking(cases.imported_daily(case_reports(spark, tables_dir)))


def national_history_job(spark, tables_dir):
    """National totals numbered in day order."""
    return ct.national_history(cases.national_daily(case_reports(spark, tables_dir)))


def latest_case_reports_job(spark, tables_dir):
    """The compacted store: the latest report per day, province and city.

    The reports are merged into a keyed table, which also keeps their message
    times, and read back from it.
    """
    keys, table = ["date_id", "province", "city"], f"{run_dir(spark, 'latest-reports')}/reports"
    reports = cases.latest_reports(case_reports(spark, tables_dir))
    merge_by_key(reports, table, keys, cases.LATEST_ORDER)
    return cases.latest_case_reports(read_keyed(spark, table, reports.schema))


def replay_safe_national_daily_job(spark, tables_dir):
    """National totals over the latest reports, unchanged by replays."""
    return cases.replay_safe_national_daily(case_reports(spark, tables_dir))


def replay_safe_imported_daily_job(spark, tables_dir):
    """Imported totals over the latest reports, unchanged by replays."""
    return cases.replay_safe_imported_daily(case_reports(spark, tables_dir))


# --- dashboard over the result tables -------------------------------------

def case_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The five result tables as the refresh job leaves them, computed in batch."""
    return ct.case_result_tables(case_reports(spark, tables_dir))


def latest_day_job(spark, tables_dir):
    """The newest day of the national table, which defines 'latest' for the dashboard."""
    return ct.latest_day(case_tables(spark, tables_dir)["national_daily"])


def latest_cities_job(spark, tables_dir):
    """All city rows of the latest national day."""
    t = case_tables(spark, tables_dir)
    return ct.latest_cities(t["city_daily"], t["national_daily"])


def province_map_job(spark, tables_dir):
    """Map view: active cases per province on the latest national day."""
    t = case_tables(spark, tables_dir)
    return ct.province_map(t["province_daily"], t["national_daily"])


def province_comparison_job(spark, tables_dir):
    """Provinces compared on the latest national day, one province left out."""
    t = case_tables(spark, tables_dir)
    return ct.province_comparison(t["province_daily"], t["national_daily"])


def recent_days_job(spark, tables_dir):
    """National rows of the thirty days up to the reporting time."""
    return ct.recent_days(case_tables(spark, tables_dir)["national_daily"])


def national_trend_job(spark, tables_dir):
    """The thirty-day national trend as one row of aligned arrays."""
    return ct.national_trend(case_tables(spark, tables_dir)["national_daily"])


def imported_top10_job(spark, tables_dir):
    """Top ten provinces by imported cases on the latest national day."""
    t = case_tables(spark, tables_dir)
    return ct.imported_top10(t["imported_daily"], t["national_daily"])


def focus_city_series_job(spark, tables_dir):
    """Focus-province cities of the latest day as one row of aligned arrays."""
    t = case_tables(spark, tables_dir)
    return ct.focus_city_series(t["focus_city_daily"], t["national_daily"])


def dashboard_export_job(spark, tables_dir):
    """The six JSON documents that the dashboard's charts load, one file for each chart."""
    documents = chart_documents(case_tables(spark, tables_dir),
                                supply.supply_ledger(supply_movements(spark, tables_dir))).coalesce(1).checkpoint()
    documents.write.partitionBy("chart").text(f"{run_dir(spark, 'dashboard')}/charts")
    return documents


def case_tables_withdrawal_job(spark, tables_dir, out=None):
    """Take December 2022's messages back out of the result tables; report what that changed.

    ``out`` names a lasting folder with the tables.
    """
    return withdraw(case_log(spark, tables_dir), f"{out or run_dir(spark, 'withdrawal')}/case_tables")


# --- case quality and trends ----------------------------------------------

def formatted_time_job(spark, tables_dir):
    """Message times as local day keys (Asia/Shanghai, yyyyMMdd)."""
    return case_quality.formatted_time(case_log(spark, tables_dir))


def parsed_dates_job(spark, tables_dir):
    """Distinct day keys with their strict calendar dates."""
    return case_quality.parsed_dates(case_reports(spark, tables_dir))


def late_case_reports_job(spark, tables_dir):
    """Reports older than a day already seen earlier in their topic partition."""
    return case_quality.late_case_reports(case_reports(spark, tables_dir))


def duplicate_case_messages_job(spark, tables_dir):
    """Message texts sent more than once, with their first occurrence."""
    return case_quality.duplicate_case_messages(case_log(spark, tables_dir))


def city_name_variants_job(spark, tables_dir):
    """City names that differ only by surrounding white space."""
    return case_quality.city_name_variants(case_reports(spark, tables_dir))


def province_city_reconciliation_job(spark, tables_dir):
    """Province confirmed counts against the sum over their cities."""
    return case_quality.province_city_reconciliation(case_reports(spark, tables_dir))


def history_snapshot_overlap_job(spark, tables_dir):
    """Days counted both from a snapshot and from history."""
    return case_quality.history_snapshot_overlap(case_reports(spark, tables_dir))


def province_daily_increase_job(spark, tables_dir):
    """Day-over-day change of confirmed, cured and dead per province."""
    return case_quality.province_daily_increase(case_reports(spark, tables_dir))


def approx_distinct_cities_daily_job(spark, tables_dir):
    """Estimated distinct cities per day (HyperLogLog++, 1% error)."""
    return case_quality.approx_distinct_cities_daily(case_reports(spark, tables_dir))


def confirmed_forecast_job(spark, tables_dir):
    """Next-day confirmed per province from a 14-day least-squares line."""
    return case_quality.confirmed_forecast(case_reports(spark, tables_dir))


# --- supply ledger ---------------------------------------------------------

def signed_movements_job(spark, tables_dir):
    """Each movement spread into its kind's ledger column and the stock change."""
    return supply.signed_movements(supply_movements(spark, tables_dir)).drop("msg_time")


def supply_ledger_job(spark, tables_dir):
    """Per-item ledger totals over all movements."""
    return supply.supply_ledger(supply_movements(spark, tables_dir))


def supply_ledger_as_of_job(spark, tables_dir):
    """Per-item ledger as it stood on 2022-07-01 00:00 UTC."""
    return supply.supply_ledger_as_of(supply_movements(spark, tables_dir))


def supply_runway_job(spark, tables_dir):
    """How many days each relief item's stock lasts at its recent outflow."""
    return supply.supply_runway(supply_movements(spark, tables_dir))


def supply_stockouts_job(spark, tables_dir):
    """When each relief item was out of stock, for how long and how much was short."""
    return supply.supply_stockouts(supply_movements(spark, tables_dir))


def supply_use_per_case_job(spark, tables_dir):
    """Each relief item's daily consumption and demand for each active case."""
    return supply_planning.supply_use_per_case(supply_movements(spark, tables_dir), case_reports(spark, tables_dir))


def update_time_stamp_job(spark, tables_dir):
    """Ledger rows stamped with the write time as text."""
    return supply.update_time_stamp(supply.supply_ledger(supply_movements(spark, tables_dir)))


def supply_kind_mix_daily_job(spark, tables_dir):
    """Movements and quantity per UTC day and kind."""
    return supply.supply_kind_mix_daily(supply_movements(spark, tables_dir))


def supply_daily_stock_job(spark, tables_dir):
    """Per-item daily stock change and the running stock after each day."""
    return supply.supply_daily_stock(supply_movements(spark, tables_dir))


def supply_quantity_quantiles_job(spark, tables_dir):
    """Approximate 50th, 90th and 99th percentiles of quantity per kind."""
    return supply.supply_quantity_quantiles(supply_movements(spark, tables_dir))


def supply_heavy_items_job(spark, tables_dir):
    """Items carrying more than 5% of all movements."""
    return supply.supply_heavy_items(supply_movements(spark, tables_dir))


def supply_item_variants_job(spark, tables_dir):
    """Item names written in more than one way (white space, width)."""
    return supply.supply_item_variants(supply_movements(spark, tables_dir))


# --- consumer positions ----------------------------------------------------

def consumer_offsets(spark, tables_dir):
    return read_consumer_offsets(spark, table_path(tables_dir, "consumer_offsets"))


def both_logs(spark, tables_dir):
    return case_log(spark, tables_dir).unionByName(supply_log(spark, tables_dir))


def resume_messages_job(spark, tables_dir):
    """Supply messages from the default group's stored positions on."""
    return offsets.resume_messages(supply_log(spark, tables_dir),
                                   consumer_offsets(spark, tables_dir))


def consumer_lag_job(spark, tables_dir):
    """How far each stored position lags behind its partition's end."""
    return offsets.consumer_lag(both_logs(spark, tables_dir), consumer_offsets(spark, tables_dir))


def log_offset_gaps_job(spark, tables_dir):
    """Holes in each topic partition's offset sequence."""
    return offsets.log_offset_gaps(both_logs(spark, tables_dir))


def ledger_delivery_audit_job(spark, tables_dir):
    """Supply messages that the ledger's batches never or repeatedly counted."""
    return delivery.ledger_delivery_audit(
        supply_log(spark, tables_dir),
        read_ledger_batches(spark, table_path(tables_dir, "ledger_batches")))


def supply_ledger_compaction_job(spark, tables_dir, out=None):
    """Fold the ledgers of all committed batches into one; report batches and rows.

    ``out`` names a lasting folder, in which a later run folds only batches that were open before.
    """
    out = out or run_dir(spark, "ledger-folds")
    batches = read_ledger_batches(spark, table_path(tables_dir, "ledger_batches"))
    committed = delivery.committed_ranges(batches).select("batch_id").distinct()
    deltas, folds, schema = f"{out}/batches", f"{out}/folds", supply_streams.LEDGER_TOTALS
    # Batches are small and many, so they share files instead of having a folder each.
    batch_ledgers(supply_log(spark, tables_dir), batches).write.mode("overwrite").parquet(deltas)
    fold_batches(spark, deltas, folds, schema, committed, ["item"])
    rows, held = read_fold(spark, folds, schema)
    before = read_deltas(spark, deltas, schema).join(held, "batch_id").agg(F.count(F.lit(1)).alias("rows_before"))
    totals = rows.agg(F.count(F.lit(1)).alias("rows_after"), *[
        F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in supply.LEDGER_COLUMNS])
    # Three tables of one row.
    return held.agg(F.count(F.lit(1)).alias("batches")).crossJoin(before).crossJoin(totals)


# --- snapshot pages and histories ------------------------------------------

def area_pages(spark, tables_dir):
    return read_pages(spark, table_path(tables_dir, "area_pages"))


def history_docs(spark, tables_dir):
    return read_history_docs(spark, table_path(tables_dir, "history_docs"))


def snapshot_payloads_job(spark, tables_dir):
    """The payload script and JSON span cut out of each crawled page."""
    return snapshots.snapshot_payloads(area_pages(spark, tables_dir))


def snapshot_page_rejects_job(spark, tables_dir):
    """Crawled pages that yield no records, with the reason."""
    return snapshots.snapshot_page_rejects(area_pages(spark, tables_dir))


def province_snapshot_records_job(spark, tables_dir):
    """One record per province of every accepted page."""
    return snapshots.province_snapshot_records(area_pages(spark, tables_dir))


def city_snapshot_records_job(spark, tables_dir):
    """One record per city of every accepted page."""
    return snapshots.city_snapshot_records(area_pages(spark, tables_dir))


def case_feed_from_pages_job(spark, tables_dir):
    """Flatten accepted pages, quarantine the rest and publish every record.

    Pages are parsed once and checkpointed; rejected pages and the published
    messages land under the shared folder; the flattened records are returned.
    """
    shared_dir(spark)
    out = run_dir(spark, "case-feed")
    parsed = snapshots.parsed_pages(area_pages(spark, tables_dir)).select(
        "page_id", "date_id", "reason", "_pv").checkpoint()
    snapshots.rejects_of(parsed).write.mode("overwrite").parquet(f"{out}/rejects")
    records = snapshots.case_feed_of(parsed)
    publish_json(snapshots.publish_case_messages(records), f"{out}/city_data")
    return records


def publish_case_messages_job(spark, tables_dir):
    """Page records encoded as case-topic JSON messages and published."""
    shared_dir(spark)
    messages = snapshots.publish_case_messages(
        snapshots.case_feed_from_pages(area_pages(spark, tables_dir))).checkpoint()
    publish_json(messages, f"{run_dir(spark, 'case-messages')}/city_data")
    return messages


def history_feed_job(spark, tables_dir):
    """Expand referred histories into province records and publish them."""
    shared_dir(spark)
    rows = snapshots.history_feed(area_pages(spark, tables_dir),
                                  history_docs(spark, tables_dir)).checkpoint()
    publish_json(snapshots.history_messages(rows), f"{run_dir(spark, 'history-feed')}/city_data")
    return rows


def history_fetch_backlog_job(spark, tables_dir):
    """Referred history URLs without a usable fetched document."""
    return snapshots.history_fetch_backlog(area_pages(spark, tables_dir),
                                           case_log(spark, tables_dir),
                                           history_docs(spark, tables_dir))


def province_history_coverage_job(spark, tables_dir):
    """Per province, snapshot days missing from its history and the other way round."""
    return snapshots.province_history_coverage(area_pages(spark, tables_dir),
                                               history_docs(spark, tables_dir))


def case_archive_rebuild_job(spark, tables_dir):
    """Rebuild the province series and the national totals from archived pages and histories.

    Pages are parsed once. Rejected ones, the series and the totals are written below the
    shared folder, and the series is returned.
    """
    shared_dir(spark)
    out = run_dir(spark, "archive")
    without_cities = F.transform("_pv", lambda x: F.struct(x["p"].dropFields("cities").alias("p")))
    parsed = snapshots.parsed_pages(area_pages(spark, tables_dir)).select(
        "page_id", "date_id", "fetched_at", "reason", without_cities.alias("_pv")).checkpoint()
    snapshots.rejects_of(parsed).write.parquet(f"{out}/rejects")
    provinces = snapshots.province_records_of(parsed, "fetched_at")
    archive.province_series(provinces, snapshots.history_records(provinces, history_docs(spark, tables_dir))
                            ).write.parquet(f"{out}/province_series")
    series = spark.read.parquet(f"{out}/province_series")
    archive.national_series(series).write.parquet(f"{out}/national_series")
    return series


def case_topic_backfill_job(spark, tables_dir, out=None):
    """Publish the page and history records that the case topic lacks; return what was sent.

    ``out`` names a lasting folder: what a run stopped halfway has sent into it counts as being
    on the topic, so the next run sends only the rest. Rejected pages are kept there, too.
    """
    shared_dir(spark)
    out = out or run_dir(spark, "case-backfill")
    parsed = snapshots.parsed_pages(area_pages(spark, tables_dir)).select(
        "page_id", "date_id", "fetched_at", "reason", "_pv").checkpoint()
    merge_by_key(snapshots.rejects_of(parsed), f"{out}/rejects", ["page_id"], ["date_id"])
    topic = case_log(spark, tables_dir)
    if path_exists(spark, f"{out}/city_data"):
        topic = topic.unionByName(read_published(spark, f"{out}/city_data", offsets.CASE_TOPIC))
    messages = backfill.missing_messages(parsed, history_docs(spark, tables_dir),
                                         decode.decode_case_reports(topic)).checkpoint()
    publish_json(messages, f"{out}/city_data")
    return messages


def crawl_calendar_job(spark, tables_dir):
    """Calendar attributes of every day from the first to the last crawl day."""
    return calendar_over(area_pages(spark, tables_dir), "date_id")


def shifted_dates_job(spark, tables_dir):
    """Crawl days and fetch times moved back one calendar day."""
    return snapshots.shifted_dates(area_pages(spark, tables_dir))


# --- HTML elements -----------------------------------------------------------

def page_elements(spark, tables_dir, *more):
    """The columns that selectors read, and ``more``, of every page's elements."""
    return elements.page_element_table(area_pages(spark, tables_dir),
                                       (*elements.MATCHED, *more))


def shared_page_elements(spark, tables_dir, *more):
    """``page_elements``, checkpointed for selections that read it in several branches.

    Without the checkpoint each branch would parse every page again.
    """
    shared_dir(spark)
    return page_elements(spark, tables_dir, *more).checkpoint()


def page_element_table_job(spark, tables_dir):
    """Parse every page once and write the element table for later selections."""
    path = f"{run_dir(spark, 'page-elements')}/elements"
    elements.page_element_table(area_pages(spark, tables_dir)).write.parquet(path)
    return spark.read.schema(elements.ELEMENT_SCHEMA).parquet(path)


def page_titles_job(spark, tables_dir):
    """Title text of every page."""
    return elements.page_titles(page_elements(spark, tables_dir, "text"))


def find_elements_job(spark, tables_dir):
    """Elements matching a simple selector (default .top)."""
    return elements.find_elements(page_elements(spark, tables_dir))


def pick_element_job(spark, tables_dir):
    """Per page, the last element with a src attribute."""
    return elements.pick_element(page_elements(spark, tables_dir))


def element_fields_job(spark, tables_dir):
    """Id, class, alt attribute, attributes and text of every img element."""
    return elements.element_fields(page_elements(spark, tables_dir, "text", "outer_html"))


def selection_text_job(spark, tables_dir):
    """Per page, the joined text of the list items inside div.wide."""
    return elements.selection_text(shared_page_elements(spark, tables_dir, "end_pos", "text"))


def find_compound_job(spark, tables_dir):
    """Elements matching a compound selector (default li.x)."""
    return elements.find_compound(page_elements(spark, tables_dir))


def descendants_job(spark, tables_dir):
    """List items anywhere inside a div.wide element."""
    return elements.descendants(shared_page_elements(spark, tables_dir, "end_pos"))


def children_job(spark, tables_dir):
    """Direct children of div.wide elements."""
    return elements.children(shared_page_elements(spark, tables_dir, "parent_pos"))


def element_depths_job(spark, tables_dir):
    """Depth and root-to-element tag path of every element."""
    return elements.element_depths(area_pages(spark, tables_dir))


# --- streams run over the whole log ----------------------------------------
#
# Each job starts its queries on a fresh folder below the shared folder,
# lets them drain every segment present (``availableNow``), and reads the
# tables back. Deployed, the same ``start_*`` functions run with their
# default triggers on a fixed folder, and restarts resume from the
# checkpoints kept there.

AVAILABLE_NOW = {"availableNow": True}


def _await(queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name} failed: {q.exception()}")


def _case_stream(spark, tables_dir):
    return read_topic_stream(spark, segments_glob(tables_dir, "case_log"))


def _supply_stream(spark, tables_dir):
    return read_topic_stream(spark, segments_glob(tables_dir, "supply_log"))


def refresh_case_tables(spark: SparkSession, tables_dir: str, out: str,
                        trigger: dict = AVAILABLE_NOW) -> dict[str, DataFrame]:
    """Run the single refresh query into ``out`` and return the five tables."""
    _await([case_streams.start_case_refresh(_case_stream(spark, tables_dir), out,
                                            f"{out}/_checkpoints/refresh", trigger)])
    return case_streams.read_case_tables(spark, out)


def case_tables_refresh_job(spark, tables_dir, out=None):
    """Keep all five case tables current; report each table's rows and confirmed total.

    ``out`` names a lasting folder, in which a later run reads only new messages.
    """
    tables = refresh_case_tables(spark, tables_dir, out or run_dir(spark, "case-tables"))
    return case_streams.table_summary(tables)


def case_views_stream_job(spark, tables_dir):
    """The city detail table as the detail-table stream leaves it."""
    out = run_dir(spark, "case-views")
    _await([case_streams.start_case_views(_case_stream(spark, tables_dir), out,
                                          f"{out}/_checkpoints/views", AVAILABLE_NOW)])
    return case_streams.read_detail_table(spark, out, "city_daily")


def national_daily_stream_job(spark, tables_dir):
    """Running national totals as the streaming aggregate leaves them."""
    out = run_dir(spark, "national-daily")
    _await([case_streams.start_national_daily(_case_stream(spark, tables_dir), out,
                                              f"{out}/_checkpoints/national", AVAILABLE_NOW)])
    return case_streams.read_national_daily(spark, out)


def national_revisions_job(spark, tables_dir, out=None):
    """How later crawls and late reports revised each day's national totals.

    ``out`` names a lasting folder, in which a later run reads only new messages.
    """
    out = out or run_dir(spark, "national-revisions")
    _await([national_revisions.start_national_revisions(
        _case_stream(spark, tables_dir), out, f"{out}/_checkpoints/revisions", AVAILABLE_NOW)])
    return national_revisions.read_revisions(spark, out)


def dashboard_history_job(spark, tables_dir, out=None):
    """What the dashboard showed at the end of each day on which reports arrived.

    ``out`` names a lasting folder, in which a later run reads only new messages.
    """
    out = out or run_dir(spark, "dashboard-history")
    _await([dashboard_history.start_dashboard_history(
        _case_stream(spark, tables_dir), out, f"{out}/_checkpoints/history", AVAILABLE_NOW)])
    return dashboard_history.read_dashboard_history(spark, out)


def imported_daily_stream_job(spark, tables_dir):
    """Running imported totals per day and province from the stream."""
    out = run_dir(spark, "imported-daily")
    _await([case_streams.start_imported_daily(_case_stream(spark, tables_dir), out,
                                              f"{out}/_checkpoints/imported", AVAILABLE_NOW)])
    return case_streams.read_imported_daily(spark, out).select(
        "date_id", "province", "confirmed", "update_time")


def run_supply_ledger(spark, tables_dir, out, group_id=offsets.DEFAULT_GROUP,
                      trigger: dict = AVAILABLE_NOW) -> None:
    _await([supply_streams.start_supply_ledger(_supply_stream(spark, tables_dir), out,
                                               f"{out}/_checkpoints/ledger", group_id,
                                               trigger)])


def supply_ledger_stream_job(spark, tables_dir):
    """The per-item ledger as the ledger stream leaves it."""
    out = run_dir(spark, "supply-ledger")
    run_supply_ledger(spark, tables_dir, out)
    return supply_streams.read_ledger(spark, out)


def offset_ledger_job(spark, tables_dir):
    """Next offsets per partition that the ledger stream stored after its results."""
    out = run_dir(spark, "offset-ledger")
    run_supply_ledger(spark, tables_dir, out)
    return supply_streams.read_offsets(spark, out)


def supply_board_job(spark, tables_dir):
    """The ledger under its display labels, with the last-change time."""
    out = run_dir(spark, "supply-board")
    run_supply_ledger(spark, tables_dir, out)
    return supply.supply_board(supply_streams.read_ledger(spark, out))


def supply_ledger_refresh_job(spark, tables_dir, group_id=offsets.DEFAULT_GROUP, out=None):
    """Resume a group, fold what it reads into the ledger, then store its positions.

    ``out`` names a lasting folder: a later run in it reads only new messages. By
    default each run has a folder of its own.
    """
    out = out or run_dir(spark, "ledger-refresh")
    stored = consumer_offsets(spark, tables_dir)
    _await([supply_streams.start_resumed_ledger(
        _supply_stream(spark, tables_dir), stored, out, f"{out}/_checkpoints/ledger",
        group_id, trigger=AVAILABLE_NOW)])
    positions = supply_streams.current_positions(stored, supply_streams.read_offsets(spark, out))
    positions.write.mode("overwrite").parquet(f"{out}/consumer_offsets")
    return supply_streams.read_ledger(spark, out).drop("update_time")


def supply_hourly_flow_job(spark, tables_dir):
    """Per-item supply flow per hour of message time, late messages included."""
    out = run_dir(spark, "hourly-flow")
    _await([supply_streams.start_hourly_flow(_supply_stream(spark, tables_dir), out,
                                             f"{out}/_checkpoints/flow", AVAILABLE_NOW)])
    return supply_streams.read_hourly_flow(spark, out)


def topic_archive_job(spark, tables_dir, start="earliest", out=None):
    """Archive both topics' messages; report what each day brought.

    ``out`` names a lasting folder, in which a later run archives only new messages. A new
    archive begins with the first message kept or, if ``start`` is ``latest``, after the last.
    """
    out = out or run_dir(spark, "topic-archive")
    if start == "latest":
        topic_archive.begin_at_end(both_logs(spark, tables_dir), f"{out}/archive")
    both = _case_stream(spark, tables_dir).unionByName(_supply_stream(spark, tables_dir))
    _await([topic_archive.start_topic_archive(both, f"{out}/archive", f"{out}/_checkpoints/archive",
                                              AVAILABLE_NOW)])
    return topic_archive.archive_summary(topic_archive.read_archive(spark, f"{out}/archive"))
