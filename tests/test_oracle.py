"""Every query stated in SQL equals DuckDB's answer on the same tables."""

import os

import pytest

import oracle
from epiboard.functions import dates_sql
from epiboard.operators import (case_quality_sql, cases_sql, decode_sql, delivery_sql,
                                offsets_sql, supply_sql)
from epiboard.plans import jobs
from epiboard.streaming import streams_sql

CASES = [
    (jobs.case_message_decode_job, decode_sql.CASE_REPORTS_SQL),
    (jobs.case_message_rejects_job, decode_sql.CASE_REJECTS_SQL),
    (jobs.supply_message_decode_job, decode_sql.SUPPLY_MOVEMENTS_SQL),
    (jobs.supply_message_rejects_job, decode_sql.SUPPLY_REJECTS_SQL),
    (jobs.province_rows_job, cases_sql.PROVINCE_ROWS_SQL),
    (jobs.city_rows_job, cases_sql.CITY_ROWS_SQL),
    (jobs.city_daily_job, cases_sql.CITY_DAILY_SQL),
    (jobs.province_daily_job, cases_sql.PROVINCE_DAILY_SQL),
    (jobs.imported_rows_job, cases_sql.IMPORTED_ROWS_SQL),
    (jobs.focus_city_daily_job, cases_sql.FOCUS_CITY_DAILY_SQL),
    (jobs.national_daily_job, cases_sql.NATIONAL_DAILY_SQL),
    (jobs.imported_daily_job, cases_sql.IMPORTED_DAILY_SQL),
    (jobs.imported_ranking_job, cases_sql.IMPORTED_RANKING_SQL),
    (jobs.national_history_job, cases_sql.NATIONAL_HISTORY_SQL),
    (jobs.latest_case_reports_job, cases_sql.LATEST_CASE_REPORTS_SQL),
    (jobs.replay_safe_national_daily_job, cases_sql.REPLAY_SAFE_NATIONAL_DAILY_SQL),
    (jobs.replay_safe_imported_daily_job, cases_sql.REPLAY_SAFE_IMPORTED_DAILY_SQL),
    (jobs.latest_day_job, cases_sql.LATEST_DAY_SQL),
    (jobs.latest_cities_job, cases_sql.LATEST_CITIES_SQL),
    (jobs.province_map_job, cases_sql.PROVINCE_MAP_SQL),
    (jobs.province_comparison_job, cases_sql.PROVINCE_COMPARISON_SQL),
    (jobs.recent_days_job, cases_sql.RECENT_DAYS_SQL),
    (jobs.imported_top10_job, cases_sql.IMPORTED_TOP10_SQL),
    (jobs.case_tables_withdrawal_job, cases_sql.CASE_TABLES_WITHDRAWAL_SQL),
    (jobs.formatted_time_job, case_quality_sql.FORMATTED_TIME_SQL),
    (jobs.parsed_dates_job, case_quality_sql.PARSED_DATES_SQL),
    (jobs.late_case_reports_job, case_quality_sql.LATE_CASE_REPORTS_SQL),
    (jobs.duplicate_case_messages_job, case_quality_sql.DUPLICATE_CASE_MESSAGES_SQL),
    (jobs.city_name_variants_job, case_quality_sql.CITY_NAME_VARIANTS_SQL),
    (jobs.province_city_reconciliation_job, case_quality_sql.PROVINCE_CITY_RECONCILIATION_SQL),
    (jobs.history_snapshot_overlap_job, case_quality_sql.HISTORY_SNAPSHOT_OVERLAP_SQL),
    (jobs.province_daily_increase_job, case_quality_sql.PROVINCE_DAILY_INCREASE_SQL),
    (jobs.signed_movements_job, supply_sql.SIGNED_MOVEMENTS_SQL),
    (jobs.supply_ledger_job, supply_sql.SUPPLY_LEDGER_SQL),
    (jobs.supply_ledger_as_of_job, supply_sql.SUPPLY_LEDGER_AS_OF_SQL),
    (jobs.supply_runway_job, supply_sql.SUPPLY_RUNWAY_SQL),
    (jobs.supply_stockouts_job, supply_sql.SUPPLY_STOCKOUTS_SQL),
    (jobs.supply_use_per_case_job, supply_sql.SUPPLY_USE_PER_CASE_SQL),
    (jobs.supply_kind_mix_daily_job, supply_sql.SUPPLY_KIND_MIX_DAILY_SQL),
    (jobs.supply_daily_stock_job, supply_sql.SUPPLY_DAILY_STOCK_SQL),
    (jobs.supply_heavy_items_job, supply_sql.SUPPLY_HEAVY_ITEMS_SQL),
    (jobs.resume_messages_job, offsets_sql.RESUME_MESSAGES_SQL),
    (jobs.consumer_lag_job, offsets_sql.CONSUMER_LAG_SQL),
    (jobs.log_offset_gaps_job, offsets_sql.LOG_OFFSET_GAPS_SQL),
    (jobs.ledger_delivery_audit_job, delivery_sql.LEDGER_DELIVERY_AUDIT_SQL),
    (jobs.supply_ledger_compaction_job, delivery_sql.SUPPLY_LEDGER_COMPACTION_SQL),
    (jobs.case_tables_refresh_job, streams_sql.CASE_TABLES_REFRESH_SQL),
    (jobs.national_revisions_job, streams_sql.NATIONAL_REVISIONS_SQL),
    (jobs.dashboard_history_job, streams_sql.DASHBOARD_HISTORY_SQL),
    (jobs.offset_ledger_job, streams_sql.OFFSET_LEDGER_SQL),
    (jobs.supply_ledger_refresh_job, streams_sql.SUPPLY_LEDGER_REFRESH_SQL),
    (jobs.supply_hourly_flow_job, streams_sql.SUPPLY_HOURLY_FLOW_SQL),
    (jobs.topic_archive_job, streams_sql.TOPIC_ARCHIVE_SQL),
    (jobs.crawl_calendar_job, dates_sql.CRAWL_CALENDAR_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    got = oracle.rows_of_spark(job(spark, tables))
    want = oracle.rows_of_sql(oracle.duck(tables), sql)
    assert got == want, oracle.diff(got, want)
