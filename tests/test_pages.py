"""Snapshot extraction equals a plain-Python statement of the same rules,
and published messages decode back to the records they came from."""

import os
from collections import Counter

import pytest

import pages_reference as ref
from helpers import topic_log
from epiboard.operators import decode, snapshots


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pages_match_reference(spark, data_root, folder):
    path = os.path.join(data_root, folder, "area_pages.parquet")
    pages = spark.read.parquet(path)
    rejects, provinces, cities = ref.records(
        [(r["page_id"], r["date_id"], r["html"]) for r in pages.collect()])
    assert Counter(tuple(r) for r in snapshots.snapshot_page_rejects(pages).collect()) == \
        Counter(rejects)
    assert Counter(tuple(r) for r in snapshots.province_snapshot_records(pages).collect()) == \
        Counter(provinces)
    assert Counter(tuple(r) for r in snapshots.city_snapshot_records(pages).collect()) == \
        Counter(cities)
    assert snapshots.case_feed_from_pages(pages).count() == len(provinces) + len(cities)


def test_publish_then_decode_round_trips(spark, sf001):
    pages = spark.read.parquet(os.path.join(sf001, "area_pages.parquet"))
    records = snapshots.case_feed_from_pages(pages)
    values = [r["value"] for r in snapshots.publish_case_messages(records).collect()]
    back = decode.decode_case_reports(topic_log(spark, values))
    cols = ["date_id", "province", "city", "location_id", "parent_id", "history_url",
            "current_confirmed", "confirmed", "confirmed_incr", "suspected", "cured", "dead"]
    assert Counter(tuple(r) for r in back.select(*cols).collect()) == \
        Counter(tuple(r) for r in records.select(*cols).collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_feed_and_backlog_match_reference(spark, data_root, folder):
    from pyspark.sql import functions as F
    tables = os.path.join(data_root, folder)
    pages = spark.read.parquet(os.path.join(tables, "area_pages.parquet"))
    docs = spark.read.parquet(os.path.join(tables, "history_docs.parquet"))
    log = spark.read.parquet(os.path.join(tables, "case_log.parquet"))
    _, provinces, _ = ref.records(
        [(r["page_id"], r["date_id"], r["html"]) for r in pages.collect()])
    doc_rows = [(r["url"], r["fetched_at"], r["body"]) for r in docs.collect()]
    got = Counter(tuple(r) for r in snapshots.history_feed(pages, docs).collect())
    history = ref.history_rows(provinces, doc_rows)
    assert got == Counter(history)
    snapshot_days = {(r[3], r[2]) for r in provinces if r[2] is not None}
    history_days = {(r[2], r[1]) for r in history if r[1] is not None}
    want = {province: ([], []) for province, _ in snapshot_days | history_days}
    for side, days in enumerate((snapshot_days - history_days, history_days - snapshot_days)):
        for province, day in sorted(days, key=lambda x: x[1]):
            want[province][side].append(day)
    coverage = snapshots.province_history_coverage(pages, docs).collect()
    assert len(coverage) == len(want)
    assert {r["province"]: (r["snapshot_only"], r["history_only"]) for r in coverage} == want
    log_urls = [r["history_url"] for r in decode.decode_case_reports(log)
                .filter(F.col("city").isNull() & F.col("history_url").isNotNull()).collect()]
    got = Counter(tuple(r) for r in snapshots.history_fetch_backlog(pages, log, docs).collect())
    assert got == Counter(ref.fetch_backlog(provinces, log_urls, doc_rows))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payload_spans_match_reference(spark, data_root, folder):
    pages = spark.read.parquet(os.path.join(data_root, folder, "area_pages.parquet"))
    want = []
    for r in pages.collect():
        scripts = [m.group(0) for m in ref.SCRIPT_RE.finditer(r["html"])]
        script = "\n".join(scripts) if scripts else None
        m = ref.PAYLOAD_RE.search(script) if script is not None else None
        want.append((r["page_id"], r["date_id"], script, m.group(0) if m else None))
    got = Counter(tuple(r) for r in snapshots.snapshot_payloads(pages).collect())
    assert got == Counter(want)


def test_shifted_dates(spark, sf001):
    import datetime as dt
    pages = spark.read.parquet(os.path.join(sf001, "area_pages.parquet"))
    got = {r["page_id"]: (r["shifted_at"], r["shifted_day"])
           for r in snapshots.shifted_dates(pages, -1).collect()}
    for r in pages.collect():
        day = dt.datetime.strptime(r["date_id"], "%Y%m%d") - dt.timedelta(days=1)
        assert got[r["page_id"]] == (r["fetched_at"] - dt.timedelta(days=1),
                                     day.strftime("%Y%m%d"))
