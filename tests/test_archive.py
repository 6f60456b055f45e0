"""The series rebuilt from archived pages, against a plain-Python statement of the rules."""

import datetime as dt
import os
import re

import pytest

import pages_reference as ref
from epiboard.operators.archive import national_series, province_series
from epiboard.plans.jobs import case_archive_rebuild_job

MEASURES = [0, 1, 3, 4, 5]  # of the six counts, all but the increase


def real_day(text):
    try:
        return bool(re.fullmatch("[0-9]{8}", text or "")) and bool(dt.datetime.strptime(text, "%Y%m%d"))
    except ValueError:
        return False


def plain_series(pages, docs):
    fetched = {page.page_id: page.fetched_at for page in pages}
    _, provinces, _ = ref.records([(page.page_id, page.date_id, page.html) for page in pages])
    best = {}

    def offer(province, day, order, source, counts):
        if province is not None and real_day(day) and (old := best.get((province, day), ((),)))[0] < order:
            best[province, day] = order, source, tuple(counts[n] for n in MEASURES)

    for page_id, pos, day, province, _, _, *counts in provinces:
        offer(province, day, (1, fetched[page_id].timestamp(), page_id, pos), "snapshot", counts)
    newest = {}
    for doc in docs:
        if ref.history_rows([(0, 0, "", "x", "", doc.url)], [(doc.url, doc.fetched_at, doc.body)]):
            newest[doc.url] = max(newest.get(doc.url, doc.fetched_at), doc.fetched_at)
    places = {}
    for url, day, province, location, *counts in ref.history_rows(provinces, [tuple(doc) for doc in docs]):
        pos = places[url, province, location] = places.get((url, province, location), 0) + 1
        offer(province, day, (0, newest[url].timestamp(), url, pos), "history", counts)
    days, rows = sorted({day for _, day in best}), set()
    for province in {province for province, _ in best}:
        last = None
        for day in days:
            if (province, day) in best:
                _, source, last = best[province, day]
                rows.add((province, day, source, *last))
            elif last:
                rows.add((province, day, "carried", *last))
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_series_of_the_tables(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    read = lambda name: spark.read.parquet(f"{tables}/{name}.parquet").collect()
    found = case_archive_rebuild_job(spark, tables).collect()
    want = plain_series(read("area_pages"), read("history_docs"))
    assert len(found) == len(want) and {tuple(row) for row in found} == want


SNAPSHOTS = "page_id long, pos int, date_id string, province string, fetched_at timestamp, " + ", ".join(
    f"{name} long" for name in ("current_confirmed", "confirmed", "suspected", "cured", "dead"))


def test_gaps_order_and_totals(spark):
    day = lambda n: dt.datetime(2022, 3, n)
    pages = spark.createDataFrame(
        [(1, 0, "20220301", "a", day(1), 1, 1, 1, 1, 1), (2, 0, "20220301", "a", day(2), 2, 2, 2, 2, 2),
         (9, 0, "20220301", "a", day(1), 3, 3, 3, 3, 3), (2, 1, "20220305", "b", day(2), 5, 5, 5, 5, 5),
         (3, 0, "20220230", "a", day(3), 7, 7, 7, 7, 7), (3, 1, "20220305", None, day(3), 8, 8, 8, 8, 8)], SNAPSHOTS)
    histories = spark.createDataFrame(
        [("u", 0, "20220301", "a", day(9), 9, 9, 9, 9, 9), ("u", 1, "20220303", "a", day(9), 4, 4, 4, 4, 4),
         ("u", 2, "20220303", "a", day(9), 6, 6, 6, 6, None)], SNAPSHOTS.replace("page_id long", "source_url string"))
    series = province_series(pages, histories)
    assert sorted((r.province, r.date_id, r.source, r.confirmed, r.dead) for r in series.collect()) == [
        ("a", "20220301", "snapshot", 2, 2), ("a", "20220303", "history", 6, None),
        ("a", "20220305", "carried", 6, None), ("b", "20220305", "snapshot", 5, 5)]
    assert {r.date_id: (r.confirmed, r.dead) for r in national_series(series).collect()} == {
        "20220301": (2, 2), "20220303": (6, None), "20220305": (11, 5)}
    assert province_series(pages.limit(0), histories.limit(0)).collect() == []
    again = province_series(pages.union(pages.filter("page_id = 2")), histories.union(histories))
    assert sorted(again.collect(), key=str) == sorted(series.collect(), key=str)
