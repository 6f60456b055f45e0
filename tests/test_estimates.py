"""Queries without an exact SQL statement: approximations within their error
bounds, the forecast against a least-squares fit, and drained streams against
the batch tables."""

import math
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from epiboard.functions.dates import parse_day
from epiboard.operators import case_quality, cases, supply
from epiboard.plans import case_tables as ct
from epiboard.plans import jobs


@pytest.fixture(scope="module")
def reports(spark, sf001):
    return jobs.case_reports(spark, sf001)


@pytest.fixture(scope="module")
def movements(spark, sf001):
    return jobs.supply_movements(spark, sf001)


def test_distinct_cities_within_five_percent(reports):
    est = {r["date_id"]: r["cities_estimate"]
           for r in case_quality.approx_distinct_cities_daily(reports).collect()}
    exact = defaultdict(set)
    for r in reports.filter("city is not null and date_id is not null").collect():
        exact[r["date_id"]].add((r["province"], r["city"]))
    assert set(est) == set(exact)
    for day, pairs in exact.items():
        assert abs(est[day] - len(pairs)) <= 0.05 * len(pairs)


def test_quantiles_within_one_percent_of_rank(movements):
    values = defaultdict(list)
    for r in movements.select("kind", "quantity").collect():
        values[r["kind"]].append(r["quantity"])
    for r in supply.supply_quantity_quantiles(movements).collect():
        qs = sorted(values[r["kind"]])
        n = len(qs)
        assert r["n"] == n
        for p, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(p * n)
            lo = qs.index(got) + 1
            hi = n - qs[::-1].index(got)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_items_share(movements):
    counts = Counter(r["item"] for r in movements.select("item").collect())
    total = sum(counts.values())
    got = {r["item"]: r["movements_estimate"]
           for r in supply.supply_heavy_items(movements, 0.05).collect()}
    for item, n in counts.items():
        if n > 0.05 * total:
            assert abs(got[item] - n) <= 0.01 * n
        if n < 0.04 * total:
            assert item not in got


def test_item_variants_match_plain_python(movements):
    texts = defaultdict(Counter)
    for r in movements.filter("item is not null").select("item").collect():
        texts[unicodedata.normalize("NFKC", r["item"]).strip()][r["item"]] += 1
    want = {c: (len(t), sum(t.values())) for c, t in texts.items() if len(t) > 1}
    got = {r["canonical"]: (r["variants"], r["movements"])
           for r in supply.supply_item_variants(movements).collect()}
    assert got == want


def test_forecast_matches_least_squares(reports):
    latest = cases.national_daily(reports).agg(F.max("date_id")).first()[0]
    snaps = (reports.filter(F.col("city").isNull() & F.col("history_url").isNotNull()
                            & F.col("province").isNotNull()
                            & parse_day(F.col("date_id")).isNotNull())
             .select("date_id", "province", "confirmed", "msg_time", "partition", "offset")
             .collect())
    kept = {}
    for r in snaps:
        key = (r["date_id"], r["province"])
        order = (r["msg_time"], r["partition"], r["offset"])
        if key not in kept or order > kept[key][0]:
            kept[key] = (order, r["confirmed"])
    by_province = defaultdict(list)
    import datetime as dt
    for (day, province), (_, confirmed) in kept.items():
        if day <= latest:
            x = (dt.datetime.strptime(day, "%Y%m%d").date() - dt.date(2022, 1, 1)).days
            by_province[province].append((x, confirmed))
    got = {r["province"]: r for r in case_quality.confirmed_forecast(reports).collect()}
    for province, pts in by_province.items():
        pts = sorted(pts)[-14:]
        if len(pts) < 2:
            assert province not in got
            continue
        xs, ys = np.array([p[0] for p in pts], float), np.array([p[1] for p in pts], float)
        slope, intercept = np.polyfit(xs, ys, 1)
        r = got[province]
        assert r["days"] == len(pts)
        assert math.isclose(r["slope"], slope, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(r["forecast"], intercept + slope * (xs.max() + 1), rel_tol=1e-6)


def test_trend_arrays_align_with_recent_days(reports):
    national = cases.national_daily(reports)
    trend = ct.national_trend(national).first()
    rows = sorted(ct.recent_days(national).collect(), key=lambda r: r["date_id"])
    assert trend["date_ids"] == [r["date_id"] for r in rows]
    assert trend["confirmed"] == [r["confirmed"] for r in rows]


def _without_stamp(df):
    return Counter(tuple(r) for r in df.drop("update_time").collect())


def test_drained_streams_equal_batch(spark, sf001, reports, movements):
    tables = ct.case_result_tables(reports)
    assert _without_stamp(jobs.case_views_stream_job(spark, sf001)) == \
        _without_stamp(tables["city_daily"])
    assert _without_stamp(jobs.national_daily_stream_job(spark, sf001)) == \
        _without_stamp(tables["national_daily"])
    imported = tables["imported_daily"].select("date_id", "province", "confirmed")
    assert _without_stamp(jobs.imported_daily_stream_job(spark, sf001)) == \
        _without_stamp(imported)
    assert _without_stamp(jobs.supply_ledger_stream_job(spark, sf001)) == \
        _without_stamp(supply.supply_ledger(movements))
    board = jobs.supply_board_job(spark, sf001)
    assert board.filter(~F.col("update_time").rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$")).count() == 0


def test_update_stamp_is_fixed_text(spark, movements):
    import datetime as dt
    now = dt.datetime(2022, 4, 1, 8, 30, 5, 999000, tzinfo=dt.timezone.utc)
    got = supply.update_time_stamp(supply.supply_ledger(movements), now, "Asia/Shanghai")
    assert {r["update_time"] for r in got.collect()} == {"2022-04-01 16:30:05"}
