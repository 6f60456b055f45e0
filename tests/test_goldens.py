"""Hand-worked cases: small made-up inputs whose results follow from the rules."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from helpers import pages, rows, topic_log
from epiboard.functions.dates import calendar_dimension
from epiboard.operators import cases, decode, snapshots, supply
from epiboard.plans import case_tables as ct

# A made-up snapshot for one day: three provinces, five cities, one quoted count.
SNAPSHOT = [
    {"provinceShortName": "浙江", "locationId": 330000,
     "statisticsData": "https://example.invalid/zj", "currentConfirmedCount": 15,
     "confirmedCount": 130, "suspectedCount": 2, "curedCount": 114, "deadCount": 1,
     "cities": [
         {"cityName": "杭州", "currentConfirmedCount": 10, "confirmedCount": 100,
          "curedCount": 89, "deadCount": 1},
         {"cityName": "境外输入", "currentConfirmedCount": 5, "confirmedCount": 25,
          "suspectedCount": 2, "curedCount": 20},
         {"cityName": "待明确地区", "confirmedCount": 5, "curedCount": 5}]},
    {"provinceShortName": "上海", "locationId": 310000,
     "statisticsData": "https://example.invalid/sh", "currentConfirmedCount": 20,
     "confirmedCount": 70, "curedCount": 50,
     "cities": [
         {"cityName": "境外输入", "currentConfirmedCount": 20, "confirmedCount": 40,
          "curedCount": 20},
         {"cityName": "境外输入人员", "confirmedCount": "30", "curedCount": 30}]},
    {"provinceShortName": "香港", "locationId": 810000,
     "statisticsData": "https://example.invalid/hk", "currentConfirmedCount": 100,
     "confirmedCount": 500, "curedCount": 380, "deadCount": 20, "cities": []},
]


def snapshot_page(payload=SNAPSHOT):
    body = json.dumps(payload, ensure_ascii=False)
    return (f'<script id="other">x=[0]</script><script id="getAreaStat">try{{w={body}}}'
            f'catch(e){{}}</script>')


@pytest.fixture
def feed(spark):
    return snapshots.case_feed_from_pages(pages(spark, [snapshot_page()]))


@pytest.fixture
def reports(spark, feed):
    messages = [r["value"] for r in snapshots.publish_case_messages(feed).collect()]
    return decode.decode_case_reports(topic_log(spark, messages))


def test_snapshot_flattens_to_provinces_and_cities(spark, feed):
    page = pages(spark, [snapshot_page()])
    assert snapshots.province_snapshot_records(page).count() == 3
    assert snapshots.city_snapshot_records(page).count() == 5
    assert feed.count() == 8
    hz = feed.filter(F.col("city") == "杭州").first()
    assert hz["parent_id"] == "330000" and hz["history_url"] is None


def test_case_views(reports):
    assert cases.city_daily(reports).count() == 5
    assert cases.province_daily(reports).count() == 3
    assert rows(cases.focus_city_daily(reports), "city") == [("境外输入",), ("杭州",)]


def test_national_sums_and_double_feed(spark, reports):
    n = cases.national_daily(reports).first()
    assert [n[m] for m in ct.MEASURES] == [135, 700, 2, 544, 21]
    twice = cases.national_daily(reports.unionByName(reports)).first()
    assert twice["confirmed"] == 1400
    safe = cases.replay_safe_national_daily(reports.unionByName(reports)).first()
    assert safe["confirmed"] == 700


def test_dashboard_views(reports):
    t = ct.case_result_tables(reports)
    top = ct.imported_top10(t["imported_daily"], t["national_daily"])
    assert rows(top, "rank", "name", "value") == [(1, "上海", 70), (2, "浙江", 25)]
    assert rows(ct.province_map(t["province_daily"], t["national_daily"]), "name", "value") == \
        sorted([("浙江", 15), ("上海", 20), ("香港", 100)])
    assert rows(ct.province_comparison(t["province_daily"], t["national_daily"]),
                "province") == [("上海",), ("浙江",)]
    s = ct.focus_city_series(t["focus_city_daily"], t["national_daily"]).collect()
    assert len(s) == 1 and s[0]["cities"] == ["境外输入", "杭州"] and s[0]["confirmed"] == [25, 100]


def test_history_rows_feed_national_only(spark, reports):
    # A made-up history document for one province, as province messages.
    hist = [{"dateId": 20220302, "confirmedCount": 105, "provinceShortName": "浙江"},
            {"dateId": 20220303, "confirmedCount": 110, "provinceShortName": "浙江"}]
    extra = decode.decode_case_reports(topic_log(
        spark, [json.dumps(h, ensure_ascii=False) for h in hist], partition=1))
    allr = reports.unionByName(extra)
    assert cases.national_daily(allr).count() == 3
    assert cases.province_daily(allr).count() == 3
    national = cases.national_daily(allr)
    noon = ct.national_trend(national, dt.datetime(2022, 4, 1, 12, tzinfo=dt.timezone.utc))
    assert noon.first()["confirmed"] == [110, 700]
    midnight = ct.national_trend(national, dt.datetime(2022, 4, 1, 0, tzinfo=dt.timezone.utc))
    assert midnight.first()["confirmed"] == [105, 110, 700]


# Made-up supply movements; the first is the shape the producer documents.
MOVES = ['{"count":289,"from":"下拨","name":"N95口罩/个"}',
         '{"count":40,"from":"采购","name":"N95口罩/个"}',
         '{"count":-7,"from":"消耗","name":"护目镜/副"}',
         '{"count":-20,"from":"采购","name":"护目镜/副"}',
         '{"count":10,"from":"捐赠","name":"N95口罩/个"}',
         '{"count":30,"from":"消耗","name":"N95口罩/个"}',
         '{"count":5,"from":"需求","name":"N95口罩/个"}']

LEDGER = [("N95口罩/个", 40, 289, 10, -30, -5, 304), ("护目镜/副", -20, 0, 0, 7, 0, -13)]


def test_supply_ledger(spark):
    log = topic_log(spark, MOVES, topic="item_data")
    ledger = supply.supply_ledger(decode.decode_supply_movements(log))
    assert rows(ledger, "item", *supply.LEDGER_COLUMNS) == LEDGER


def test_supply_board_labels(spark):
    log = topic_log(spark, MOVES, topic="item_data")
    ledger = supply.supply_ledger(decode.decode_supply_movements(log)).withColumn(
        "update_time", F.lit(dt.datetime(2022, 4, 1, 8, 30, 5)))
    board = supply.supply_board(ledger)
    assert board.columns == ["name", "cg", "xb", "jz", "xh", "xq", "kc", "update_time"]
    assert {r["update_time"] for r in board.collect()} == {"2022-04-01 08:30:05"}


def test_reject_reasons(spark):
    # Made-up broken messages, one per reason.
    case_values = [None, "", "  ", "{bad", "[]", "42", '{"confirmedCount":"x"}',
                   '{"confirmedCount":1.5}', '{"cityName":"","confirmedCount":"-7"}']
    log = topic_log(spark, case_values)
    got = rows(decode.case_message_rejects(log), "offset", "reason")
    assert got == [(0, "null"), (1, "empty"), (2, "empty"), (3, "malformed"),
                   (4, "not_object"), (5, "not_object"), (6, "bad_count"), (7, "bad_count")]
    ok = decode.decode_case_reports(log).first()
    assert ok["city"] == "" and ok["confirmed"] == -7
    supply_values = ['{"count":1,"from":"调拨","name":"x"}', '{"count":"12.0","from":"采购"}',
                     '{"count":12.0,"from":"采购"}', '{"from":" 采购","name":"x"}']
    slog = topic_log(spark, supply_values, topic="item_data")
    assert rows(decode.supply_message_rejects(slog), "offset", "reason") == [
        (0, "bad_kind"), (1, "bad_count"), (3, "bad_kind")]
    assert rows(decode.decode_supply_movements(slog), "quantity") == [(12,)]


def test_big_counts_do_not_wrap(spark):
    log = topic_log(spark, ['{"count":2000000000,"from":"采购","name":"x"}'] * 2,
                    topic="item_data")
    assert supply.supply_ledger(decode.decode_supply_movements(log)).first()["stock"] == 4000000000


def test_page_without_script_is_rejected(spark):
    got = snapshots.snapshot_page_rejects(pages(spark, ["<p>nothing</p>", ""]))
    assert rows(got, "page_id", "reason") == [(1, "no_script"), (2, "empty")]


def test_national_ahead_of_other_tables(spark, reports):
    t = ct.case_result_tables(reports)
    ahead = t["national_daily"].withColumn("date_id", F.lit("20220402"))
    assert ct.latest_cities(t["city_daily"], ahead).count() == 0
    assert ct.province_map(t["province_daily"], ahead).count() == 0
    assert ct.province_comparison(t["province_daily"], ahead).count() == 0
    assert ct.imported_top10(t["imported_daily"], ahead).count() == 0
    s = ct.focus_city_series(t["focus_city_daily"], ahead).collect()
    assert len(s) == 1 and s[0]["cities"] == [] and s[0]["date_id"] is None
    empty = ct.focus_city_series(t["focus_city_daily"], ahead.limit(0)).collect()
    assert empty == []


def test_top10_ties_break_on_name(spark):
    imported = spark.createDataFrame(
        [("20220401", None, f"p{i:02d}", 5) for i in range(11)],
        "date_id string, parent_id string, province string, confirmed bigint")
    national = spark.createDataFrame([("20220401",)], "date_id string")
    top = ct.imported_top10(imported, national)
    assert [r["name"] for r in top.orderBy("rank").collect()] == [f"p{i:02d}" for i in range(10)]


def test_calendar_2022(spark):
    cal = calendar_dimension(spark)
    assert cal.count() == 365
    assert cal.filter("is_workday = 1").count() == 260
    got = {str(r["date"]): (r["weekday"], r["week_of_year"]) for r in cal.collect()}
    assert got["2022-01-01"] == (6, 1) and got["2022-01-02"] == (7, 2)
    assert got["2022-01-03"] == (1, 2) and got["2022-12-31"] == (6, 53)


def test_calendar_over_crawl_days(spark):
    from epiboard.functions.dates import calendar_over
    days = spark.createDataFrame([("20220101",), ("20221231",), ("2022-4-1",), (None,)],
                                 "date_id string")
    cal = calendar_over(days)
    assert cal.count() == 365 and cal.filter("is_workday = 1").count() == 260
