"""The charts' documents, byte for byte as Python's json writes the same rows."""

import json
import os

import pytest

from helpers import topic_log
from epiboard.operators import decode, supply
from epiboard.plans import case_tables as ct
from epiboard.plans import jobs
from epiboard.plans.dashboard import chart_documents

MEASURES = ["current_confirmed", "confirmed", "suspected", "cured", "dead"]


def plain_documents(tables, ledger):
    national, province = tables["national_daily"], tables["province_daily"]
    ordered = lambda df, name: sorted(df.collect(), key=lambda row: (row[name] is not None, row[name] or ""))
    comparison = ["省份简称", "当前确诊人数", "累计确诊人数", "疑似病例人数", "累计治愈人数", "累计死亡人数", "dateId"]
    last_four = ["confirmedCountData", "suspectedCountData", "curedCountData", "deadCountData"]
    trend = ct.national_trend(national).first()
    cities = ct.focus_city_series(tables["focus_city_daily"], national).first()
    board = ["物资名称", "采购", "下拨", "捐赠", "消耗", "需求", "库存"]
    return {
        "v1": [{"name": r.name, "value": r.value, "dateId": r.date_id}
               for r in ordered(ct.province_map(province, national), "name")],
        "v2": [dict(zip(comparison, r)) for r in ordered(ct.province_comparison(province, national), "province")],
        "v3": dict(zip(["dateIdList", "currentConfirmedCountData", *last_four], trend)),
        "v4": [{"value": r.value, "name": r.name, "dateId": r.date_id}
               for r in ct.imported_top10(tables["imported_daily"], national).orderBy("rank").collect()],
        "v5": dict(zip(["cityNameList", "currentConfirmedIncrData", *last_four, "dateId"],
                       cities or [[]] * 6 + [None])),
        "v6": [{**dict(zip(board, r)), "updateTime": "2022-12-31 12:00:00"} for r in ordered(ledger, "item")]}


def check(found, tables, ledger):
    want = {chart: json.dumps(document, ensure_ascii=False, separators=(",", ":"))
            for chart, document in plain_documents(tables, ledger).items()}
    assert {row.chart: row.body for row in found.collect()} == want and found.count() == 6
    return want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    check(jobs.dashboard_export_job(spark, tables), jobs.case_tables(spark, tables), jobs.supply_ledger_job(spark, tables))


def test_escapes_and_nulls(spark):
    # Made-up names that JSON must escape, or must not.
    names = ['say "no"\\', "tab\tline\n\b\f\r", "a/b é 😀   \x7f", ""]
    record = lambda **fields: json.dumps({"dateId": "20221230", "statisticsData": "u", "confirmedCount": 3, **fields})
    log = topic_log(spark, [record(provinceShortName=name) for name in names] + [record()])
    movements = topic_log(spark, [json.dumps({"name": name, "count": 2, "from": "采购"}) for name in [*names, None]])
    tables = ct.case_result_tables(decode.decode_case_reports(log))
    ledger = supply.supply_ledger(decode.decode_supply_movements(movements))
    assert '{"name":null,"value":0,' in check(chart_documents(tables, ledger), tables, ledger)["v1"]


def test_no_data(spark):
    tables = ct.case_result_tables(decode.decode_case_reports(topic_log(spark, ["junk"])))
    ledger = supply.supply_ledger(decode.decode_supply_movements(topic_log(spark, ["junk"])))
    documents = check(chart_documents(tables, ledger), tables, ledger)
    assert documents["v1"] == documents["v4"] == documents["v6"] == "[]"
    assert documents["v5"].endswith('"deadCountData":[],"dateId":null}')
