"""Withdrawing messages brings back what they had replaced and leaves other rows alone."""

import datetime as dt
import json

from helpers import topic_log
from epiboard.plans.withdrawal import read_tables, withdraw


def report(day, province, confirmed, city=None):
    return json.dumps({"dateId": day, "provinceShortName": province, "cityName": city, "confirmedCount": confirmed})


def test_replaced_reports_come_back(spark, scratch):
    # Made-up reports; those from December on are faulty.
    good = topic_log(spark, [report("20221130", "a", 5), report("20221130", "a", 3, "x"), report("20221129", None, 1, "")],
                     start=dt.datetime(2022, 11, 30))
    bad = topic_log(spark, [report("20221130", "a", 9), report("20221130", "a", 8, "x"), report("20221130", "a", 7, "y")],
                    first_offset=3, start=dt.datetime(2022, 12, 1))
    log, store = good.unionByName(bad), f"{scratch}/tables"
    found = {row.table: tuple(row)[1:] for row in withdraw(log, store).collect()}
    assert found == {"city_daily": (1, 1, 2, 4), "national_daily": (1, 0, 1, 5), "province_daily": (0, 0, 0, 0),
                     "imported_daily": (0, 0, 0, 0), "focus_city_daily": (0, 0, 0, 0)}
    rows = {(row.table, row.province, row.city): row for row in read_tables(spark, store).collect()}
    assert {key: row.confirmed for key, row in rows.items()} == {
        ("city_daily", "a", "x"): 3, ("city_daily", None, ""): 1, ("national_daily", None, None): 5}
    assert rows["city_daily", None, ""].update_time < rows["city_daily", "a", "x"].update_time

    again = withdraw(log, store).collect()
    assert all((row.changed, row.deleted) == (0, 0) for row in again)
    assert {(row.table, row.province, row.city): row for row in read_tables(spark, store).collect()} == rows
