"""The JSON documents that the dashboard's charts load."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiboard.plans import case_tables as ct

# The charts' keys and the columns they show.
COMPARISON_KEYS = {"省份简称": "province", "当前确诊人数": "current_confirmed", "累计确诊人数": "confirmed",
                   "疑似病例人数": "suspected", "累计治愈人数": "cured", "累计死亡人数": "dead", "dateId": "date_id"}
COUNT_LISTS = {"confirmedCountData": "confirmed", "suspectedCountData": "suspected", "curedCountData": "cured",
               "deadCountData": "dead"}
TREND_KEYS = {"dateIdList": "date_ids", "currentConfirmedCountData": "current_confirmed", **COUNT_LISTS}
CITY_KEYS = {"cityNameList": "cities", "currentConfirmedIncrData": "current_confirmed", **COUNT_LISTS}
SUPPLY_KEYS = {"物资名称": "item", "采购": "purchased", "下拨": "allocated", "捐赠": "donated", "消耗": "consumed",
               "需求": "demanded", "库存": "stock"}


def _json(value: Column) -> Column:
    """JSON text without white space, nulls written."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def _object(keys: dict[str, str]) -> Column:
    return F.struct(*[F.col(column).alias(key) for key, column in keys.items()])


def _array(rows: DataFrame, order: str, row: Column) -> DataFrame:
    """One document with all rows, by ``order``; null comes first."""
    ordered = F.sort_array(F.collect_list(F.struct(F.col(order).alias("order"), row.alias("row"))))
    return rows.agg(_json(F.transform(ordered, lambda entry: entry["row"])).alias("body"))


def chart_documents(tables: dict[str, DataFrame], ledger: DataFrame,
                    now: dt.datetime = ct.DEFAULT_AS_OF) -> DataFrame:
    """Six rows, chart (v1 to v6) and body: map, comparison, trend, imported top ten, cities, supplies.

    ``tables`` are the five case tables and ``ledger`` the supply ledger. Each document holds
    one day, thirty days or one row for each item, so it has the size that a chart can
    show. Without data arrays and lists are empty and the cities' day is null.
    """
    national, province = tables["national_daily"], tables["province_daily"]
    cities = ct.focus_city_series(tables["focus_city_daily"], national)
    # The cities' row is missing without a latest day; the document is not.
    city_lists = cities.agg(*[F.coalesce(F.first(column), F.array().cast(dict(cities.dtypes)[column])).alias(column)
                              for column in CITY_KEYS.values()], F.first("date_id").alias("date_id"))
    stamp = F.lit(now.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")).alias("updateTime")
    supplies = F.struct(*[F.col(column).alias(key) for key, column in SUPPLY_KEYS.items()], stamp)
    documents = [
        _array(ct.province_map(province, national), "name", _object({"name": "name", "value": "value",
                                                                     "dateId": "date_id"})),
        _array(ct.province_comparison(province, national), "province", _object(COMPARISON_KEYS)),
        ct.national_trend(national, now).select(_json(_object(TREND_KEYS)).alias("body")),
        _array(ct.imported_top10(tables["imported_daily"], national), "rank",
               _object({"value": "value", "name": "name", "dateId": "date_id"})),
        city_lists.select(_json(_object({**CITY_KEYS, "dateId": "date_id"})).alias("body")),
        _array(ledger, "item", supplies)]
    return reduce(DataFrame.unionByName, [document.select(F.lit(f"v{number}").alias("chart"), "body")
                                          for number, document in enumerate(documents, 1)])
