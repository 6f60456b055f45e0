"""Laws that hold on whole tables, whatever the data."""

import os

from pyspark.sql import functions as F

from epiboard.operators import cases, decode, supply
from epiboard.sources.logs import read_topic_log


def test_decode_and_rejects_partition_the_log(spark, data_root):
    for folder in ("sf0.01", "odd"):
        for name, dec, rej in (("case_log", decode.decode_case_reports,
                                decode.case_message_rejects),
                               ("supply_log", decode.decode_supply_movements,
                                decode.supply_message_rejects)):
            log = read_topic_log(spark, os.path.join(data_root, folder, f"{name}.parquet"))
            keys = ["partition", "offset"]
            accepted, rejected = dec(log).select(*keys), rej(log).select(*keys)
            assert accepted.count() + rejected.count() == log.count()
            assert accepted.join(rejected, keys).count() == 0


def test_province_and_city_rows_partition_reports(spark, sf001):
    reports = decode.decode_case_reports(
        read_topic_log(spark, os.path.join(sf001, "case_log.parquet")))
    assert cases.province_rows(reports).count() + cases.city_rows(reports).count() == \
        reports.count()


def test_stock_is_sum_of_kinds(spark, sf001):
    moves = decode.decode_supply_movements(
        read_topic_log(spark, os.path.join(sf001, "supply_log.parquet")))
    ledger = supply.supply_ledger(moves)
    total = sum(F.col(c) for c in supply.LEDGER_COLUMNS[:-1])
    assert ledger.filter(F.col("stock") != total).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    log = read_topic_log(spark, os.path.join(sf001, "case_log.parquet"))
    a = cases.national_daily(decode.decode_case_reports(log))
    b = cases.national_daily(decode.decode_case_reports(log.repartition(13, "value")))
    assert sorted(a.collect(), key=str) == sorted(b.collect(), key=str)


def test_replay_safe_totals_ignore_repeats(spark, sf001):
    reports = decode.decode_case_reports(
        read_topic_log(spark, os.path.join(sf001, "case_log.parquet")))
    once = cases.replay_safe_national_daily(reports)
    twice = cases.replay_safe_national_daily(reports.unionByName(reports))
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)
    store = cases.latest_case_reports(reports)
    again = cases.latest_case_reports(
        reports.unionByName(reports.select(*reports.columns)))
    assert store.count() == again.count()
