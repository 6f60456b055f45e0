"""Messages that an interrupted crawl still owes the case topic.

The topic itself tells what it lacks: records are looked up among its reports by day, province
and city. So a crawl can be repeated at any time and sends nothing that has arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiboard.functions.dates import parse_day
from epiboard.operators.snapshots import (case_feed_of, case_message_json, history_records,
                                          province_records_of)
from epiboard.sources.sinks import latest_per_key

KEYS = ["date_id", "province", "city"]
# What decides which record of a key is sent: any page before any history, then the newest.
_ORDER = ["from_page", "fetched_at", "page_id", "source_url", "location", "pos"]


def crawled_records(parsed: DataFrame, docs: DataFrame) -> DataFrame:
    """One record for each day, province and city that pages or histories report.

    ``parsed`` has the columns page_id, date_id, fetched_at, reason and _pv of parsed pages. Records
    without a province or a real day are left out, and so are cities without a name, which
    the topic would take for their provinces.
    """
    pages = case_feed_of(parsed, "fetched_at", "pos", "is_city").filter(F.col("city").isNotNull() | ~F.col("is_city"))
    histories = history_records(province_records_of(parsed), docs).withColumn("location", F.col("location_id"))
    both = (pages.drop("is_city").withColumn("from_page", F.lit(True))
            .unionByName(histories.withColumn("from_page", F.lit(False)), allowMissingColumns=True)
            .filter(F.col("province").isNotNull() & parse_day(F.col("date_id")).isNotNull()))
    return latest_per_key(both, KEYS, _ORDER)


def missing_messages(parsed: DataFrame, docs: DataFrame, reports: DataFrame) -> DataFrame:
    """The crawled records, as messages, for whose day, province and city there is no report."""
    records = crawled_records(parsed, docs)
    there = reports.select(*[F.col(name).alias(f"_{name}") for name in KEYS]).distinct()
    same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in KEYS]
    return records.join(there, same, "left_anti").select(*KEYS, case_message_json(records).alias("value"))
