"""The provinces' series rebuilt from archived pages and history documents.

The case topic keeps its messages for a limited time; pages and histories stay. Each
province's records are laid on the days that any province reported on, and a day
without a record of its own keeps the counts of the province's nearest earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiboard.functions.dates import parse_day
from epiboard.schemas import MEASURES
from epiboard.session import shared_dir
from epiboard.sources.sinks import latest_per_key

# What decides which record of a province and day counts; snapshots have no source_url and
# histories no page_id.
_ORDER = ["snapshot", "fetched_at", "page_id", "source_url", "pos"]


def reported_days(records: DataFrame) -> DataFrame:
    """Every day with a record, its number in day order (from 1) and the number of days.

    There is at most one row for each calendar day, so one task can number them.
    """
    days = records.select("date_id").distinct()
    return days.select("date_id", F.row_number().over(Window.orderBy("date_id")).alias("day"),
                       F.count(F.lit(1)).over(Window.partitionBy()).alias("days"))


def province_series(snapshots: DataFrame, histories: DataFrame) -> DataFrame:
    """The five counts of each province on every reported day from its first record on.

    ``snapshots`` has page_id, pos and fetched_at beside day, province and counts, and
    ``histories`` source_url, pos and fetched_at. A snapshot goes before any history, and a
    newer page or document before an older one, so fetching one again changes nothing. Records
    without a province or a real day are left out. source tells where a row's counts
    come from: snapshot, history or carried.

    A record holds until the province's next one; it is spread over the days between by
    their numbers. No task gets more than one province's days.
    """
    shared_dir(snapshots.sparkSession)
    none = lambda kind: F.lit(None).cast(kind)
    both = (snapshots.withColumn("snapshot", F.lit(True)).withColumn("source_url", none("string"))
            .unionByName(histories.withColumn("snapshot", F.lit(False)).withColumn("page_id", none("long")),
                         allowMissingColumns=True)
            .filter(F.col("province").isNotNull() & parse_day(F.col("date_id")).isNotNull())
            .select("province", "date_id", *_ORDER, *MEASURES))
    records = latest_per_key(both, ["province", "date_id"], _ORDER).select(
        "province", "date_id", "snapshot", *MEASURES).checkpoint()
    days = reported_days(records).checkpoint()
    following = F.lead("day").over(Window.partitionBy("province").orderBy("day"))
    held = (records.join(days, "date_id")
            .withColumn("until", F.coalesce(following - 1, F.col("days")))
            .drop("date_id", "days").withColumnRenamed("day", "since")
            .withColumn("day", F.explode(F.sequence("since", "until"))))
    source = (F.when(F.col("day") > F.col("since"), "carried")
              .when(F.col("snapshot"), "snapshot").otherwise("history"))
    return held.join(days.select("day", "date_id"), "day").select(
        "province", "date_id", source.alias("source"), *MEASURES)


def national_series(series: DataFrame) -> DataFrame:
    """The five counts of each day, summed over all provinces."""
    return series.groupBy("date_id").agg(*[F.sum(name).cast("bigint").alias(name) for name in MEASURES])
