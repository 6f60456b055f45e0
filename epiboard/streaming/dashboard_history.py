"""What the dashboard showed at the end of each past day.

The stream reduces each micro-batch to sums by the local day on which reports arrived: for
each reported day the national counts, and the imported cases of each province. From these
few rows any past evening's dashboard can be worked out, without the messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from epiboard.functions.dates import DAY_PATTERN, format_instant, session_zone
from epiboard.operators.cases import IMPORTED_MARKER
from epiboard.operators.decode import decode_case_reports
from epiboard.plans.case_tables import reduce_imported
from epiboard.schemas import MEASURES
from epiboard.sources.sinks import read_summed, write_batch

KEYS = ["shown_on", "grain", "date_id", "parent_id", "province"]
ARRIVALS = T.StructType([T.StructField(name, T.StringType()) for name in KEYS]
                        + [T.StructField(name, T.LongType()) for name in MEASURES])


def arrivals(log: DataFrame, tz: str = "Asia/Shanghai", marker: str = IMPORTED_MARKER) -> DataFrame:
    """Sums of the counts by local day of arrival.

    grain is ``national`` for province reports and ``imported`` for imported cases, which also
    keep their parent area and province. All other reports only show that the day had some.
    """
    city = F.col("city")
    grain = F.when(city.isNull(), "national").when(city.contains(marker), "imported").otherwise("other")
    return (decode_case_reports(log)
            .withColumn("shown_on", format_instant(F.col("msg_time"), DAY_PATTERN, tz, session_zone(log.sparkSession)))
            .withColumn("grain", grain)
            .withColumn("date_id", F.when(F.col("grain") != "other", F.col("date_id")))
            .withColumns({name: F.when(F.col("grain") == "imported", F.col(name)) for name in ("parent_id", "province")})
            .groupBy(*KEYS).agg(*[F.sum(name).cast("bigint").alias(name) for name in MEASURES]))


def shown_days(sums: DataFrame) -> DataFrame:
    """Every day with reports and the latest reported day that the dashboard knew by then.

    There is at most one row for each calendar day, so one task can go through them.
    """
    newest = sums.groupBy("shown_on").agg(F.max(F.when(F.col("grain") == "national", F.col("date_id"))).alias("_day"))
    return newest.select("shown_on", F.max("_day").over(Window.orderBy("shown_on")).alias("date_id"))


def dashboard_history(sums: DataFrame, k: int = 10) -> DataFrame:
    """Per day with reports: the latest day, its national counts and its top provinces by imported cases.

    ``sums`` has one row for each key of :func:`arrivals`. Each day's dashboard adds up what had
    arrived for its latest day by then. Before the first province report there is no latest
    day and nothing to show.
    """
    days = shown_days(sums)
    known = days.join(sums.withColumnRenamed("shown_on", "_arrived"), "date_id").filter("_arrived <= shown_on")
    counts = known.filter("grain = 'national'").groupBy("shown_on").agg(
        *[F.sum(name).cast("bigint").alias(name) for name in MEASURES])
    groups = known.filter("grain = 'imported'").groupBy("shown_on", "date_id", "parent_id", "province").agg(
        F.sum("confirmed").cast("bigint").alias("confirmed"))
    # One row for each evening and province is left.
    imported = reduce_imported(groups.withColumnRenamed("date_id", "_day").withColumnRenamed("shown_on", "date_id"))
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("confirmed")).alias("order"), "province", "confirmed")))
    top = imported.groupBy(F.col("date_id").alias("shown_on")).agg(F.slice(ranked, 1, k).alias("_top"))
    return days.join(counts, "shown_on", "left").join(top, "shown_on", "left").select(
        "shown_on", "date_id", *MEASURES,
        F.coalesce("_top.province", F.array().cast("array<string>")).alias("top_provinces"),
        F.coalesce("_top.confirmed", F.array().cast("array<bigint>")).alias("top_confirmed"))


def start_dashboard_history(log_stream: DataFrame, target: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Start the query; ``trigger`` defaults to as-fast-as-possible. A replayed batch changes nothing."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(arrivals(batch), f"{target}/arrivals", batch_id)
    return (log_stream.writeStream.queryName("dashboard_history").option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(**(trigger or {"processingTime": "0 seconds"})).start())


def read_dashboard_history(spark: SparkSession, target: str) -> DataFrame:
    return dashboard_history(read_summed(spark, f"{target}/arrivals", ARRIVALS, KEYS, MEASURES, stamp=None))
