"""National totals that later reports correct, and how each day's totals were revised.

The stream keeps, for each day, province and day of publishing, the latest report. A newer
report takes back the older one's counts before it adds its own, so replays and repeated
crawls change nothing. The corrections of one publishing day, summed over the provinces,
are what that day changed in the totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from epiboard.functions.dates import DAY_PATTERN, format_instant, session_zone
from epiboard.operators.cases import LATEST_ORDER
from epiboard.operators.decode import decode_case_reports
from epiboard.schemas import MEASURES
from epiboard.sources.keyed_tables import merge_by_key, read_keyed

REPORT_KEYS = ["date_id", "province", "published"]
_COUNTS = [T.StructField(name, T.LongType()) for name in MEASURES]
REPORTS = T.StructType(
    [T.StructField(name, T.StringType()) for name in REPORT_KEYS]
    + [T.StructField("msg_time", T.TimestampType()), T.StructField("partition", T.IntegerType()),
       T.StructField("offset", T.LongType()), *_COUNTS])
TOTALS = T.StructType([T.StructField("date_id", T.StringType()), T.StructField("batch_id", T.LongType()),
                       T.StructField("provinces", T.LongType()), *_COUNTS])


def published_reports(log: DataFrame, tz: str = "Asia/Shanghai") -> DataFrame:
    """Province reports of the case log with the local day on which they were published."""
    published = format_instant(F.col("msg_time"), DAY_PATTERN, tz, session_zone(log.sparkSession))
    return (decode_case_reports(log).filter(F.col("city").isNull())
            .withColumn("published", published).select(*REPORTS.names))


def revisions(reports: DataFrame) -> DataFrame:
    """Each day's totals after every publishing day that brought reports for it.

    ``reports`` has one row for each day, province and publishing day. Windows span
    the publishing days of one province's day, or of one day.
    """
    earlier = Window.partitionBy("date_id", "province").orderBy("published")
    changes = reports.select(
        "date_id", "published", F.when(F.lag("published").over(earlier).isNull(), 1).otherwise(0).alias("provinces"),
        *[(F.col(name) - F.coalesce(F.lag(name).over(earlier), F.lit(0))).alias(name) for name in MEASURES])
    columns = ["provinces", *MEASURES]
    by_day = changes.groupBy("date_id", "published").agg(*[F.sum(name).alias(name) for name in columns])
    so_far = (Window.partitionBy("date_id").orderBy("published")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return by_day.select("date_id", "published", *[F.sum(name).over(so_far).cast("bigint").alias(name)
                                                   for name in columns])


def revision_writer(target: str):
    """A ``foreachBatch`` function that keeps the reports and the current totals of each day."""
    def write(batch: DataFrame, batch_id: int) -> None:
        reports = published_reports(batch).persist()
        try:
            merge_by_key(reports, f"{target}/province_reports", REPORT_KEYS, LATEST_ORDER)
            touched = reports.select(F.col("date_id").alias("_day")).distinct()
            kept = read_keyed(batch.sparkSession, f"{target}/province_reports", REPORTS).join(
                touched, F.col("date_id").eqNullSafe(F.col("_day")), "left_semi")
            newest = revisions(kept).groupBy("date_id").agg(
                F.max_by(F.struct("provinces", *MEASURES), "published").alias("_now"))
            totals = newest.select("date_id", F.lit(batch_id).cast("long").alias("batch_id"), "_now.*")
            merge_by_key(totals, f"{target}/national_totals", ["date_id"], ["batch_id"])
        finally:
            reports.unpersist()
    return write


def start_national_revisions(log_stream: DataFrame, target: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Start the query; ``trigger`` defaults to as-fast-as-possible."""
    return (log_stream.writeStream.queryName("national_revisions").option("checkpointLocation", checkpoint)
            .foreachBatch(revision_writer(target)).trigger(**(trigger or {"processingTime": "0 seconds"})).start())


def read_revisions(spark: SparkSession, target: str) -> DataFrame:
    """How each day's totals were revised, from the stored reports."""
    return revisions(read_keyed(spark, f"{target}/province_reports", REPORTS))


def read_national_totals(spark: SparkSession, target: str) -> DataFrame:
    """The current replay-safe totals of each day."""
    return read_keyed(spark, f"{target}/national_totals", TOTALS).drop("batch_id")
