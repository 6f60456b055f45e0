"""Take a faulty crawler's messages back out of the case result tables.

All five tables lie in one keyed table, so one write corrects them together: readers see
them as they were or as they are to be. Only rows that change are written; a row that has gone
stays behind as a mark that readers leave out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiboard.operators.decode import decode_case_reports
from epiboard.plans.case_tables import area_groups, combine_area_groups, tables_from_groups
from epiboard.schemas import MEASURES
from epiboard.session import shared_dir
from epiboard.sources.keyed_tables import merge_by_key, read_keyed

FROM_TIME = dt.datetime(2022, 12, 1, tzinfo=dt.timezone.utc)
TO_TIME = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
TABLES = ["city_daily", "province_daily", "national_daily", "imported_daily", "focus_city_daily"]
KEYS = ["table", "date_id", "province", "city"]
STORED = T.StructType([*[T.StructField(name, T.StringType()) for name in [*KEYS, "parent_id"]],
                       *[T.StructField(name, T.LongType()) for name in MEASURES],
                       T.StructField("gone", T.BooleanType()), T.StructField("update_time", T.TimestampType())])


def _stacked(groups: DataFrame) -> DataFrame:
    """The rows of the five tables of area groups, each with its table's name."""
    rows = groups.sparkSession.createDataFrame([], STORED).drop("gone", "update_time")
    for name, table in tables_from_groups(groups).items():
        rows = rows.unionByName(table.withColumn("table", F.lit(name)), allowMissingColumns=True)
    return rows


def _write(rows: DataFrame, store: str, gone: Column) -> None:
    stamped = rows.withColumns({"gone": gone, "update_time": F.current_timestamp()})
    merge_by_key(stamped.select(*[F.col(field.name).cast(field.dataType) for field in STORED]), store, KEYS,
                 ["update_time"])


def read_tables(spark: SparkSession, store: str) -> DataFrame:
    """The current rows of the five tables."""
    return read_keyed(spark, store, STORED).filter(~F.col("gone")).drop("gone")


def withdraw(log: DataFrame, store: str, from_time: dt.datetime = FROM_TIME,
             to_time: dt.datetime = TO_TIME) -> DataFrame:
    """Correct the tables in ``store`` as if the messages of that time had never been sent.

    ``to_time`` is not part of it. A new store is first filled from the whole log. Returns, for each table,
    how many rows changed and were deleted, and its rows and confirmed cases afterwards.
    """
    spark = log.sparkSession
    shared_dir(spark)
    inside = (F.col("msg_time") >= F.lit(from_time)) & (F.col("msg_time") < F.lit(to_time))
    remaining = area_groups(decode_case_reports(log.filter(~inside))).checkpoint()
    if read_keyed(spark, store, STORED).isEmpty():
        withdrawn = area_groups(decode_case_reports(log.filter(inside)))
        _write(_stacked(combine_area_groups(remaining.unionByName(withdrawn))), store, F.lit(False))

    before, after = read_tables(spark, store).alias("b"), _stacked(remaining).alias("a")
    same = [F.col(f"a.{name}").eqNullSafe(F.col(f"b.{name}")) for name in KEYS]
    gone, old = F.col("a.table").isNull(), F.col("b.table").isNotNull()
    counts = lambda side: F.struct(*[F.col(f"{side}.{name}") for name in MEASURES])
    key = lambda name: F.when(gone, F.col(f"b.{name}")).otherwise(F.col(f"a.{name}")).alias(name)
    changes = (before.join(after, same, "full").filter(gone | ~old | ~counts("a").eqNullSafe(counts("b")))
               .select(*[key(name) for name in [*KEYS, "parent_id", *MEASURES]], gone.alias("gone"), old.alias("old"))
               .checkpoint())
    _write(changes, store, F.col("gone"))

    done = changes.groupBy("table").agg(F.count_if(F.col("old") & ~F.col("gone")).alias("changed"),
                                        F.count_if("gone").alias("deleted"))
    now = read_tables(spark, store).groupBy("table").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("confirmed").cast("bigint").alias("confirmed"))
    names = spark.createDataFrame([(name,) for name in TABLES], "table string")
    return names.join(done, "table", "left").join(now, "table", "left").na.fill(0)
