"""Tables whose rows are replaced by key when they are written, not when they are read.

Rows lie in buckets by the hash of their key. A write merges new rows into the buckets that
they fall into, writes only those anew under the next version's number, and last a list
of the version in which each bucket lies. Readers open the newest finished list, so they see
one version as a whole, and a write that dies halfway changes nothing. Nothing is ever
overwritten: a reader that began before a write still finds its files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epiboard.sources.sinks import child_names, latest_per_key, path_exists

BUCKETS = 64


def _numbers(spark: SparkSession, table: str) -> list[int]:
    return [int(name) for part in ("rows", "versions") for name in child_names(spark, f"{table}/{part}")
            if name.isdigit()]


def _places(spark: SparkSession, table: str) -> dict[int, int]:
    """The version in which each bucket lies; at most one entry for each bucket."""
    finished = [number for number in set(_numbers(spark, table))
                if path_exists(spark, f"{table}/versions/{number}/_SUCCESS")]
    if not finished:
        return {}
    return dict(spark.read.schema("bucket int, version long").parquet(f"{table}/versions/{max(finished)}").collect())


def _read(spark: SparkSession, table: str, schema: StructType, places: dict[int, int]) -> DataFrame:
    if not places:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(
        *[f"{table}/rows/{version}/_bucket={bucket}" for bucket, version in sorted(places.items())])


def read_keyed(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The table's current rows, one for each key; none before the first write."""
    return _read(spark, table, schema, _places(spark, table))


def merge_by_key(rows: DataFrame, table: str, keys: Sequence[str], order: Sequence[str],
                 buckets: int = BUCKETS) -> None:
    """Insert or replace rows by key; of several for one key the greatest by ``order`` stays.

    Null key parts match each other. Merging the same rows again leaves the table as it is. One
    write runs at a time, and all use the same number of ``buckets``, each of which one task
    rewrites.
    """
    spark = rows.sparkSession
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    latest = latest_per_key(rows, keys, order).select(*rows.columns).persist()
    try:
        touched = {row[0] for row in latest.select(bucket).distinct().collect()}
        if not touched:
            return
        places = _places(spark, table)
        old = _read(spark, table, rows.schema, {number: places[number] for number in touched & places.keys()})
        version = max(_numbers(spark, table), default=-1) + 1
        (latest_per_key(old.unionByName(latest), keys, order).select(*rows.columns, bucket.alias("_bucket"))
         .repartition("_bucket").write.partitionBy("_bucket").parquet(f"{table}/rows/{version}"))
        places |= dict.fromkeys(touched, version)
        (spark.createDataFrame(sorted(places.items()), "bucket int, version long").coalesce(1)
         .write.parquet(f"{table}/versions/{version}"))
    finally:
        latest.unpersist()
