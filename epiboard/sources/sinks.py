"""Result-table sinks: tables of write batches, and JSON publishing.

Parquet has no row-level update, so a keyed table is a folder of write
batches. Each micro-batch (or batch job) writes its rows to its own
``batch_id=N`` folder with overwrite, which makes a replayed batch a no-op.
Readers keep, per key, the row that wins by the table's ordering; additive
tables sum their per-batch deltas instead. Tables that are read more often than written
are merged when written (:mod:`epiboard.sources.keyed_tables`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "batch_id"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in a folder; none if it doesn't exist."""
    if not path_exists(spark, folder):
        return []
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(root)]


def finished_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the tables in a folder that were written in full."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getParent().getName() for status in fs.globStatus(pattern) or []]


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one batch of rows to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{table}/{BATCH_COL}={batch_id}")


COMPACTED = "_compacted"
# Streams compact their tables after so many micro-batches, which bounds what a read opens.
COMPACT_EVERY = 50


def _latest_base(spark: SparkSession, table: str) -> int | None:
    """The batch id up to which the newest complete compaction of ``table`` reaches."""
    root = f"{table}/{COMPACTED}"
    return max((int(name.partition("=")[2]) for name in child_names(spark, root)
                if name.startswith("upto=") and path_exists(spark, f"{root}/{name}/_SUCCESS")), default=None)


def read_batches(spark: SparkSession, table: str, schema: T.StructType,
                 missing_ok: bool = False) -> DataFrame:
    """All batches of a keyed table with their ``batch_id``.

    A table that doesn't exist is an error, unless ``missing_ok`` asks for no
    rows, as a stream does before its first batch.

    When the table has been compacted, the newest complete compaction stands
    in for every batch up to the id it covers.
    """
    full = T.StructType(schema.fields + [T.StructField(BATCH_COL, T.LongType())])
    if missing_ok and not path_exists(spark, table):
        return spark.createDataFrame([], full)
    upto = _latest_base(spark, table)
    if upto is None:
        return spark.read.schema(full).parquet(table)
    base = (spark.read.schema(schema).parquet(f"{table}/{COMPACTED}/upto={upto}")
            .withColumn(BATCH_COL, F.lit(upto).cast("long")))
    later = [f"{table}/{BATCH_COL}={number}" for number in _batches_after(spark, table, upto)]
    if not later:
        return base
    return base.unionByName(spark.read.schema(full).option("basePath", table).parquet(*later))


def _batches_after(spark: SparkSession, table: str, upto: int | None) -> list[int]:
    """Numbers of the batches that a compaction up to ``upto`` doesn't cover, in order."""
    numbers = [int(name.partition("=")[2]) for name in child_names(spark, table)
               if name.startswith(f"{BATCH_COL}=")]
    return sorted(number for number in numbers if upto is None or number > upto)


def _complete_upto(spark: SparkSession, table: str, upto: int | None) -> int | None:
    """The newest batch that is written in full, as are all batches before it.

    Those up to ``upto`` are known to be.
    """
    for number in _batches_after(spark, table, upto):
        if not path_exists(spark, f"{table}/{BATCH_COL}={number}/_SUCCESS"):
            break
        upto = number
    return upto


def compact(spark: SparkSession, table: str, schema: T.StructType, combine,
            sort_by: str | None = None) -> int | None:
    """Fold the complete batches of ``table`` into one compaction; return the id it covers.

    A batch that is still being written, and any after it, wait for the next
    compaction.

    ``combine`` maps rows of the table's schema and their ``batch_id`` to the same schema with
    one row per key (a sum for additive tables, the latest row for keyed ones);
    it must give the same answer on its own output, which is what lets
    readers continue from the compaction. Old batch folders are left in
    place and simply no longer read. Readers that filter on the column ``sort_by`` skip
    the parts of a compaction without such rows.
    """
    base = _latest_base(spark, table)
    upto = _complete_upto(spark, table, base)
    if upto == base:
        return upto
    rows = read_batches(spark, table, schema).filter(F.col(BATCH_COL) <= upto)
    combined = combine(rows).select(*schema.fieldNames())
    if sort_by:
        combined = combined.repartitionByRange(sort_by).sortWithinPartitions(sort_by)
    combined.write.mode("overwrite").parquet(f"{table}/{COMPACTED}/upto={upto}")
    return upto


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Per key, the row that is greatest by ``order``; null key parts match.

    The maximum of a struct that leads with the ordering columns picks the
    latest row; it aggregates partially on the map side, so a hot key costs
    no more than any other. ``order`` should identify a row uniquely within a
    key, otherwise ties fall to the remaining values.
    """
    values = [c for c in df.columns if c not in keys]
    ordering = [(F.col(c) if isinstance(c, str) else c).alias(f"_o{i}")
                for i, c in enumerate(order)]
    return (df.groupBy(*keys)
            .agg(F.max(F.struct(*ordering, *[F.col(c) for c in values])).alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values]))


def read_latest(spark: SparkSession, table: str, schema: T.StructType, keys: Sequence[str],
                order: Sequence[str] = ()) -> DataFrame:
    """A keyed table's current rows: per key the greatest by ``order``, then by batch."""
    rows = read_batches(spark, table, schema)
    return latest_per_key(rows, keys, [*order, BATCH_COL]).drop(BATCH_COL)


def read_summed(spark: SparkSession, table: str, schema: T.StructType, keys: Sequence[str],
                measures: Sequence[str], stamp: str | None = "update_time") -> DataFrame:
    """An additive table's current rows: per key the sum of every batch's delta.

    ``stamp``, when given, becomes the latest stamp among the key's deltas:
    the time the row last changed.
    """
    rows = read_batches(spark, table, schema)
    aggs = [F.sum(m).cast("bigint").alias(m) for m in measures]
    if stamp:
        aggs.append(F.max(stamp).alias(stamp))
    return rows.groupBy(*keys).agg(*aggs)


def publish_json(df: DataFrame, target: str, value_col: str = "value",
                 servers: str | None = None, topic: str | None = None) -> None:
    """Publish each row's JSON text as one unkeyed message.

    With ``servers`` and ``topic`` the messages go to Kafka; otherwise they are
    appended as text segments under ``target``.
    """
    if servers and topic:
        (df.select(F.col(value_col).alias("value"))
         .write.format("kafka")
         .option("kafka.bootstrap.servers", servers)
         .option("topic", topic)
         .save())
    else:
        df.select(F.col(value_col).alias("value")).write.mode("append").text(target)
