"""Fold finished batches of an additive table into a snapshot that knows which ones it holds.

Each row has the ``batch_id`` of its batch, as a column of the files or by lying in a
``batch_id=N`` folder. A fold has a numbered folder of its own with the summed rows and,
written last, the ids of the batches in them. A fold without that list is unfinished and
never read, so a run that dies halfway changes nothing. Batches may finish in any order:
one that is still open is left for a later fold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from epiboard.sources.sinks import BATCH_COL, child_names, path_exists

_IDS = StructType([StructField(BATCH_COL, LongType())])


def _newest(spark: SparkSession, folds: str) -> int | None:
    finished = [int(name) for name in child_names(spark, folds)
                if name.isdigit() and path_exists(spark, f"{folds}/{name}/batches/_SUCCESS")]
    return max(finished, default=None)


def read_fold(spark: SparkSession, folds: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """The newest finished fold's rows and the ids of its batches; both empty before the first."""
    number = _newest(spark, folds)
    if number is None:
        return spark.createDataFrame([], schema), spark.createDataFrame([], _IDS)
    return (spark.read.schema(schema).parquet(f"{folds}/{number}/rows"),
            spark.read.schema(_IDS).parquet(f"{folds}/{number}/batches"))


def read_deltas(spark: SparkSession, deltas: str, schema: StructType) -> DataFrame:
    """The rows of all batches with their ``batch_id``."""
    return spark.read.schema(StructType(schema.fields + _IDS.fields)).parquet(deltas)


def _with_later(spark: SparkSession, deltas: str, folds: str, schema: StructType, finished: DataFrame,
                keys: Sequence[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rows of the newest fold and all finished batches, the fold's batch ids and the others."""
    rows, held = read_fold(spark, folds, schema)
    later = finished.select(BATCH_COL).distinct().join(held, BATCH_COL, "left_anti")
    together = rows.unionByName(read_deltas(spark, deltas, schema).join(later, BATCH_COL).drop(BATCH_COL))
    sums = [F.sum(name).cast("bigint").alias(name) for name in schema.names if name not in keys]
    return together.groupBy(*keys).agg(*sums), held, later


def read_totals(spark: SparkSession, deltas: str, folds: str, schema: StructType, finished: DataFrame,
                keys: Sequence[str]) -> DataFrame:
    """The table's totals over all finished batches, the same before and after any fold."""
    return _with_later(spark, deltas, folds, schema, finished, keys)[0]


def fold_batches(spark: SparkSession, deltas: str, folds: str, schema: StructType, finished: DataFrame,
                 keys: Sequence[str]) -> None:
    """Fold the ``finished`` batches (a column batch_id) that the newest fold doesn't hold.

    ``schema`` has the keys and the columns to sum. Without a new batch nothing is written.
    One fold runs at a time.
    """
    totals, held, later = _with_later(spark, deltas, folds, schema, finished, keys)
    number = _newest(spark, folds)
    if number is not None and later.isEmpty():
        return
    # The number after all others, those of unfinished folds among them.
    target = f"{folds}/{max((int(name) for name in child_names(spark, folds) if name.isdigit()), default=-1) + 1}"
    totals.select(*schema.names).write.parquet(f"{target}/rows")
    held.unionByName(later).coalesce(1).write.parquet(f"{target}/batches")
