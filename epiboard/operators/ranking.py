"""Dense 1-based positions over a total order, without a single-task window.

A window with no partition key pulls every row into one task. Instead the
rows are range-partitioned and sorted, each partition numbers its own rows,
and a per-partition prefix count (one row per partition) shifts the numbers.
The sorted frame is checkpointed once so both passes see the same layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiboard.session import shared_dir


def rank_rows(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: each row's position in ``order``, which must be a total order."""
    shared_dir(df.sparkSession)
    staged = (df.repartitionByRange(*order)
              .sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_id", F.monotonically_increasing_id())
              .checkpoint())
    sizes = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                        F.min("_id").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # One row per partition of the sorted frame: a bounded broadcast.
    return (staged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("int"))
            .drop("_part", "_id", "_first", "_before"))
