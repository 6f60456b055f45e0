"""Whether the ledger's batches read each supply message exactly once.

A batch names the offsets that it read of each topic partition. Restarts can make
batches overlap or leave holes between them. The ranges become steps, which say how
many batches read the offsets from there on, and each message takes the last step
before it. Steps and messages meet in blocks of offsets, so no task holds a
whole topic partition's messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Offsets of a topic partition that one group of rows covers.
BLOCK = 1 << 20


def committed_ranges(batches: DataFrame) -> DataFrame:
    """The rows of batches that are committed as a whole."""
    unfinished = batches.filter(F.col("committed_at").isNull()).select("batch_id").distinct()
    return batches.join(unfinished, "batch_id", "left_anti")


def offset_block(offset: Column) -> Column:
    return F.floor(offset / BLOCK)


def _read_steps(ranges: DataFrame) -> DataFrame:
    """(topic, partition, block, offset, reads): batches that read the offsets from there on.

    Ranges of one batch that overlap count once. Every block that a step reaches
    into begins with a step of its own.
    """
    keys = ["topic", "partition"]
    earlier = (Window.partitionBy("batch_id", *keys).orderBy("from_offset", "until_offset")
               .rowsBetween(Window.unboundedPreceding, -1))
    begin = F.greatest("from_offset", F.max("until_offset").over(earlier))
    apart = (ranges.select("batch_id", *keys, begin.alias("begin"), "until_offset")
             .filter(F.col("begin") < F.col("until_offset")))
    changes = (apart.select(*keys, F.inline(F.array(
        F.struct(F.col("begin").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("until_offset").alias("at"), F.lit(-1).alias("change")))))
        .groupBy(*keys, "at").agg(F.sum("change").alias("change")))
    along = Window.partitionBy(*keys).orderBy("at")
    steps = changes.select(*keys, "at", F.sum("change").over(along).alias("reads"),
                           F.coalesce(F.lead("at").over(along), F.col("at") + 1).alias("next"))
    return (steps.withColumn("block", F.explode(F.sequence(offset_block(F.col("at")),
                                                           offset_block(F.col("next") - 1))))
            .select(*keys, "block", F.greatest("at", F.col("block") * BLOCK).alias("offset"),
                    "reads"))


def ledger_delivery_audit(log: DataFrame, batches: DataFrame) -> DataFrame:
    """Per topic partition, messages that committed batches never or repeatedly read.

    Unread messages from the last committed position on are pending; others are lost.
    """
    ranges = committed_ranges(batches)
    # One row for each topic partition.
    ends = F.broadcast(ranges.groupBy("topic", "partition").agg(
        F.max("until_offset").alias("end")))
    messages = log.select("topic", "partition", offset_block(F.col("offset")).alias("block"), "offset",
                          F.lit(None).cast("bigint").alias("reads"), F.lit(1).alias("message"))
    before = (Window.partitionBy("topic", "partition", "block").orderBy("offset", "message")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    read = (messages.unionByName(_read_steps(ranges).withColumn("message", F.lit(0)))
            .withColumn("reads", F.coalesce(F.last("reads", ignorenulls=True).over(before),
                                            F.lit(0)))
            .filter("message = 1").join(ends, ["topic", "partition"], "left"))
    waiting = F.col("end").isNull() | (F.col("offset") >= F.col("end"))
    unread, again = F.col("reads") == 0, F.col("reads") > 1
    return read.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(unread & waiting).alias("pending"),
        F.count_if(unread & ~waiting).alias("lost"), F.count_if(again).alias("repeated"),
        F.sum(F.when(again, F.col("reads") - 1).otherwise(0)).alias("extra_reads"))
