"""The ledger's batches, each with the ledger of the messages that it read.

After restarts batches may overlap, so a message can belong to several. All batches' ranges
cut a topic partition's offsets into segments. Each message finds its segment, messages
are summed by segment, and only those sums go to the batches that cover it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiboard.operators.decode import supply_decode_frame
from epiboard.operators.delivery import BLOCK, offset_block
from epiboard.operators.supply import ledger_by

_PARTITION = ["topic", "partition"]


def _cuts(ranges: DataFrame) -> DataFrame:
    """Where a range begins or ends, numbered along each topic partition."""
    along = Window.partitionBy(*_PARTITION).orderBy("at")
    return (ranges.select(*_PARTITION, F.explode(F.array("from_offset", "until_offset")).alias("at")).distinct()
            .select(*_PARTITION, "at", F.row_number().over(along).alias("segment"),
                    F.coalesce(F.lead("at").over(along), F.col("at") + 1).alias("next")))


def _covering(ranges: DataFrame, cuts: DataFrame) -> DataFrame:
    """(topic, partition, segment, batch_id): the batches that read each segment."""
    first = cuts.select(*_PARTITION, F.col("at").alias("from_offset"), F.col("segment").alias("first"))
    end = cuts.select(*_PARTITION, F.col("at").alias("until_offset"), F.col("segment").alias("end"))
    return (ranges.join(first, [*_PARTITION, "from_offset"]).join(end, [*_PARTITION, "until_offset"])
            .select(*_PARTITION, "batch_id", F.explode(F.sequence("first", F.col("end") - 1)).alias("segment"))
            .distinct())


def batch_ledgers(log: DataFrame, batches: DataFrame) -> DataFrame:
    """Per batch and item, the ledger of the batch's messages, each counted once in it.

    Batches without accepted movements have no rows. Messages and cuts meet in blocks of
    offsets, so no task holds a whole topic partition.
    """
    ranges = batches.filter("from_offset < until_offset").select(
        "batch_id", *_PARTITION, "from_offset", "until_offset")
    cuts = _cuts(ranges)
    steps = (cuts.withColumn("block", F.explode(F.sequence(offset_block(F.col("at")),
                                                           offset_block(F.col("next") - 1))))
             .select(*_PARTITION, "block", F.greatest("at", F.col("block") * BLOCK).alias("offset"), "segment",
                     F.lit(0).alias("message")))
    messages = supply_decode_frame(log).filter("reason IS NULL").select(
        *_PARTITION, offset_block(F.col("offset")).alias("block"), "offset", "item", "kind", "quantity",
        F.lit(1).alias("message"))
    before = (Window.partitionBy(*_PARTITION, "block").orderBy("offset", "message")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    by_segment = (messages.unionByName(steps, allowMissingColumns=True)
                  .withColumn("segment", F.last("segment", ignorenulls=True).over(before))
                  .filter("message = 1 AND segment IS NOT NULL")
                  .groupBy(*_PARTITION, "segment", "item", "kind").agg(F.sum("quantity").alias("quantity")))
    return ledger_by(by_segment.join(_covering(ranges, cuts), [*_PARTITION, "segment"]), "batch_id", "item")
