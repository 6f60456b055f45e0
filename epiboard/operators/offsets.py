"""Consumer positions over topic logs: next offsets, resumption, lag and gaps.

A position is the next offset a consumer group will read in one topic
partition. Tables of positions have one row per (topic, partition, group), so
they stay small however large the logs grow; where they are broadcast, that
is the bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_GROUP = "ledger-sync-00"
SUPPLY_TOPIC = "item_data"
CASE_TOPIC = "city_data"


def next_offsets(log: DataFrame, group_id: str = DEFAULT_GROUP) -> DataFrame:
    """Per (topic, partition) present in ``log``: one more than its greatest offset."""
    return (log.groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("offset"))
            .select("topic", "partition", F.lit(group_id).alias("group_id"), "offset"))


def stored_positions(offsets: DataFrame, group_id: str = DEFAULT_GROUP,
                     topic: str = SUPPLY_TOPIC) -> DataFrame:
    """A group's position per partition of a topic; the greatest stored one counts."""
    return (offsets.filter((F.col("topic") == topic) & (F.col("group_id") == group_id))
            .groupBy("partition").agg(F.max("offset").alias("_position")))


def resume_messages(log: DataFrame, offsets: DataFrame, group_id: str = DEFAULT_GROUP,
                    topic: str = SUPPLY_TOPIC) -> DataFrame:
    """Messages of ``topic`` at or after the group's stored positions.

    Partitions without a position give all their rows. Works on a batch log
    and, as a stream-static join, on a streaming one.
    """
    positions = F.broadcast(stored_positions(offsets, group_id, topic))
    return (log.filter(F.col("topic") == topic)
            .join(positions, "partition", "left")
            .filter(F.col("_position").isNull() | (F.col("offset") >= F.col("_position")))
            .select(*log.columns))


def kafka_starting_offsets(offsets: DataFrame, group_id: str, topic: str) -> str:
    """Kafka's ``startingOffsets`` JSON for a group's stored positions.

    Only one row per partition reaches the driver.
    """
    positions = stored_positions(offsets, group_id, topic)
    packed = positions.agg(F.to_json(F.create_map(
        F.lit(topic),
        F.map_from_entries(F.collect_list(F.struct(F.col("partition").cast("string"),
                                                   F.col("_position")))))).alias("j"))
    row = packed.first()
    return row["j"] if row and row["j"] else "latest"


def log_extent(log: DataFrame) -> DataFrame:
    """First offset and log end (one past the last offset) per topic partition."""
    return log.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("log_end"))


def consumer_lag(log: DataFrame, offsets: DataFrame) -> DataFrame:
    """How far each stored position lags behind the end of its partition."""
    positions = offsets.groupBy("topic", "partition", "group_id").agg(
        F.max("offset").alias("offset"))
    joined = positions.join(log_extent(log), ["topic", "partition"], "inner")
    return joined.select(
        "topic", "partition", "group_id", "offset", "log_end",
        F.greatest(F.col("log_end") - F.col("offset"), F.lit(0)).alias("lag"),
        (F.col("offset") > F.col("log_end")).alias("stale"),
        (F.col("offset") < F.col("first_offset")).alias("expired"))


def log_offset_gaps(log: DataFrame, block_bits: int = 20) -> DataFrame:
    """Holes between consecutive present offsets of each topic partition.

    A partition may hold a large share of a log, so offsets are cut into
    blocks of 2**block_bits: neighbours are compared inside a block, and the
    last offset of each block with the first of the next non-empty one. No
    task ever holds more than one block.
    """
    rows = (log.select("topic", "partition", "offset")
            .withColumn("_block", F.shiftright(F.col("offset"), block_bits)))
    inside = Window.partitionBy("topic", "partition", "_block").orderBy("offset")
    inner = (rows.withColumn("_prev", F.lag("offset").over(inside))
             .filter(F.col("offset") - F.col("_prev") > 1)
             .select("topic", "partition", (F.col("_prev") + 1).alias("gap_start"),
                     (F.col("offset") - 1).alias("gap_end")))
    blocks = rows.groupBy("topic", "partition", "_block").agg(
        F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    across = Window.partitionBy("topic", "partition").orderBy("_block")
    edges = (blocks.withColumn("_prev_hi", F.lag("_hi").over(across))
             .filter(F.col("_lo") - F.col("_prev_hi") > 1)
             .select("topic", "partition", (F.col("_prev_hi") + 1).alias("gap_start"),
                     (F.col("_lo") - 1).alias("gap_end")))
    return (inner.unionByName(edges)
            .withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1))
