"""Keep the supply ledger and the consumer positions current from the supply topic.

One query does both, in the order that makes restarts safe: each
micro-batch quarantines its rejects, writes its per-item ledger delta, and
only then records the next offset per partition. Deltas live in their
batch's folder, so a replayed batch overwrites rather than adds; the ledger
is the sum of all deltas, and an item idle in later batches keeps its total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from epiboard.operators.decode import (accepted_movements, decode_supply_movements,
                                      rejected_messages, supply_decode_frame)
from epiboard.operators.offsets import DEFAULT_GROUP, next_offsets, resume_messages
from epiboard.operators.supply import LEDGER_COLUMNS, signed_movements, supply_ledger
from epiboard.sources.sinks import COMPACT_EVERY, compact, read_batches, read_summed, write_batch

LEDGER_TOTALS = T.StructType(
    [T.StructField("item", T.StringType())] + [T.StructField(c, T.LongType()) for c in LEDGER_COLUMNS])
LEDGER_SCHEMA = T.StructType(LEDGER_TOTALS.fields + [T.StructField("update_time", T.TimestampType())])
OFFSETS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("group_id", T.StringType()), T.StructField("offset", T.LongType())])
FLOW_SCHEMA = T.StructType([
    T.StructField("item", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("movements", T.LongType()), T.StructField("inflow", T.LongType()),
    T.StructField("outflow", T.LongType()), T.StructField("net", T.LongType())])

EVERY_FIVE_SECONDS = {"processingTime": "5 seconds"}


def ledger_writer(target: str, group_id: str = DEFAULT_GROUP, compact_every: int = COMPACT_EVERY):
    """A ``foreachBatch`` function: rejects, ledger delta, then next offsets.

    Each micro-batch is decoded once and the decoded frame persisted for the
    three writes. After every ``compact_every`` batches the ledger is compacted.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        frame = supply_decode_frame(batch).persist()
        try:
            write_batch(rejected_messages(frame), f"{target}/supply_rejects", batch_id)
            delta = supply_ledger(accepted_movements(frame))
            write_batch(delta.withColumn("update_time", F.current_timestamp()),
                        f"{target}/supply_ledger", batch_id)
            write_batch(next_offsets(frame, group_id), f"{target}/offsets", batch_id)
        finally:
            frame.unpersist()
        if (batch_id + 1) % compact_every == 0:
            compact_ledger(batch.sparkSession, target)
    return write


def start_supply_ledger(log_stream: DataFrame, target: str, checkpoint: str,
                        group_id: str = DEFAULT_GROUP,
                        trigger: dict | None = None) -> StreamingQuery:
    """Start the ledger query; it fires every five seconds unless told otherwise."""
    return (log_stream.writeStream.queryName("supply_ledger")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(ledger_writer(target, group_id))
            .trigger(**(trigger or EVERY_FIVE_SECONDS)).start())


def start_resumed_ledger(log_stream: DataFrame, stored_offsets: DataFrame, target: str,
                         checkpoint: str, group_id: str = DEFAULT_GROUP,
                         topic: str = "item_data", trigger: dict | None = None) -> StreamingQuery:
    """Start the ledger query from a group's stored positions (a stream-static join)."""
    resumed = resume_messages(log_stream, stored_offsets, group_id, topic)
    return start_supply_ledger(resumed, target, checkpoint, group_id, trigger)


def read_ledger(spark, target: str) -> DataFrame:
    """The ledger: per item the sum of every batch's delta, stamped with its last change."""
    return read_summed(spark, f"{target}/supply_ledger", LEDGER_SCHEMA, ["item"],
                       LEDGER_COLUMNS)


def read_offsets(spark, target: str) -> DataFrame:
    """Next offset per (topic, partition, group) recorded after the results."""
    rows = read_batches(spark, f"{target}/offsets", OFFSETS_SCHEMA)
    return rows.groupBy("topic", "partition", "group_id").agg(F.max("offset").alias("offset"))


def current_positions(stored: DataFrame, written: DataFrame) -> DataFrame:
    """Stored positions with those the ledger query recorded taking precedence."""
    keys = ["topic", "partition", "group_id"]
    kept = stored.join(written.select(*keys), keys, "left_anti")
    return kept.unionByName(written.select(*keys, "offset"))


def hourly_flow(movements: DataFrame) -> DataFrame:
    """Per item and whole UTC hour of message time: movements, inflow, outflow, net."""
    signed = signed_movements(movements)
    inflow = F.col("purchased") + F.col("allocated") + F.col("donated")
    outflow = F.col("consumed") + F.col("demanded")
    return (signed.groupBy("item", F.window("msg_time", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("movements"),
                 F.sum(inflow).cast("bigint").alias("inflow"),
                 F.sum(outflow).cast("bigint").alias("outflow"))
            .select("item", F.col("w.start").alias("window_start"), "movements", "inflow",
                    "outflow", (F.col("inflow") + F.col("outflow")).alias("net")))


def flow_writer(target: str, compact_every: int = COMPACT_EVERY):
    """A ``foreachBatch`` function writing each micro-batch's hourly flow as a delta.

    Late messages are never dropped: a message for an old hour adds to that
    hour when the deltas are summed. No state store holds the hours, so
    memory does not grow with the number of hours kept. After every ``compact_every``
    batches the deltas are compacted.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(hourly_flow(decode_supply_movements(batch)),
                    f"{target}/supply_hourly_flow", batch_id)
        if (batch_id + 1) % compact_every == 0:
            compact_hourly_flow(batch.sparkSession, target)
    return write


def start_hourly_flow(log_stream: DataFrame, target: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Start the per-item hourly flow query."""
    return (log_stream.writeStream.queryName("supply_hourly_flow")
            .option("checkpointLocation", checkpoint).foreachBatch(flow_writer(target))
            .trigger(**(trigger or {"processingTime": "0 seconds"})).start())


def read_hourly_flow(spark, target: str) -> DataFrame:
    """Hourly flow per item: the sum of every batch's delta."""
    return read_summed(spark, f"{target}/supply_hourly_flow", FLOW_SCHEMA,
                       ["item", "window_start"], ["movements", "inflow", "outflow", "net"],
                       stamp=None)


def _sum_by(keys, measures, stamp):
    def combine(df: DataFrame) -> DataFrame:
        aggs = [F.sum(m).cast("bigint").alias(m) for m in measures]
        if stamp:
            aggs.append(F.max(stamp).alias(stamp))
        return df.groupBy(*keys).agg(*aggs)
    return combine


def compact_ledger(spark, target: str) -> int | None:
    """Fold the ledger's per-batch deltas into one compaction, and the stored positions into another.

    Returns the batch id covered.
    """
    compact(spark, f"{target}/offsets", OFFSETS_SCHEMA, lambda rows: rows.groupBy(
        "topic", "partition", "group_id").agg(F.max("offset").alias("offset")))
    return compact(spark, f"{target}/supply_ledger", LEDGER_SCHEMA,
                   _sum_by(["item"], LEDGER_COLUMNS, "update_time"))


def compact_hourly_flow(spark, target: str) -> int | None:
    """Fold the hourly flow's per-batch sums into one compaction."""
    return compact(spark, f"{target}/supply_hourly_flow", FLOW_SCHEMA,
                   _sum_by(["item", "window_start"], ["movements", "inflow", "outflow", "net"],
                           None))
