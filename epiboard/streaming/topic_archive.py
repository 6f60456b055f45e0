"""Archive topic messages by topic and day, under the archive's own positions.

Topics delete their old messages. Each micro-batch's messages are written below
``messages/topic=T/day=D`` under a name that no other write has. Only then is that name
recorded, together with the next offset of every partition. Readers leave out messages of
unrecorded writes, and a write leaves out messages before the recorded offsets. So a write
that dies halfway, a replayed micro-batch and a lost stream checkpoint neither lose nor
repeat a message.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epiboard.functions.dates import DAY_PATTERN, format_instant, session_zone
from epiboard.operators.decode import case_decode_frame, supply_decode_frame
from epiboard.operators.offsets import CASE_TOPIC, SUPPLY_TOPIC
from epiboard.schemas import TOPIC_LOG
from epiboard.sources.sinks import finished_names, path_exists

POSITIONS = "topic string, partition int, offset long"


def _local_day(df: DataFrame, tz: str):
    return format_instant(F.col("msg_time"), DAY_PATTERN, tz, session_zone(df.sparkSession))


def read_positions(spark: SparkSession, archive: str) -> DataFrame:
    """The next offset that the archive will read in each topic partition."""
    finished = finished_names(spark, f"{archive}/positions")
    if not finished:
        return spark.createDataFrame([], POSITIONS)
    return spark.read.schema(POSITIONS).parquet(f"{archive}/positions/{max(finished)}")


def _next_name(spark: SparkSession, archive: str) -> str:
    """A name that sorts after those of all recorded writes and that no unfinished one has."""
    newest = max(finished_names(spark, f"{archive}/positions"), default="0")
    return f"{int(newest.partition('-')[0]) + 1:012d}-{uuid.uuid4().hex[:12]}"


def _record(messages: DataFrame, stored: DataFrame, archive: str, name: str) -> None:
    """Store the positions after ``messages``, which makes the write of that name count."""
    ends = messages.select("topic", "partition", (F.col("offset") + 1).alias("offset"))
    (stored.unionByName(ends).groupBy("topic", "partition").agg(F.max("offset").alias("offset"))
     .coalesce(1).write.parquet(f"{archive}/positions/{name}"))


def begin_at_end(log: DataFrame, archive: str) -> None:
    """Let a new archive begin after the messages that ``log`` holds now.

    An archive that has positions goes on from them.
    """
    spark = log.sparkSession
    if not finished_names(spark, f"{archive}/positions"):
        _record(log, read_positions(spark, archive), archive, _next_name(spark, archive))


def archive_writer(archive: str, tz: str = "Asia/Shanghai"):
    """A ``foreachBatch`` function: the messages by topic and local day, then the positions."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored, name = read_positions(spark, archive), _next_name(spark, archive)
        # One row for each topic partition.
        known = F.broadcast(stored.withColumnRenamed("offset", "_position"))
        new = (batch.join(known, ["topic", "partition"], "left")
               .filter(F.col("_position").isNull() | (F.col("offset") >= F.col("_position")))
               .select(*TOPIC_LOG.names)).persist()
        try:
            (new.withColumn("day", _local_day(new, tz)).withColumn("write", F.lit(name))
             .write.mode("append").partitionBy("topic", "day", "write").parquet(f"{archive}/messages"))
            _record(new, stored, archive, name)
        finally:
            new.unpersist()
    return write


def start_topic_archive(log_stream: DataFrame, archive: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Start the query; it fires every minute unless told otherwise.

    A partition without a stored position is read from its first kept message on; see
    :func:`begin_at_end` for the other start. Each partition's messages must come in the order of
    their offsets, as topics deliver them. One query writes to an archive at a time.
    """
    return (log_stream.writeStream.queryName("topic_archive").option("checkpointLocation", checkpoint)
            .foreachBatch(archive_writer(archive)).trigger(**(trigger or {"processingTime": "1 minute"})).start())


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """All archived messages with the log's columns and their ``day``.

    Filters on topic and day read only those folders.
    """
    schema = f"{', '.join(f'{field.name} {field.dataType.simpleString()}' for field in TOPIC_LOG)}, day string"
    if not path_exists(spark, f"{archive}/messages"):
        return spark.createDataFrame([], schema)
    return (spark.read.schema(f"{schema}, write string").parquet(f"{archive}/messages")
            .filter(F.col("write").isin(finished_names(spark, f"{archive}/positions")))
            .select(*TOPIC_LOG.names, "day"))


def archive_summary(archived: DataFrame, tz: str = "Asia/Shanghai") -> DataFrame:
    """Messages, those that cannot be decoded and bytes of text for each topic and local day."""
    frames = [decode(archived.filter(F.col("topic") == topic)).select("topic", "msg_time", "value", "reason")
              for topic, decode in ((CASE_TOPIC, case_decode_frame), (SUPPLY_TOPIC, supply_decode_frame))]
    both = frames[0].unionByName(frames[1])
    return both.groupBy("topic", _local_day(both, tz).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), F.count("reason").alias("rejected"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint").alias("bytes"))
