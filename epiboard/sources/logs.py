"""Readers for the raw inputs: topic logs, crawled pages, history documents
and stored consumer positions.

Every reader applies a fixed schema, so no job pays for schema inference and
a malformed file fails loudly instead of changing column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiboard import schemas


# Bytes of segments that a stream takes into one micro-batch, so that a backlog is
# worked off in steps.
BATCH_BYTES = 4 << 30


def read_topic_log(spark: SparkSession, path: str) -> DataFrame:
    """A topic log stored as Parquet segments: topic, partition, offset, msg_time, value."""
    return spark.read.schema(schemas.TOPIC_LOG).parquet(path)


def read_topic_stream(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The same log read as a stream of Parquet segment files.

    ``path`` is a folder of segments or a glob naming them; new segments are
    picked up as they land, and the stream's checkpoint records which ones were
    read. A micro-batch takes BATCH_BYTES of segments, or so many files if
    ``max_files_per_trigger`` is given.
    """
    reader = spark.readStream.schema(schemas.TOPIC_LOG)
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(path)


def read_published(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """Messages published as text segments, with the log's columns; they have no offsets or times yet."""
    none = {name: F.lit(None) for name in ("partition", "offset", "msg_time")}
    values = spark.read.text(path).withColumns({"topic": F.lit(topic), **none})
    return values.select(*[F.col(field.name).cast(field.dataType) for field in schemas.TOPIC_LOG])


def read_kafka_topic(spark: SparkSession, servers: str, topic: str,
                     starting_offsets: str = "latest", stream: bool = True) -> DataFrame:
    """A Kafka topic with the log's columns; the value bytes are read as UTF-8 text.

    ``starting_offsets`` is ``latest``, ``earliest`` or Kafka's JSON map of
    partition offsets (see :func:`epiboard.operators.offsets.kafka_starting_offsets`).
    """
    source = spark.readStream if stream else spark.read
    raw = (source.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(F.col("topic"), F.col("partition"), F.col("offset"),
                      F.col("timestamp").alias("msg_time"),
                      F.col("value").cast("string").alias("value"))


def read_case_messages(spark: SparkSession, source: str, stream: bool = True,
                       servers: str | None = None) -> DataFrame:
    """The case topic (``city_data``): Kafka when ``servers`` is given, else segments at ``source``.

    Without stored positions a Kafka subscription starts at the latest offset.
    """
    if servers:
        return read_kafka_topic(spark, servers, "city_data", "latest", stream)
    return read_topic_stream(spark, source) if stream else read_topic_log(spark, source)


def read_supply_messages(spark: SparkSession, source: str, offsets: DataFrame | None = None,
                         group_id: str = "ledger-sync-00", stream: bool = True,
                         servers: str | None = None) -> DataFrame:
    """The supply topic (``item_data``), continuing from a group's stored positions if any."""
    from epiboard.operators.offsets import kafka_starting_offsets, resume_messages
    if servers:
        start = (kafka_starting_offsets(offsets, group_id, "item_data")
                 if offsets is not None else "latest")
        return read_kafka_topic(spark, servers, "item_data", start, stream)
    log = read_topic_stream(spark, source) if stream else read_topic_log(spark, source)
    return resume_messages(log, offsets, group_id) if offsets is not None else log


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Crawled snapshot pages: page_id, url, date_id, fetched_at, html."""
    return spark.read.schema(schemas.AREA_PAGES).parquet(path)


def read_history_docs(spark: SparkSession, path: str) -> DataFrame:
    """Fetched province history documents: url, fetched_at, body."""
    return spark.read.schema(schemas.HISTORY_DOCS).parquet(path)


def read_consumer_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Stored consumer positions: topic, partition, group_id, offset."""
    return spark.read.schema(schemas.CONSUMER_OFFSETS).parquet(path)


def read_ledger_batches(spark: SparkSession, path: str) -> DataFrame:
    """Offsets that each batch of the ledger read, and when it was committed."""
    return spark.read.schema(schemas.LEDGER_BATCHES).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Where a named input table lives inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def segments_glob(tables_dir: str, name: str) -> str:
    """A glob that matches exactly the named table, as stream sources want a glob."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"
