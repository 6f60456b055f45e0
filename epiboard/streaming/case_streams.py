"""Keep the case result tables current from the case topic read as a stream.

Detail tables (city, province and focus-city rows) keep the latest report per
key: every micro-batch writes its own latest rows, with the report's order
columns, into its own ``batch_id=N`` folder, and readers pick the greatest
row per key. A replayed batch overwrites its folder, so it changes nothing.

Running aggregates (national and imported totals) are Spark streaming
aggregations in update mode: the state store holds one row per group, each
batch writes only the groups it changed, and readers take the newest batch
per key. No watermark is set, so a report for an old day still adds to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from epiboard.operators import cases
from epiboard.operators.decode import (accepted_reports, case_decode_frame,
                                      decode_case_reports, rejected_messages)
from epiboard.plans.case_tables import area_groups, combine_area_groups, tables_from_groups
from epiboard.schemas import MEASURES
from epiboard.sources.sinks import (BATCH_COL, COMPACT_EVERY, compact, latest_per_key, read_batches,
                                    read_latest, write_batch)

LONG, TEXT, TS = T.LongType(), T.StringType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


_ORDER = [("msg_time", TS), ("partition", T.IntegerType()), ("offset", LONG)]
_M5 = [(m, LONG) for m in MEASURES]

DETAIL_TABLES = {
    "city_daily": (["date_id", "province", "city"],
                   _schema(("date_id", TEXT), ("province", TEXT), ("city", TEXT), *_M5,
                           ("update_time", TS), *_ORDER)),
    "province_daily": (["date_id", "province"],
                       _schema(("date_id", TEXT), ("province", TEXT), *_M5, ("update_time", TS),
                               *_ORDER)),
    "focus_city_daily": (["date_id", "province", "city"],
                         _schema(("date_id", TEXT), ("province", TEXT), ("city", TEXT), *_M5,
                                 ("update_time", TS), *_ORDER)),
}
NATIONAL_SCHEMA = _schema(("date_id", TEXT), *_M5, ("update_time", TS))
IMPORTED_SCHEMA = _schema(("date_id", TEXT), ("parent_id", TEXT), ("province", TEXT),
                          ("confirmed", LONG), ("update_time", TS))
_PART = T.StructType([T.StructField(f"_o{i}", t) for i, (_, t) in enumerate(
    [("msg_time", TS), ("partition", T.IntegerType()), ("offset", LONG)])]
    + [T.StructField(m, LONG) for m in MEASURES] + [T.StructField("update_time", TS)])
_GROUPS = (["date_id", "province", "city", "parent_id"],
           _schema(("date_id", TEXT), ("province", TEXT), ("city", TEXT), ("parent_id", TEXT),
                   ("_latest", _PART), ("_snapshot", _PART),
                   *[(f"_sum_{m}", LONG) for m in MEASURES], ("update_time", TS)))
# Keys, columns and order of the five tables; of rows that are equal there the last written counts.
CASE_TABLES = {
    **{name: (keys, schema, [c for c, _ in _ORDER]) for name, (keys, schema) in DETAIL_TABLES.items()},
    "national_daily": (["date_id"], NATIONAL_SCHEMA, []),
    "imported_daily": (["date_id", "parent_id", "province"], IMPORTED_SCHEMA, []),
}
REJECTS_SCHEMA = _schema(("partition", T.IntegerType()), ("offset", LONG), ("msg_time", TS),
                         ("value", TEXT), ("reason", TEXT))


def _detail_rows(reports: DataFrame, province: str, exclude: str) -> dict[str, DataFrame]:
    city = F.col("city")
    return {
        "city_daily": reports.filter(city.isNotNull()),
        "province_daily": reports.filter(city.isNull() & F.col("history_url").isNotNull()),
        "focus_city_daily": reports.filter(city.isNotNull() & (F.col("province") == province)
                                           & ~city.contains(exclude)),
    }


def detail_writer(target: str, province: str = cases.FOCUS_PROVINCE,
                  exclude: str = cases.UNDETERMINED_MARKER, quarantine: bool = False):
    """A ``foreachBatch`` function that upserts the three detail tables.

    Each micro-batch is decoded once; the decoded frame is persisted and
    feeds the quarantine and every table.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        frame = case_decode_frame(batch).persist()
        try:
            if quarantine:
                write_batch(rejected_messages(frame), f"{target}/case_rejects", batch_id)
            reports = accepted_reports(frame)
            stamp = F.current_timestamp()
            for name, rows in _detail_rows(reports, province, exclude).items():
                keys, schema = DETAIL_TABLES[name]
                cols = [f.name for f in schema.fields if f.name != "update_time"]
                latest = latest_per_key(rows.select(*cols), keys, cases.LATEST_ORDER)
                write_batch(latest.withColumn("update_time", stamp).select(*schema.fieldNames()),
                            f"{target}/{name}", batch_id)
        finally:
            frame.unpersist()
    return write


def refresh_writer(target: str, compact_every: int = COMPACT_EVERY):
    """A ``foreachBatch`` function that keeps all five case tables from one parse.

    Each micro-batch is decoded once; its rejects go to the quarantine and
    its reports are reduced to area-group rows (latest report, latest
    snapshot, sums) written to the batch's own folder. The parts combine
    across batches; the days that a batch touches are worked out anew from them
    and written to each of the five tables. A replayed batch overwrites its
    folders, so it changes nothing. After every ``compact_every`` batches all tables are
    compacted, so a batch costs the same however long the stream has run.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        frame = case_decode_frame(batch).persist()
        try:
            write_batch(rejected_messages(frame), f"{target}/case_rejects", batch_id)
            groups = area_groups(accepted_reports(frame), F.current_timestamp())
            write_batch(groups, f"{target}/area_groups", batch_id)
            _store_tables(batch.sparkSession, target, batch_id)
        finally:
            frame.unpersist()
        if (batch_id + 1) % compact_every == 0:
            compact_case_refresh(batch.sparkSession, target)
    return write


def _store_tables(spark, target: str, batch_id: int) -> None:
    """Write the current rows of the days that a batch touched to the five tables."""
    _, schema = _GROUPS
    groups = read_batches(spark, f"{target}/area_groups", schema).filter(F.col(BATCH_COL) <= batch_id)
    # As plain values the days reach the scan, which skips files of other days. There are at most
    # as many as the calendar has, and a few that are no real days.
    days = [row.date_id for row in
            groups.filter(F.col(BATCH_COL) == batch_id).select("date_id").distinct().collect()]
    touched = F.col("date_id").isin([day for day in days if day is not None])
    if None in days:
        touched |= F.col("date_id").isNull()
    current = combine_area_groups(groups.filter(touched).drop(BATCH_COL)).persist()
    try:
        for name, rows in tables_from_groups(current).items():
            write_batch(rows, f"{target}/{name}", batch_id)
    finally:
        current.unpersist()


def start_case_refresh(log_stream: DataFrame, target: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Start the single query that keeps all five case tables current."""
    return _start(log_stream, "case_refresh", refresh_writer(target), checkpoint,
                  trigger or {"processingTime": "0 seconds"})


def compact_case_refresh(spark, target: str) -> int | None:
    """Fold the batches of the refresh's area groups and of its five tables, each into one compaction."""
    for name, (keys, schema, order) in CASE_TABLES.items():
        compact(spark, f"{target}/{name}", schema,
                lambda rows: latest_per_key(rows, keys, [*order, BATCH_COL]), sort_by="date_id")
    _, schema = _GROUPS
    return compact(spark, f"{target}/area_groups", schema, combine_area_groups, sort_by="date_id")


def _start(df: DataFrame, name: str, writer, checkpoint: str, trigger: dict,
           output_mode: str = "append") -> StreamingQuery:
    return (df.writeStream.queryName(name).outputMode(output_mode)
            .option("checkpointLocation", checkpoint).foreachBatch(writer)
            .trigger(**trigger).start())


def start_case_views(log_stream: DataFrame, target: str, checkpoint: str,
                     trigger: dict | None = None, quarantine: bool = False) -> StreamingQuery:
    """Start the detail-table query; ``trigger`` defaults to as-fast-as-possible."""
    return _start(log_stream, "case_views", detail_writer(target, quarantine=quarantine),
                  checkpoint, trigger or {"processingTime": "0 seconds"})


def _stamped_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("update_time", F.current_timestamp()), path, batch_id)
    return write


def start_national_daily(log_stream: DataFrame, target: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Start the running national totals: a streaming aggregate in update mode."""
    totals = cases.national_daily(decode_case_reports(log_stream))
    return _start(totals, "national_daily", _stamped_writer(f"{target}/national_daily"),
                  checkpoint, trigger or {"processingTime": "0 seconds"}, "update")


def start_imported_daily(log_stream: DataFrame, target: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Start the running imported totals per day, parent area and province."""
    totals = cases.imported_daily(decode_case_reports(log_stream))
    return _start(totals, "imported_daily", _stamped_writer(f"{target}/imported_daily"),
                  checkpoint, trigger or {"processingTime": "0 seconds"}, "update")


def read_detail_table(spark, target: str, name: str) -> DataFrame:
    """A detail table's current rows: the latest report per key."""
    keys, schema, order = CASE_TABLES[name]
    rows = read_latest(spark, f"{target}/{name}", schema, keys, order)
    return rows.select(*[c for c in schema.fieldNames() if c not in order])


def read_national_daily(spark, target: str) -> DataFrame:
    return read_latest(spark, f"{target}/national_daily", NATIONAL_SCHEMA, ["date_id"])


def read_imported_daily(spark, target: str) -> DataFrame:
    """One row per (day, province): the group with the greatest parent id (null lowest)."""
    groups = read_latest(spark, f"{target}/imported_daily", IMPORTED_SCHEMA,
                         ["date_id", "parent_id", "province"])
    order = F.struct(F.col("parent_id").isNotNull(), F.col("parent_id"))
    return (groups.groupBy("date_id", "province")
            .agg(F.max_by(F.struct("parent_id", "confirmed", "update_time"), order).alias("_g"))
            .select("date_id", "province", "_g.parent_id", "_g.confirmed", "_g.update_time"))


def read_case_rejects(spark, target: str) -> DataFrame:
    return read_latest(spark, f"{target}/case_rejects", REJECTS_SCHEMA, ["partition", "offset"])


def read_case_tables(spark, target: str) -> dict[str, DataFrame]:
    """All five result tables as the refresh left them."""
    return {
        "city_daily": read_detail_table(spark, target, "city_daily"),
        "province_daily": read_detail_table(spark, target, "province_daily"),
        "national_daily": read_national_daily(spark, target),
        "imported_daily": read_imported_daily(spark, target),
        "focus_city_daily": read_detail_table(spark, target, "focus_city_daily"),
    }


def table_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name, row count and confirmed total."""
    parts = [df.agg(F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows"),
                    F.sum("confirmed").cast("bigint").alias("confirmed"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = ["start_case_refresh", "compact_case_refresh",
           "start_case_views", "start_national_daily", "start_imported_daily",
           "read_case_tables", "read_detail_table", "read_national_daily",
           "read_imported_daily", "table_summary"]
