"""Data-quality and trend analytics over the case topic.

These look at how reports arrive (late, repeated, spelled differently) and
at how the cumulative counts move from day to day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiboard.functions.dates import DAY_PATTERN, format_instant, parse_day, session_zone
from epiboard.operators import cases
from epiboard.plans.case_tables import case_result_tables
from epiboard.session import shared_dir
from epiboard.sources.sinks import latest_per_key

# Day from which forecast x-values are counted.
FORECAST_EPOCH = dt.date(2022, 1, 1)

# Repeated hashes up to this number are broadcast to the tasks that read the texts.
SMALL_TABLE = 1_000_000

# Unicode-aware leading or trailing white space.
EDGE_SPACE = r"(?U)^\s+|\s+$"


def formatted_time(log: DataFrame, tz: str = "Asia/Shanghai",
                   pattern: str = DAY_PATTERN) -> DataFrame:
    """Each message's time as wall-clock text in ``tz``."""
    return log.select("partition", "offset",
                      format_instant(F.col("msg_time"), pattern, tz,
                                     session_zone(log.sparkSession)).alias("local_day"))


def parsed_dates(reports: DataFrame) -> DataFrame:
    """Distinct day keys with their strict calendar date, null when not a real day."""
    keys = reports.select("date_id").filter(F.col("date_id").isNotNull()).distinct()
    return keys.select("date_id", parse_day(F.col("date_id")).alias("date"))


def late_case_reports(reports: DataFrame, block_bits: int = 20) -> DataFrame:
    """Reports whose day is older than a day already seen earlier in their partition.

    A topic partition may hold a large share of the log, so the running
    maximum is built in two levels: inside blocks of 2**block_bits offsets,
    and across blocks from each block's maximum. No task holds more than one
    block.
    """
    # Both the in-block window and the block summaries read this narrow
    # projection (a few bytes per report), checkpointed in the shared folder
    # so that the log is decoded once.
    shared_dir(reports.sparkSession)
    rows = (reports.select("partition", "offset", "date_id")
            .withColumn("_block", F.shiftright(F.col("offset"), block_bits))
            .checkpoint())
    earlier = (Window.partitionBy("partition", "_block").orderBy("offset")
               .rowsBetween(Window.unboundedPreceding, -1))
    windowed = rows.withColumn("_in_block", F.max("date_id").over(earlier))
    blocks = rows.groupBy("partition", "_block").agg(F.max("date_id").alias("_block_max"),
                                                     F.min("offset").alias("_first"))
    before = (Window.partitionBy("partition").orderBy("_first")
              .rowsBetween(Window.unboundedPreceding, -1))
    prior = blocks.select("partition", "_block",
                          F.max("_block_max").over(before).alias("_prior"))
    newest = F.greatest(F.col("_in_block"), F.col("_prior"))
    return (windowed.join(prior, ["partition", "_block"], "left")
            .withColumn("newest_seen", newest)
            .filter(F.col("date_id").isNotNull() & (F.col("date_id") < F.col("newest_seen")))
            .select("partition", "offset", "date_id", "newest_seen",
                    F.datediff(parse_day(F.col("newest_seen")), parse_day(F.col("date_id")))
                    .alias("days_behind")))


def duplicate_case_messages(log: DataFrame) -> DataFrame:
    """Message texts sent more than once, with where each first appeared.

    Texts are counted by their hash first, so only those whose hash repeats are
    shuffled and compared in full.
    """
    shared_dir(log.sparkSession)
    first = F.min(F.struct("msg_time", "partition", "offset"))
    texts = log.filter(F.col("value").isNotNull() & (F.length("value") > 0)).withColumn(
        "_hash", F.xxhash64("value"))
    repeated = (texts.groupBy("_hash").agg(F.count(F.lit(1)).alias("_many")).filter("_many > 1")
                .select("_hash").checkpoint())
    if repeated.count() <= SMALL_TABLE:
        repeated = F.broadcast(repeated)
    return (texts.join(repeated, "_hash", "left_semi")
            .groupBy("value")
            .agg(F.count(F.lit(1)).alias("copies"), first.alias("_first"))
            .filter(F.col("copies") > 1)
            .select("value", "copies", F.col("_first.partition").alias("first_partition"),
                    F.col("_first.offset").alias("first_offset")))


def city_name_variants(reports: DataFrame) -> DataFrame:
    """City names of one province that differ only by surrounding white space."""
    rows = reports.filter(F.col("province").isNotNull() & F.col("city").isNotNull())
    return (rows.withColumn("canonical", F.regexp_replace("city", EDGE_SPACE, ""))
            .groupBy("province", "canonical")
            .agg(F.count_distinct("city").alias("variants"),
                 F.count(F.lit(1)).alias("reports"))
            .filter(F.col("variants") > 1))


def _kept(reports: DataFrame) -> DataFrame:
    cols = ["date_id", "province", "city", "history_url", "confirmed", "cured", "dead",
            *cases.LATEST_ORDER]
    return latest_per_key(reports.select(*cols), ["date_id", "province", "city"],
                          cases.LATEST_ORDER)


def province_city_reconciliation(reports: DataFrame) -> DataFrame:
    """A province's confirmed count next to the sum over its cities, per day.

    Both sides come from the latest report per key, and one conditional
    aggregation per (day, province) lines them up without a join.
    """
    kept = _kept(reports)
    is_snapshot = F.col("city").isNull() & F.col("history_url").isNotNull()
    is_city = F.col("city").isNotNull()
    grouped = (kept.filter(is_snapshot | is_city)
               .groupBy("date_id", "province")
               .agg(F.max(F.when(is_snapshot, F.col("confirmed"))).alias("province_confirmed"),
                    F.sum(F.when(is_city, F.col("confirmed"))).cast("bigint")
                    .alias("cities_confirmed")))
    return grouped.withColumn("diff", F.col("province_confirmed") - F.col("cities_confirmed"))


def history_snapshot_overlap(reports: DataFrame) -> DataFrame:
    """Days a province is counted both from a snapshot and from history."""
    rows = reports.filter(F.col("city").isNull() & F.col("date_id").isNotNull()
                          & F.col("province").isNotNull())
    snapshot = F.col("history_url").isNotNull()
    return (rows.groupBy("date_id", "province")
            .agg(F.count(F.when(snapshot, 1)).alias("snapshots"),
                 F.count(F.when(~snapshot, 1)).alias("histories"),
                 F.sum("confirmed").cast("bigint").alias("confirmed_total"))
            .filter((F.col("snapshots") > 0) & (F.col("histories") > 0)))


def _latest_province_days(reports: DataFrame, snapshots_only: bool) -> DataFrame:
    cond = (F.col("city").isNull() & F.col("province").isNotNull()
            & parse_day(F.col("date_id")).isNotNull())
    if snapshots_only:
        cond = cond & F.col("history_url").isNotNull()
    return _kept(reports.filter(cond))


def province_daily_increase(reports: DataFrame) -> DataFrame:
    """Change of cumulative confirmed, cured and dead since the province's previous day.

    After keeping one report per (day, province) a province has one row per
    day, so its window holds a calendar's worth of rows at most.
    """
    kept = _latest_province_days(reports, snapshots_only=False)
    w = Window.partitionBy("province").orderBy("date_id")
    return kept.select(
        "date_id", "province", F.lag("date_id").over(w).alias("prev_date_id"),
        *[(F.col(c) - F.lag(c).over(w)).alias(f"new_{c}") for c in ("confirmed", "cured", "dead")])


def approx_distinct_cities_daily(reports: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (province, city) pairs per day, from a HyperLogLog++ sketch."""
    rows = reports.filter(F.col("city").isNotNull() & F.col("date_id").isNotNull())
    return (rows.groupBy("date_id")
            .agg(F.approx_count_distinct(F.struct("province", "city"), rsd)
                 .cast("double").alias("cities_estimate")))


def confirmed_forecast(reports: DataFrame, window_days: int = 14) -> DataFrame:
    """Next-day cumulative confirmed per province from a least-squares line.

    Uses each province's latest ``window_days`` snapshot days up to the
    national table's newest day; the fit is a single aggregation of sums.
    Both inputs come from the result tables' shared pre-aggregation, so the
    log is parsed once.
    """
    tables = case_result_tables(reports)
    return forecast_from_tables(tables["province_daily"], tables["national_daily"], window_days)


def forecast_from_tables(province: DataFrame, national: DataFrame,
                         window_days: int = 14) -> DataFrame:
    """The forecast over a province snapshot table and a national table."""
    latest_national = national.agg(F.max("date_id")).scalar()
    kept = province.filter(F.col("province").isNotNull()
                           & parse_day(F.col("date_id")).isNotNull()
                           & (F.col("date_id") <= latest_national))
    recent = Window.partitionBy("province").orderBy(F.col("date_id").desc())
    x = F.datediff(parse_day(F.col("date_id")), F.lit(FORECAST_EPOCH)).cast("double")
    pts = (kept.withColumn("_rn", F.row_number().over(recent))
           .filter(F.col("_rn") <= window_days)
           .select("province", x.alias("x"), F.col("confirmed").cast("double").alias("y")))
    fit = (pts.groupBy("province")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
                F.sum(F.col("x") * F.col("x")).alias("sxx"),
                F.sum(F.col("x") * F.col("y")).alias("sxy"), F.max("x").alias("last_x"))
           .filter(F.col("n") >= 2))
    slope = ((F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy"))
             / (F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")))
    fit = fit.withColumn("slope", slope)
    intercept = (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n")
    return fit.select("province", F.col("n").cast("int").alias("days"), "slope",
                      (intercept + F.col("slope") * (F.col("last_x") + 1)).alias("forecast"))
