"""Date and time helpers on columns.

Day keys are ``yyyyMMdd`` text. Times are instants; rendering them as local
wall-clock text takes an explicit zone so results do not depend on the
machine's zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DAY_KEY = r"^[0-9]{8}$"
DAY_PATTERN = "yyyyMMdd"
STAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"


def session_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone")


def wall_clock(ts: Column, tz: str, session_tz: str) -> Column:
    """A timestamp that renders, in the session zone, as ``ts``'s wall-clock in ``tz``."""
    return F.from_utc_timestamp(F.to_utc_timestamp(ts, session_tz), tz)


def format_instant(ts: Column, pattern: str, tz: str, session_tz: str) -> Column:
    """Render an instant as text in ``tz`` using a datetime ``pattern``."""
    return F.date_format(wall_clock(ts, tz, session_tz), pattern)


def parse_day(day: Column) -> Column:
    """Strict ``yyyyMMdd`` parse: eight ASCII digits forming a real date, else null."""
    return F.when(day.rlike(DAY_KEY), F.try_to_date(day, DAY_PATTERN))


def with_formatted_time(df: DataFrame, col: str, out: str, pattern: str = DAY_PATTERN,
                        tz: str = "Asia/Shanghai") -> DataFrame:
    """Add ``out``: instant ``col`` shown as wall-clock text in ``tz``."""
    return df.withColumn(out, format_instant(F.col(col), pattern, tz,
                                             session_zone(df.sparkSession)))


def with_parsed_date(df: DataFrame, col: str, out: str = "date") -> DataFrame:
    """Add ``out``: strict date of day key ``col``, null when it is not a real day."""
    return df.withColumn(out, parse_day(F.col(col)))


def with_shifted_date(df: DataFrame, day_col: str, ts_col: str, days: int,
                      day_out: str = "shifted_day", ts_out: str = "shifted_at") -> DataFrame:
    """Shift a day key and an instant by ``days`` calendar days.

    The instant keeps its UTC time of day: a day-time interval is exactly 24
    hours per day.
    """
    return (df.withColumn(ts_out, F.col(ts_col) + F.make_dt_interval(days=F.lit(days)))
            .withColumn(day_out, F.date_format(F.date_add(parse_day(F.col(day_col)), days),
                                               DAY_PATTERN)))


def with_update_time(df: DataFrame, now: dt.datetime | None = None, tz: str = "UTC",
                     out: str = "update_time") -> DataFrame:
    """Stamp rows with the write time as ``yyyy-MM-dd HH:mm:ss`` text in ``tz``."""
    stamp = F.lit(now) if now is not None else F.current_timestamp()
    return df.withColumn(out, format_instant(stamp, STAMP_PATTERN, tz,
                                             session_zone(df.sparkSession)))


def recent_day_bounds(as_of: dt.datetime, days: int) -> tuple[dt.date, dt.date]:
    """Days whose UTC midnight lies in ``[as_of - days, as_of]``, as inclusive bounds."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    as_of = as_of.astimezone(dt.timezone.utc)
    lower = as_of - dt.timedelta(days=days)
    first = lower.date()
    if lower.time() != dt.time(0, 0):
        first += dt.timedelta(days=1)
    return first, as_of.date()


def _calendar_columns(d: Column) -> list[Column]:
    week = (F.dayofyear(F.date_add(d, F.lit(7) - F.dayofweek(d))) - 1) / 7
    return [d.alias("date"),
            F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"),
            (F.weekday(d) + 1).alias("weekday"),
            F.dayofyear(d).alias("day_of_year"),
            (F.floor(week) + 1).cast("int").alias("week_of_year"),
            F.quarter(d).alias("quarter"),
            (F.weekday(d) < 5).cast("int").alias("is_workday"),
            F.lit(0).alias("reserved")]


def calendar_dimension(spark: SparkSession, start: str = "2022-01-01",
                       end: str = "2022-12-31") -> DataFrame:
    """One row per day with year, month, day, weekday (Monday 1), day of year,
    Sunday-start week of year (1 January is in week 1), quarter, a
    Monday-to-Friday flag and a reserved 0."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date"))
    return days.select(*_calendar_columns(F.col("date")))


def calendar_over(df: DataFrame, day_col: str = "date_id") -> DataFrame:
    """The calendar dimension spanning the valid day keys of ``df``, first to last."""
    span = df.agg(F.min(parse_day(F.col(day_col))).alias("_lo"),
                  F.max(parse_day(F.col(day_col))).alias("_hi"))
    days = span.filter(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi")).alias("date"))
    return days.select(*_calendar_columns(F.col("date")))
