"""The five case result tables and the dashboard queries over them.

``case_result_tables`` computes, in one batch, exactly what the streaming
refresh keeps current: three detail tables holding the latest report per key
and two running aggregates. The dashboard functions take those tables as
DataFrames, so they run unchanged over tables read back from storage.

"Latest day" is always the newest day of the national table, even when the
table being queried lags behind it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiboard.functions.dates import parse_day, recent_day_bounds
from epiboard.operators import cases
from epiboard.operators.ranking import rank_rows
from epiboard.session import shared_dir
from epiboard.schemas import MEASURES

# The province left out of the province comparison (Hong Kong).
EXCLUDED_PROVINCE = "香港"

DEFAULT_AS_OF = dt.datetime(2022, 12, 31, 12, 0, 0, tzinfo=dt.timezone.utc)


def area_groups(reports: DataFrame, stamp: Column | None = None) -> DataFrame:
    """One pre-aggregated row per (day, province, city, parent) of the reports.

    It carries the latest report's counts, the latest snapshot's counts
    (reports with a history URL) and the sums of the counts. Every result
    table below is a small aggregation of these rows, so the log is parsed
    and shuffled once for all of them. The three parts combine across
    batches (a greater struct wins, sums add), which lets a stream write one
    such row set per micro-batch. With ``stamp``, rows and structs carry the
    write time as ``update_time``.
    """
    extra = [stamp.alias("update_time")] if stamp is not None else []

    def latest(cond=None):
        row = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(cases.LATEST_ORDER)],
                       *MEASURES, *extra)
        return F.max(row if cond is None else F.when(cond, row))

    return reports.groupBy("date_id", "province", "city", "parent_id").agg(
        latest().alias("_latest"),
        latest(F.col("history_url").isNotNull()).alias("_snapshot"),
        *[F.sum(m).cast("bigint").alias(f"_sum_{m}") for m in MEASURES],
        *[F.max(e).alias("update_time") for e in extra])


def combine_area_groups(deltas: DataFrame) -> DataFrame:
    """Merge area-group rows written in several batches into one row per group."""
    stamped = "update_time" in deltas.columns
    return deltas.groupBy("date_id", "province", "city", "parent_id").agg(
        F.max("_latest").alias("_latest"), F.max("_snapshot").alias("_snapshot"),
        *[F.sum(f"_sum_{m}").cast("bigint").alias(f"_sum_{m}") for m in MEASURES],
        *([F.max("update_time").alias("update_time")] if stamped else []))


def _stamp_of(groups: DataFrame, field: str) -> list[str]:
    struct_fields = groups.schema[field].dataType.fieldNames()
    return ["update_time"] if "update_time" in struct_fields else []


def _latest_of(groups: DataFrame, keys: list[str], field: str) -> DataFrame:
    carried = MEASURES + _stamp_of(groups, field)
    return (groups.groupBy(*keys).agg(F.max(field).alias("_r"))
            .filter(F.col("_r").isNotNull())
            .select(*keys, *[F.col(f"_r.{m}").alias(m) for m in carried]))


def city_daily_table(reports: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """The latest report per (day, province, city) among city reports."""
    g = area_groups(reports) if groups is None else groups
    return _latest_of(g.filter(F.col("city").isNotNull()), ["date_id", "province", "city"],
                      "_latest")


def province_daily_table(reports: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """The latest snapshot report per (day, province)."""
    g = area_groups(reports) if groups is None else groups
    return _latest_of(g.filter(F.col("city").isNull()), ["date_id", "province"], "_snapshot")


def focus_city_daily_table(reports: DataFrame, province: str = cases.FOCUS_PROVINCE,
                           exclude: str = cases.UNDETERMINED_MARKER,
                           groups: DataFrame | None = None) -> DataFrame:
    """The latest report per (day, province, city) of the focus province's cities."""
    g = area_groups(reports) if groups is None else groups
    rows = g.filter(F.col("city").isNotNull() & (F.col("province") == province)
                    & ~F.col("city").contains(exclude))
    return _latest_of(rows, ["date_id", "province", "city"], "_latest")


def _stamp_agg(groups: DataFrame) -> list[Column]:
    return [F.max("update_time").alias("update_time")] if "update_time" in groups.columns else []


def national_daily_table(reports: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Sums of the five counts per day over all province reports."""
    g = area_groups(reports) if groups is None else groups
    return (g.filter(F.col("city").isNull()).groupBy("date_id")
            .agg(*[F.sum(f"_sum_{m}").cast("bigint").alias(m) for m in MEASURES],
                 *_stamp_agg(g)))


def imported_daily_table(reports: DataFrame, marker: str = cases.IMPORTED_MARKER,
                         groups: DataFrame | None = None) -> DataFrame:
    """Imported sums per (day, province), keeping the greatest parent id (null lowest)."""
    g = area_groups(reports) if groups is None else groups
    sums = (g.filter(F.col("city").contains(marker))
            .groupBy("date_id", "parent_id", "province")
            .agg(F.sum("_sum_confirmed").cast("bigint").alias("confirmed"), *_stamp_agg(g)))
    return reduce_imported(sums)


def reduce_imported(groups: DataFrame) -> DataFrame:
    """Collapse (day, parent, province) groups to one row per (day, province)."""
    order = F.struct(F.col("parent_id").isNotNull(), F.col("parent_id"))
    carried = [c for c in groups.columns if c not in ("date_id", "province")]
    return (groups.groupBy("date_id", "province")
            .agg(F.max_by(F.struct(*carried), order).alias("_g"))
            .select("date_id", "province", *[F.col(f"_g.{c}").alias(c) for c in carried]))


def case_result_tables(reports: DataFrame) -> dict[str, DataFrame]:
    """All five result tables, derived from one pre-aggregation of the reports.

    The grouped rows are bounded by days times areas, not by the number of
    messages; they are checkpointed in the shared folder so that every table
    reads them instead of parsing the log again.
    """
    shared_dir(reports.sparkSession)
    return tables_from_groups(area_groups(reports).checkpoint())


def tables_from_groups(groups: DataFrame) -> dict[str, DataFrame]:
    """The five result tables of (combined) area-group rows."""
    return {
        "city_daily": city_daily_table(None, groups),
        "province_daily": province_daily_table(None, groups),
        "national_daily": national_daily_table(None, groups),
        "imported_daily": imported_daily_table(None, groups=groups),
        "focus_city_daily": focus_city_daily_table(None, groups=groups),
    }


def latest_day(national: DataFrame) -> DataFrame:
    """The newest non-null day of the national table; no row when it has none."""
    return (national.agg(F.max("date_id").alias("date_id"))
            .filter(F.col("date_id").isNotNull()))


def at_latest_day(df: DataFrame, national: DataFrame) -> DataFrame:
    """Rows of ``df`` on the national table's latest day (a one-row broadcast)."""
    return df.join(F.broadcast(latest_day(national)), "date_id", "left_semi")


def latest_cities(city: DataFrame, national: DataFrame) -> DataFrame:
    return at_latest_day(city, national).select("date_id", "province", "city", *MEASURES)


def province_map(province: DataFrame, national: DataFrame) -> DataFrame:
    return at_latest_day(province, national).select(
        F.col("province").alias("name"), F.col("current_confirmed").alias("value"), "date_id")


def province_comparison(province: DataFrame, national: DataFrame,
                        exclude: str = EXCLUDED_PROVINCE) -> DataFrame:
    return (at_latest_day(province, national)
            .filter(~F.col("province").eqNullSafe(exclude))
            .select("province", *MEASURES, "date_id"))


def recent_days(national: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                days: int = 30) -> DataFrame:
    """National rows whose valid day has its UTC midnight in ``[as_of - days, as_of]``.

    The bounds are literal day keys as well as dates, so a table partitioned
    by ``date_id`` is pruned at the scan.
    """
    first, last = recent_day_bounds(as_of, days)
    lo, hi = first.strftime("%Y%m%d"), last.strftime("%Y%m%d")
    return (national.filter(F.col("date_id").between(lo, hi))
            .withColumn("date", parse_day(F.col("date_id")))
            .filter(F.col("date").between(F.lit(first), F.lit(last)))
            .select("date_id", "date", *MEASURES))


def _series(rows: DataFrame, order_col: str, out_names: dict[str, str]) -> DataFrame:
    """One row of aligned arrays, ascending by ``order_col``; no rows give empty arrays.

    One ``collect_list`` of structs keeps the arrays aligned (separate lists
    would drop nulls independently). Callers bound the input first: a day,
    a province, a 30-day window.
    """
    packed = F.sort_array(F.collect_list(F.struct(order_col, *MEASURES)))
    return rows.agg(packed.alias("_s"), F.max("date_id").alias("_day")).select(
        *[F.col(f"_s.{src}").alias(dst) for src, dst in out_names.items()], "_day")


def national_trend(national: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                   days: int = 30) -> DataFrame:
    """The national trend over recent days as one row of aligned arrays."""
    names = {"date_id": "date_ids", **{m: m for m in MEASURES}}
    return _series(recent_days(national, as_of, days), "date_id", names).drop("_day")


def imported_top10(imported: DataFrame, national: DataFrame, k: int = 10) -> DataFrame:
    """The k provinces with most imported cases on the latest day, ranked."""
    top = (at_latest_day(imported, national)
           .orderBy(F.col("confirmed").desc(), F.col("province").asc_nulls_first())
           .limit(k))
    # At most k rows remain, so numbering them in one task is bounded.
    w = Window.orderBy(F.col("confirmed").desc(), F.col("province").asc_nulls_first())
    return top.select(F.row_number().over(w).alias("rank"), F.col("province").alias("name"),
                      F.col("confirmed").alias("value"), "date_id")


def focus_city_series(focus: DataFrame, national: DataFrame) -> DataFrame:
    """Focus-province cities of the latest day as one row of aligned arrays.

    The row exists whenever the national table has a latest day; without
    matching cities its arrays are empty and its day is null.
    """
    names = {"city": "cities", **{m: m for m in MEASURES}}
    rows = at_latest_day(focus, national)
    series = _series(rows, "city", names).withColumnRenamed("_day", "date_id")
    return series.where(latest_day(national).exists())


def national_history(national: DataFrame) -> DataFrame:
    """Every national row with a day, numbered in ascending day order."""
    rows = national.filter(F.col("date_id").isNotNull())
    return rank_rows(rows, [F.col("date_id").asc()], "seq").select(
        "seq", "date_id", *MEASURES)


def imported_ranking(imported_groups: DataFrame) -> DataFrame:
    """All imported groups over all days, ranked by confirmed, largest first."""
    order = [F.col("confirmed").desc(), F.col("date_id").asc_nulls_first(),
             F.col("province").asc_nulls_first(), F.col("parent_id").asc_nulls_first()]
    return rank_rows(imported_groups, order).select(
        "rank", "date_id", "parent_id", "province", "confirmed")
