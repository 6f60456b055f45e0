"""Case-report views and aggregates over decoded reports.

Reports mix two grains: a null city marks a province report, anything else
(including ``''`` and pseudo-cities) is a city report. Counts are cumulative
levels, so they are summed across areas of one day, never across days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiboard.schemas import MEASURES
from epiboard.sources.sinks import latest_per_key

# City-name marker of imported cases, the focus province, and the city-name
# marker of cases whose city is still to be determined.
IMPORTED_MARKER = "境外输入"
FOCUS_PROVINCE = "浙江"
UNDETERMINED_MARKER = "待明确"

# Order that decides which of several reports for one key is the latest.
LATEST_ORDER = ["msg_time", "partition", "offset"]


def province_rows(reports: DataFrame) -> DataFrame:
    """Province-level reports (null city), snapshot and history alike."""
    return (reports.filter(F.col("city").isNull())
            .select("partition", "offset", "date_id", "province", "location_id",
                    "history_url", *MEASURES))


def city_rows(reports: DataFrame) -> DataFrame:
    """City-level reports: every non-null city, ``''`` and pseudo-cities included."""
    return (reports.filter(F.col("city").isNotNull())
            .select("partition", "offset", "date_id", "province", "city", "parent_id",
                    *MEASURES))


def city_daily(reports: DataFrame) -> DataFrame:
    """City reports as day, province, city and the five counts; no deduplication."""
    return city_rows(reports).select("partition", "offset", "date_id", "province", "city",
                                     *MEASURES)


def province_daily(reports: DataFrame) -> DataFrame:
    """Current province snapshots: province reports that carry a history URL."""
    return (province_rows(reports).filter(F.col("history_url").isNotNull())
            .select("partition", "offset", "date_id", "province", *MEASURES))


def imported_rows(reports: DataFrame, marker: str = IMPORTED_MARKER) -> DataFrame:
    """City reports whose city name contains the imported-case marker."""
    rows = city_rows(reports)
    return rows.filter(F.col("city").contains(marker))


def focus_city_daily(reports: DataFrame, province: str = FOCUS_PROVINCE,
                     exclude: str = UNDETERMINED_MARKER) -> DataFrame:
    """City reports of one province, leaving out cities still to be determined."""
    return (city_daily(reports)
            .filter((F.col("province") == province) & ~F.col("city").contains(exclude)))


def _sums(cols):
    return [F.sum(c).cast("bigint").alias(c) for c in cols]


def national_daily(reports: DataFrame) -> DataFrame:
    """Sum of the five counts per day over every province report."""
    return province_rows(reports).groupBy("date_id").agg(*_sums(MEASURES))


def imported_daily(reports: DataFrame, marker: str = IMPORTED_MARKER) -> DataFrame:
    """Imported confirmed cases summed per day, parent area and province."""
    return (imported_rows(reports, marker)
            .groupBy("date_id", "parent_id", "province")
            .agg(*_sums(["confirmed"])))


def latest_reports(reports: DataFrame) -> DataFrame:
    """The latest report per (day, province, city), nulls matching each other.

    "Latest" is the greatest message time, then partition, then offset, so
    the result does not depend on how messages were batched or replayed.
    """
    cols = ["date_id", "province", "city", "partition", "offset", "msg_time",
            "history_url", "location_id", "parent_id", *MEASURES, "confirmed_incr"]
    return latest_per_key(reports.select(*cols), ["date_id", "province", "city"], LATEST_ORDER)


def latest_case_reports(reports: DataFrame) -> DataFrame:
    """The compacted store that replay-safe totals read."""
    return latest_reports(reports).select(
        "date_id", "province", "city", "partition", "offset", "history_url", *MEASURES,
        "confirmed_incr")


def replay_safe_national_daily(reports: DataFrame) -> DataFrame:
    """National totals over the latest province reports; replays change nothing."""
    kept = latest_reports(reports).filter(F.col("city").isNull())
    return kept.groupBy("date_id").agg(*_sums(MEASURES))


def replay_safe_imported_daily(reports: DataFrame, marker: str = IMPORTED_MARKER) -> DataFrame:
    """Imported totals over the latest city reports; replays change nothing."""
    kept = latest_reports(reports).filter(F.col("city").contains(marker))
    return kept.groupBy("date_id", "parent_id", "province").agg(*_sums(["confirmed"]))
