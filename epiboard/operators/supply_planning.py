"""Use of relief items set against the country's active cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiboard.functions.dates import DAY_PATTERN, format_instant, parse_day, session_zone
from epiboard.operators.cases import LATEST_ORDER
from epiboard.session import shared_dir
from epiboard.sources.sinks import latest_per_key

# Movement kinds that use up an item: consumed and demanded.
USES = ["消耗", "需求"]


def daily_use(movements: DataFrame, tz: str = "Asia/Shanghai") -> DataFrame:
    """What was consumed and demanded of each item on each local day with such movements."""
    day = format_instant(F.col("msg_time"), DAY_PATTERN, tz, session_zone(movements.sparkSession))
    return (movements.filter(F.col("kind").isin(USES)).groupBy("item", day.alias("day"))
            .agg(F.sum("quantity").cast("bigint").alias("used")))


def active_changes(reports: DataFrame) -> DataFrame:
    """By how much each reported day changed the number of active cases over all provinces.

    A province counts with its newest day so far, and of several reports for a day the latest
    counts. Reports without a province or a real day are left out.
    """
    latest = latest_per_key(
        reports.filter(F.col("city").isNull() & F.col("province").isNotNull() & parse_day(F.col("date_id")).isNotNull())
        .select("province", F.col("date_id").alias("day"), "current_confirmed", *LATEST_ORDER),
        ["province", "day"], LATEST_ORDER)
    before = F.lag("current_confirmed", 1, 0).over(Window.partitionBy("province").orderBy("day"))
    return (latest.select("day", (F.col("current_confirmed") - before).alias("change"))
            .groupBy("day").agg(F.sum("change").cast("bigint").alias("change")))


def supply_use_per_case(movements: DataFrame, reports: DataFrame) -> DataFrame:
    """Each item's daily use, the active cases on that day and the use for each of them.

    per_case is null on days without active cases. The items' days are checkpointed, as both
    the list of days and the result read them.
    """
    shared_dir(movements.sparkSession)
    use = daily_use(movements).checkpoint()
    changes = active_changes(reports).unionByName(use.select("day", F.lit(0).cast("bigint").alias("change")).distinct())
    # There is at most one row for each calendar day, so one task can add them up.
    active = changes.groupBy("day").agg(F.sum("change").alias("change")).select(
        "day", F.sum("change").over(Window.orderBy("day")).cast("bigint").alias("active"))
    return use.join(active, "day").select("item", "day", "used", "active", F.when(
        F.col("active") > 0, F.col("used").cast("double") / F.col("active")).alias("per_case"))
