"""Supply-ledger operators over decoded movements.

A movement adds its quantity to its kind's column; consumption and demand
are outflows and enter negated. Stock is the sum of the five kind columns.
Nothing is clamped: a negative outflow raises stock.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiboard.session import shared_dir
from epiboard.functions.dates import STAMP_PATTERN, format_instant, session_zone, wall_clock

# Kind of movement, the ledger column it lands in, and its sign.
KIND_COLUMNS = [
    ("采购", "purchased", 1),
    ("下拨", "allocated", 1),
    ("捐赠", "donated", 1),
    ("消耗", "consumed", -1),
    ("需求", "demanded", -1),
]
LEDGER_COLUMNS = [c for _, c, _ in KIND_COLUMNS] + ["stock"]

# Display labels of the ledger columns on the supply board.
BOARD_LABELS = {"item": "name", "purchased": "cg", "allocated": "xb", "donated": "jz",
                "consumed": "xh", "demanded": "xq", "stock": "kc"}

DEFAULT_AS_OF = dt.datetime(2022, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

DEFAULT_RUNWAY_END = dt.datetime(2022, 12, 31, 12, 0, 0, tzinfo=dt.timezone.utc)


def _spread(movements: DataFrame, *kept: str) -> DataFrame:
    zero = F.lit(0).cast("bigint")
    cols = [F.when(F.col("kind") == kind, F.col("quantity") * sign).otherwise(zero).alias(name)
            for kind, name, sign in KIND_COLUMNS]
    stock = sum((F.col(name) for _, name, _ in KIND_COLUMNS[1:]), F.col(KIND_COLUMNS[0][1]))
    return movements.select(*kept, *cols).withColumn("stock", stock)


def signed_movements(movements: DataFrame) -> DataFrame:
    """Each movement spread into its kind's column and the stock change."""
    return _spread(movements, "partition", "offset", "msg_time", "item")


def ledger_by(movements: DataFrame, *keys: str) -> DataFrame:
    """64-bit totals of the signed columns for each combination of ``keys``."""
    return (_spread(movements, *keys).groupBy(*keys)
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in LEDGER_COLUMNS]))


def supply_ledger(movements: DataFrame) -> DataFrame:
    """Per-item 64-bit totals of the signed columns; a null item is one row."""
    return ledger_by(movements, "item")


def supply_ledger_as_of(movements: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The ledger as it stood at ``as_of``, from movements sent up to then."""
    return supply_ledger(movements.filter(F.col("msg_time") <= F.lit(as_of)))


def supply_runway(movements: DataFrame, as_of: dt.datetime = DEFAULT_RUNWAY_END,
                  days: int = 30) -> DataFrame:
    """How many days each item's stock lasts if it goes on as in the last ``days``.

    ``outflow`` is what was consumed and demanded in that time. Without stock
    nothing lasts; with stock and no outflow there is no end, so days_left is null.
    """
    used = F.when(F.col("msg_time") > F.lit(as_of - dt.timedelta(days=days)),
                  -F.col("consumed") - F.col("demanded")).otherwise(0)
    totals = (signed_movements(movements).filter(F.col("msg_time") <= F.lit(as_of))
              .groupBy("item").agg(F.sum("stock").cast("bigint").alias("stock"),
                                   F.sum(used).cast("bigint").alias("outflow")))
    left = F.col("stock").cast("double") * days / F.col("outflow")
    return totals.withColumn("days_left", F.when(F.col("stock") <= 0, F.lit(0.0))
                             .when(F.col("outflow") > 0, left))


def update_time_stamp(ledger: DataFrame, now: dt.datetime | None = None,
                      tz: str = "UTC") -> DataFrame:
    """Each ledger row with its write time as ``yyyy-MM-dd HH:mm:ss`` text."""
    stamp = F.lit(now) if now is not None else F.current_timestamp()
    return ledger.select("item", format_instant(stamp, STAMP_PATTERN, tz,
                                                session_zone(ledger.sparkSession))
                         .alias("update_time"))


def supply_board(ledger_table: DataFrame) -> DataFrame:
    """The ledger table under its display labels, with the last-change time as text."""
    spark = ledger_table.sparkSession
    return ledger_table.select(
        *[F.col(src).alias(dst) for src, dst in BOARD_LABELS.items()],
        format_instant(F.col("update_time"), STAMP_PATTERN, "UTC", session_zone(spark))
        .alias("update_time"))


def supply_daily_stock(movements: DataFrame) -> DataFrame:
    """Per item and UTC day with movements: the day's stock change and the stock after it.

    Movements are first summed per (item, day) with map-side combining, so
    the running sum's window holds one row per day of one item, however
    many movements a hot item carries.
    """
    spark = movements.sparkSession
    day = F.to_date(wall_clock(F.col("msg_time"), "UTC", session_zone(spark)))
    daily = (signed_movements(movements).groupBy("item", day.alias("day"))
             .agg(F.count(F.lit(1)).alias("movements"),
                  F.sum("stock").cast("bigint").alias("stock_change")))
    upto = (Window.partitionBy("item").orderBy("day")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("stock", F.sum("stock_change").over(upto).cast("bigint"))


def _running_totals(movements: DataFrame, **totals: str) -> DataFrame:
    """Add the sums of columns over an item's movements up to and including each one.

    ``totals`` names each sum and its column. An item may hold a large share of all
    movements, so they are summed within blocks of one minute, and each block starts from the
    sums of the item's earlier ones. The movements are checkpointed, as both steps read them.
    """
    shared_dir(movements.sparkSession)
    rows = movements.withColumn("_block", F.date_trunc("minute", "msg_time")).checkpoint()
    earlier = Window.partitionBy("_item").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy(F.col("item").alias("_item"), F.col("_block").alias("_start"))
              .agg(*[F.sum(column).alias(f"_{name}") for name, column in totals.items()])
              .select("_item", "_start", *[F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}")
                                           for name in totals]))
    within = (Window.partitionBy("item", "_block").orderBy("msg_time", "partition", "offset")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same = F.col("item").eqNullSafe(F.col("_item")) & (F.col("_block") == F.col("_start"))
    return rows.join(blocks, same).select(*movements.columns, *[
        (F.col(f"_{name}") + F.sum(column).over(within)).cast("bigint").alias(name)
        for name, column in totals.items()])


def supply_stockouts(movements: DataFrame) -> DataFrame:
    """The periods in which an item was out of stock: its running stock was 0 or less.

    partition and offset name the movement that began the period, and ended_at is the time of
    the one that brought stock back, null if none did. An item's periods begin with its
    first movement at the earliest.
    """
    changes = signed_movements(movements).select("item", "msg_time", "partition", "offset", "stock",
                                                 F.lit(1).alias("one"))
    stock = _running_totals(changes, running="stock", number="one")
    out = F.col("running") <= 0
    was_out = (F.col("running") - F.col("stock") <= 0) & (F.col("number") > 1)
    # Each period's movements and the one that ends it.
    periods = _running_totals(stock.filter(out | was_out).withColumn("begins", (out & ~was_out).cast("int")),
                              period="begins")
    first = F.min(F.when(out, F.struct("msg_time", "partition", "offset")))
    return (periods.groupBy("item", "period")
            .agg(first.alias("_first"), F.min(F.when(~out, F.col("msg_time"))).alias("ended_at"),
                 F.count(F.when(out, 1)).alias("movements"), F.min("running").alias("lowest"))
            .select("item", "_first.partition", "_first.offset", F.col("_first.msg_time").alias("started_at"),
                    "ended_at", "movements", "lowest"))


def supply_kind_mix_daily(movements: DataFrame) -> DataFrame:
    """Movements and raw quantity per UTC day and kind."""
    day = F.to_date(wall_clock(F.col("msg_time"), "UTC", session_zone(movements.sparkSession)))
    return (movements.groupBy(day.alias("day"), "kind")
            .agg(F.count(F.lit(1)).alias("movements"),
                 F.sum("quantity").cast("bigint").alias("quantity")))


def supply_quantity_quantiles(movements: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per kind: exact count and approximate 50th, 90th and 99th percentiles.

    The sketch's rank error is about n / accuracy, well inside 1% of n, and
    every value it returns is one of the kind's quantities.
    """
    q = F.percentile_approx("quantity", [0.5, 0.9, 0.99], accuracy)
    return (movements.groupBy("kind")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("kind", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def supply_heavy_items(movements: DataFrame, share: float = 0.05) -> DataFrame:
    """Items carrying more than ``share`` of all movements.

    Per-item counts aggregate on the map side, so a hot item costs one
    partial count per task; the total is a scalar subquery over them.
    """
    shared_dir(movements.sparkSession)
    # One row per distinct item, checkpointed so that the total is summed
    # from it instead of reading the log a second time.
    counts = movements.groupBy("item").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    total = counts.agg(F.sum("_n")).scalar()
    return (counts.filter(F.col("_n") > F.lit(share) * total)
            .select("item", F.col("_n").cast("double").alias("movements_estimate")))


@F.pandas_udf(T.StringType())
def canonical_item(names: pd.Series) -> pd.Series:
    """NFKC-normalised item text without surrounding white space."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFKC", s).strip())


def supply_item_variants(movements: DataFrame) -> DataFrame:
    """Canonical items written in more than one way.

    Names are first reduced to their distinct texts, so the Python
    normalisation runs once per distinct name, not once per movement.
    """
    names = (movements.filter(F.col("item").isNotNull())
             .groupBy("item").agg(F.count(F.lit(1)).alias("_n")))
    return (names.withColumn("canonical", canonical_item(F.col("item")))
            .groupBy("canonical")
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("_n").cast("bigint").alias("movements"))
            .filter(F.col("variants") > 1))
