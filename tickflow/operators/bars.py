"""OHLCV bars from ticks.

A bar is one row per symbol and epoch-aligned window holding at least one
valid tick.  Open and close are decided by an explicit ordering, never by
file or row order, so the result is the same however the input is split.
The ordering key ends with the price, so on a full tie the smallest price
opens and the largest closes.

Plan shape: one hash shuffle on (symbol, window).  The aggregate keeps the
first and last tick as ``min``/``max`` of a struct, which Spark plans as a
partial (map-side) plus final sort aggregate, so each task ships at most one
row per group it saw; a hot symbol is spread over its minutes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tickflow.functions.exact import merged_sum, partial_sum, sum_value
from tickflow.functions.time import utc_day_key, window_start
from tickflow.schemas import BAR_COLUMNS

# Volumes are summed exactly as decimals and rounded to this many places.
VOLUME_SCALE = 8


def valid_ticks(ticks: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Ticks that can take part in a bar: symbol, time, price and volume set."""
    return ticks.where(
        F.col("symbol").isNotNull() & F.col(time_col).isNotNull()
        & F.col("last_px").isNotNull() & F.col("volume").isNotNull()
    )


def bar_parts(ticks: DataFrame, width_minutes: int, time_col: str, order_by: Sequence[str]) -> DataFrame:
    """What some ticks add to their bars: one row per window and symbol, mergeable by ``merge_bars``."""
    key = F.struct(*[F.col(c) for c in order_by], F.col("last_px").alias("_px"))
    return (
        valid_ticks(ticks, time_col)
        .groupBy(window_start(F.col(time_col), width_minutes).alias("ts"), F.col("symbol"))
        .agg(partial_sum(F.col("volume")).alias("volume"), F.min(key).alias("first"), F.max("last_px").alias("high_px"),
             F.min("last_px").alias("low_px"), F.max(key).alias("last"))
    )


def merge_bars(parts: DataFrame) -> DataFrame:
    """One row per window and symbol from the parts of several sets of ticks."""
    return parts.groupBy("ts", "symbol").agg(
        merged_sum("volume").alias("volume"), F.min("first").alias("first"), F.max("high_px").alias("high_px"),
        F.min("low_px").alias("low_px"), F.max("last").alias("last"))


def finished_bars(parts: DataFrame, volume_scale: int = VOLUME_SCALE) -> DataFrame:
    """Bars from parts that have no other of the same window and symbol."""
    return parts.select(
        "ts", "symbol", sum_value("volume", volume_scale).alias("volume"), F.col("first._px").alias("open_px"),
        "high_px", "low_px", F.col("last._px").alias("close_px"))


def ohlcv(
    ticks: DataFrame,
    width_minutes: int = 1,
    time_col: str = "timestamp",
    order_by: Sequence[str] = ("timestamp", "offset"),
    volume_scale: int = VOLUME_SCALE,
    sort: bool = True,
) -> DataFrame:
    """Roll ticks up into bars of ``width_minutes`` per symbol.

    ``time_col`` (a timestamp) decides the window; ``order_by`` decides which
    tick opens and which closes.  Ticks missing symbol, time, price or volume
    are left out; repeated ticks count each time.  With ``sort`` the rows come
    ordered by ``ts`` then ``symbol``.
    """
    bars = finished_bars(bar_parts(ticks, width_minutes, time_col, order_by), volume_scale)
    return bars.orderBy("ts", "symbol") if sort else bars


def ohlcv_1m(ticks: DataFrame, sort: bool = True) -> DataFrame:
    """One-minute bars of stored ticks, ordered by trade time then offset."""
    return ohlcv(ticks, 1, "timestamp", ("timestamp", "offset"), sort=sort)


def ohlcv_1m_arrival_order(ticks: DataFrame, sort: bool = True) -> DataFrame:
    """One-minute bars whose open and close follow the broker offset.

    Bars are still formed by trade minute, so a late tick joins the bar of
    its trade minute and, having the largest offset, may set the close.
    """
    return ohlcv(ticks, 1, "timestamp", ("offset",), sort=sort)


def select_day_tickers(ticks: DataFrame, day: str, tickers: Sequence[str]) -> DataFrame:
    """Ticks of one trade day and a list of symbol keys.

    The predicate is on the lake's folder keys, so a partitioned lake reads
    only those folders and a Parquet table skips row groups by statistics.
    """
    tickers = list(tickers)
    if not tickers:
        return ticks.where(F.lit(False))
    return ticks.where((F.col("trade_date") == F.lit(day)) & F.col("symbol_key").isin(tickers))


def latest_per_day(bars: DataFrame) -> DataFrame:
    """The last bar of each symbol on each UTC trade day.

    ``max`` of a struct led by ``ts`` picks the whole latest row; partial
    aggregation keeps one candidate per group per task before the shuffle.
    """
    rest = [c for c in BAR_COLUMNS if c not in ("ts", "symbol")]
    return (
        bars.withColumn("trade_date", utc_day_key(F.col("ts")))
        .groupBy("symbol", "trade_date")
        .agg(F.max(F.struct("ts", *rest)).alias("_b"))
        .select("symbol", "trade_date", "_b.ts", *[F.col("_b." + c).alias(c) for c in rest])
    )
