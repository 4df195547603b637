"""Data-quality reports over stored ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickflow.functions.time import utc_epoch_day


def late_arrivals(ticks: DataFrame) -> DataFrame:
    """Per trade day and symbol, ticks that reached the broker after their UTC
    trade day had ended, and the longest such delay in whole seconds."""
    late = ticks.where(utc_epoch_day(F.col("sys_timestamp")) > utc_epoch_day(F.col("timestamp")))
    return late.groupBy("trade_date", "symbol").agg(
        F.count(F.lit(1)).alias("late_ticks"),
        F.max(F.unix_seconds(F.col("sys_timestamp")) - F.unix_seconds(F.col("timestamp"))).alias("max_delay_s"),
    )
