"""One-minute bars maintained from the tick topic as a stream.

Each micro-batch adds its part of every bar it touches; reading merges the
parts.  A tick joins the bar of its trade minute however late it arrives, and
the bars equal those of a batch run whatever the micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators.bars import bar_parts, finished_bars, merge_bars
from tickflow.operators.ticks import decode_ticks
from tickflow.sources.lake import arrived_ticks
from tickflow.streaming.partials import Summary, read_partials, start_partials

ORDER = ("timestamp", "offset", "partition")


def start_bar_stream(records: DataFrame, checkpoint: str, trigger: dict | None = None):
    """Keep the bars of a stream of tick topic records under ``checkpoint``; returns the running query."""
    parts = {"bars": Summary(lambda batch: bar_parts(decode_ticks(batch), 1, "timestamp", ORDER), merge_bars)}
    return start_partials(records, parts, checkpoint, trigger)


def start_lake_bar_stream(log: DataFrame, lake_root: str, checkpoint: str, fmt: str = "parquet",
                          trigger: dict | None = None):
    """Keep the bars of all that arrives in a lake, whose ``log`` is read as a stream; returns the running query."""
    parts = {"bars": Summary(
        lambda log: bar_parts(arrived_ticks(log, lake_root, fmt), 1, "timestamp", ORDER[:2]), merge_bars)}
    return start_partials(log, parts, checkpoint, trigger)


def read_bars(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The bars of all ticks read so far, once each.

    Within a bar ticks follow (trade time, offset, topic partition if known); on full ties the
    smallest price opens and the largest closes.
    """
    return finished_bars(merge_bars(read_partials(spark, checkpoint, "bars")))
