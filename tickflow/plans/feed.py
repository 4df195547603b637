"""The whole way from landed trade frames to the serving table, in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators.bars import ohlcv_1m
from tickflow.plans.publish import TICK_TOPIC, start_tick_publisher
from tickflow.plans.serving import load_bars
from tickflow.sources.lake import read_lake
from tickflow.sources.tables import read_frame_stream
from tickflow.sources.topic import read_topic_stream
from tickflow.streaming.capture import start_capture

ONCE = {"availableNow": True}


def feed_to_serving(spark: SparkSession, frames_path: str, watchlist: DataFrame, base: str, store_path: str,
                    as_of) -> DataFrame:
    """Publish what has landed, capture it, and load the new closed bars; returns the bars added.

    Topic, lake, quarantines and checkpoints live under ``base``.  Each stage goes
    on from where it had got to, so a run that was stopped anywhere is simply
    started again, and a later run takes up the frames landed since.  Offsets follow
    the feed, so they decide which of a second's ticks opens or closes a bar.
    """
    start_tick_publisher(read_frame_stream(spark, frames_path), watchlist, f"{base}/topic", f"{base}/publisher",
                         f"{base}/unreadable", trigger=ONCE).awaitTermination()
    start_capture(read_topic_stream(spark, TICK_TOPIC, f"{base}/topic"), f"{base}/lake", f"{base}/rejected",
                  f"{base}/capture", trigger=ONCE).awaitTermination()
    return load_bars(spark, ohlcv_1m(read_lake(spark, f"{base}/lake"), sort=False), store_path, "catch_up", as_of)
