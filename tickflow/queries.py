"""Ready-made jobs over a folder of landed tables.

Each function takes a session and the folder holding the raw tables
(``tick_lake``, ``tick_topic``, ``trade_frames``, ``visa_responses``,
``visa_topic``, ``bar_store``, ``watchlist``, ``documents``) and returns the
job's result as a DataFrame.  Jobs that write (topics, lakes, exports,
streams) write into a fresh folder under the session's checkpoint folder and
return what they read back.  Parameters default to the values the daily
operation uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickflow.functions.time import epoch_ms_to_timestamp
from tickflow.operators import bars as bar_ops
from tickflow.operators import ticks as tick_ops
from tickflow.operators import words as word_ops
from tickflow.plans import publish as pub
from tickflow.operators.quality import late_arrivals
from tickflow.schemas import STORED_TICK_COLUMNS, VISA_APPLICATION_COLUMNS
from tickflow.session import work_dir
from tickflow.sources import lake
from tickflow.sources.tables import read_stream, read_table, table_path
from tickflow.streaming import bars as bar_stream
from tickflow.streaming import capture
from tickflow.streaming import cases as case_stream
from tickflow.streaming.changelog import latest, start_changelog

DAY = "20260303"
DAY_TICKERS = ("NOVEXZRKOUSDT", "KAPRAZRKO-USD", "ORBEXVNTRUSDT", "TALIXPLXE-EUR")
SCAN_TICKERS = ("NOVEXZRKOUSDT", "KAPRAZRKO-USD", "TALIXPLXE-EUR")
AS_OF = "2026-03-03 01:30:00"
CHART_FROM, CHART_TO = "2026-03-02 00:00:00", "2026-03-03 03:00:00"
COUNT_SINCE = "2026-03-02 23:00:00"
VISA_COMPANIES = ("QRTX", "NXAL")
VISA_FROM, VISA_TO = "2024-01-01", "2024-06-30"


def _replay_partitions(spark: SparkSession) -> int:
    """State partitions for a stream that replays a topic: one per core of the cluster."""
    return spark.sparkContext.defaultParallelism


def _lake_ticks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tick_lake")


def offered_bars(spark: SparkSession, root: str) -> DataFrame:
    """One-minute bars over the whole tick lake, unsorted (input to loads)."""
    return bar_ops.ohlcv_1m(_lake_ticks(spark, root), sort=False)


# ------------------------------------------------------------------- bars

def ohlcv_1m(spark: SparkSession, root: str) -> DataFrame:
    """One-minute OHLCV bars of the stored ticks, by (trade time, offset)."""
    return bar_ops.ohlcv_1m(_lake_ticks(spark, root))


def ohlcv_1m_arrival_order(spark: SparkSession, root: str) -> DataFrame:
    """One-minute bars whose open and close follow broker arrival order."""
    return bar_ops.ohlcv_1m_arrival_order(_lake_ticks(spark, root))


def ohlcv_1m_day_tickers(spark: SparkSession, root: str, day: str = DAY,
                         tickers: Sequence[str] = DAY_TICKERS) -> DataFrame:
    """One-minute bars of one trade day and a list of tickers."""
    return bar_ops.ohlcv_1m(bar_ops.select_day_tickers(_lake_ticks(spark, root), day, tickers))


def ohlcv_5m(spark: SparkSession, root: str, width: int = 5) -> DataFrame:
    """Bars ``width`` minutes wide, aligned to UTC midnight."""
    return bar_ops.ohlcv(_lake_ticks(spark, root), width, "timestamp", ("timestamp", "offset"))


def bars_latest(spark: SparkSession, root: str) -> DataFrame:
    """The last one-minute bar of each symbol and trade day."""
    return bar_ops.latest_per_day(offered_bars(spark, root))


def frame_bars_1m(spark: SparkSession, root: str) -> DataFrame:
    """One-minute bars straight from landed trade frames."""
    trades = tick_ops.normalize_trades(read_table(spark, root, "trade_frames"))
    trades = trades.withColumn("trade_ms", F.col("timestamp")).withColumn(
        "timestamp", epoch_ms_to_timestamp("trade_ms"))
    return bar_ops.ohlcv(trades, 1, "timestamp", ("trade_ms", "frame_seq", "position"))


def topic_bars_1m(spark: SparkSession, root: str) -> DataFrame:
    """One-minute bars backfilled in batch from the tick topic."""
    ticks = tick_ops.decode_ticks(read_table(spark, root, "tick_topic"))
    return bar_ops.ohlcv(ticks, 1, "timestamp", ("timestamp", "offset", "partition"))


# ------------------------------------------------------------ tick decoding

def trades_normalize(spark: SparkSession, root: str) -> DataFrame:
    """One tick row per element of each trade frame's data list."""
    return tick_ops.normalize_trades(read_table(spark, root, "trade_frames"))


def frames_rejected(spark: SparkSession, root: str) -> DataFrame:
    """Trade frames that are not one JSON object."""
    return tick_ops.rejected_frames(read_table(spark, root, "trade_frames"))


def ticks_decode(spark: SparkSession, root: str) -> DataFrame:
    """Valid tick messages of the topic as stored ticks with broker metadata."""
    return tick_ops.decode_ticks(read_table(spark, root, "tick_topic"))


def ticks_rejected(spark: SparkSession, root: str) -> DataFrame:
    """Tick messages that fail decoding, with the reason."""
    return tick_ops.rejected_ticks(read_table(spark, root, "tick_topic"))


def lake_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per trade day and symbol, ticks that reached the broker after their day ended."""
    return late_arrivals(_lake_ticks(spark, root))


# ------------------------------------------------------------------ visas


def visa_cases_latest(spark: SparkSession, root: str) -> DataFrame:
    """One current row per visa case, kept by a stream over the API responses."""
    base = work_dir(spark, "cases")
    responses = read_table(spark, root, "visa_responses")
    stream = read_stream(spark, table_path(root, "visa_responses"), responses.schema)
    _replay(case_stream.start_case_stream(stream, base))
    return case_stream.read_cases(spark, base)


# ---------------------------------------------------------------- serving


# -------------------------------------------------------------------- text

def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every distinct word over all document texts."""
    return word_ops.word_counts(read_table(spark, root, "documents"))


def text_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every word occurrence of every document with its position."""
    return word_ops.tokens(read_table(spark, root, "documents"))


# ------------------------------------------------------------ lake writes

def _lake_round_trip(spark: SparkSession, root: str, fmt: str) -> DataFrame:
    out = work_dir(spark, f"lake-{fmt}")
    lake.write_lake(_lake_ticks(spark, root), out, fmt)
    return lake.read_lake(spark, out, fmt)


def lake_write_csv(spark: SparkSession, root: str) -> DataFrame:
    """The stored ticks written to a CSV lake and read back."""
    return _lake_round_trip(spark, root, "csv")


def lake_write_json(spark: SparkSession, root: str) -> DataFrame:
    """The stored ticks written to a JSON-lines lake and read back."""
    return _lake_round_trip(spark, root, "json")


def lake_write_parquet(spark: SparkSession, root: str) -> DataFrame:
    """The stored ticks written to a Parquet lake and read back."""
    return _lake_round_trip(spark, root, "parquet")


# ---------------------------------------------------------------- topics


# ---------------------------------------------------------------- streams

def _replay(query) -> None:
    """Let a stream read all that has arrived, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
