"""Streaming aggregates that lose nothing, whatever the micro-batches hold.

Each micro-batch is summed up on its own and the summary written to a folder
named by the batch, which a retry replaces.  Summaries are mergeable, so the
result is their merger: no window has to close before it can be read, nothing
can come too late for it, and no state stays in memory.

Every ``FAN`` summaries of one level are merged into one of the next, so a reader
merges a few dozen however old the stream is, and each row is merged again only
when its level is full.  A short list of the summaries that count goes with
each batch, in two places that take turns.  All this lives under the checkpoint:
a stream that starts anew without one also starts new sums.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

FAN = 8
LIST = "batch long, level int, path string"


class Summary(NamedTuple):
    """How a micro-batch is summed up, and how summaries are merged."""

    of: Callable[[DataFrame], DataFrame]
    merged: Callable[[DataFrame], DataFrame]


def start_partials(records: DataFrame, tables: dict[str, Summary], checkpoint: str, trigger: dict | None = None):
    """Keep a table for each of ``tables`` over a stream of ``records``; returns the running query."""
    def write_batch(batch: DataFrame, n: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            for name, summary in tables.items():
                root = f"{checkpoint}/tables/{name}"
                live = _listed(spark, root, (n - 1) % 2) if n else []

                def add(rows: DataFrame, level: int) -> None:
                    rows.write.mode("overwrite").parquet(f"{root}/{n}-{level}")
                    live.append((n, level, f"{n}-{level}"))

                add(summary.of(batch), 0)
                while len(live) >= FAN and len({level for _, level, _ in live[-FAN:]}) == 1:
                    full, live = live[-FAN:], live[:-FAN]
                    add(summary.merged(_read(spark, root, full)), full[0][1] + 1)
                spark.createDataFrame(live, LIST).coalesce(1).write.mode("overwrite").parquet(f"{root}/list/{n % 2}")
        finally:
            batch.unpersist()

    writer = records.writeStream.option("checkpointLocation", f"{checkpoint}/stream").foreachBatch(write_batch)
    return (writer.trigger(**trigger) if trigger else writer).start()


def _listed(spark: SparkSession, root: str, place: int) -> list[tuple]:
    """The summaries listed in one of the two places, oldest first."""
    try:
        return sorted(map(tuple, spark.read.schema(LIST).parquet(f"{root}/list/{place}").collect()))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _read(spark: SparkSession, root: str, summaries: list[tuple]) -> DataFrame:
    return spark.read.parquet(*(f"{root}/{path}" for _, _, path in summaries))


def read_partials(spark: SparkSession, checkpoint: str, name: str) -> DataFrame:
    """The summaries in table ``name`` of all batches so far, to be merged by the caller."""
    root = f"{checkpoint}/tables/{name}"
    return _read(spark, root, max((_listed(spark, root, place) for place in (0, 1)), key=lambda live: live[-1:]))
