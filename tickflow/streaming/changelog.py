"""Exactly-once changelogs for streams in update mode.

Each micro-batch's changed rows are written to a folder named by its batch
id, replacing that folder, so a batch retried after a failure leaves one
copy.  The current value of a key is its entry with the highest batch id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickflow.session import start_stream


def start_changelog(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                    state_partitions: int | None = None):
    """Run ``stream`` in update mode into a changelog at ``path``; returns the query."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if trigger:
        writer = writer.trigger(**trigger)
    return start_stream(writer, stream.sparkSession, state_partitions)


def latest(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The latest entry per key of a changelog."""
    log = spark.read.parquet(path)
    latest_entry = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id")).alias("_v")
    return log.groupBy(*keys).agg(latest_entry).select(*keys, *[F.col("_v." + v).alias(v) for v in values])
