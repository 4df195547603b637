"""Tick capture: the tick topic, decoded and checked, added to the lake.

Each micro-batch is parsed once.  Its good ticks become one entry of the lake's
log, its rejected messages a folder of the quarantine, both named after the
stream and the batch: a batch that is retried, or a restart from the checkpoint,
neither loses nor repeats a message.  Any number of captures and batch jobs can
fill the same lake.  No watermark is applied: a late tick is simply filed under
its own trade day.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, functions as F

from tickflow.operators.ticks import parse_ticks, rejected, stored_ticks
from tickflow.session import stream_id
from tickflow.sources import lake
from tickflow.sources.topic import end_offsets, read_topic, read_topic_stream


def start_capture(records: DataFrame, lake_root: str, quarantine_path: str, checkpoint: str,
                  fmt: str = "parquet", trigger: dict | None = None):
    """Start adding a stream of topic records to the lake; returns the running query."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, stream_id(batch.sparkSession)
        entry = f"{name}-{batch_id:012d}"
        if lake.is_committed(spark, lake_root, entry):
            return
        # Kept in memory: what is written, without the raw message and its text, which are many times as large.
        # Dealt out anew, as one file or Kafka partition can hold any part of the batch, and a task reads its part whole.
        # This is the stream's own session; the setting lets Spark fit the number of parts to the batch's size.
        spark.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
        parsed = parse_ticks(batch.hint("rebalance")).select(
            "partition", "offset", "timestamp", "m", "reason", F.when(F.col("reason").isNotNull(), F.col("_text")).alias("_text")
        ).persist()
        try:
            rejected(parsed).write.mode("overwrite").parquet(f"{quarantine_path}/capture={name}/batch={batch_id}")
            lake.commit(stored_ticks(parsed), lake_root, entry, fmt)
        finally:
            parsed.unpersist()

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return (writer.trigger(**trigger) if trigger else writer).start()


def after_offsets(records: DataFrame, start: DataFrame) -> DataFrame:
    """Records past a per-partition start offset.

    ``start`` has one row per topic partition (``topic``, ``partition``,
    ``end_offset``), so it is tiny and Spark broadcasts it to the stream; a
    partition absent from it starts from its first record.
    """
    s = start.select("topic", "partition", F.col("end_offset").alias("_start"))
    joined = records.join(s, ["topic", "partition"], "left")
    return joined.where(F.col("_start").isNull() | (F.col("offset") > F.col("_start"))).drop("_start")


def start_capture_from_latest(spark, topic_path: str, lake_root: str, quarantine_path: str, checkpoint: str,
                              fmt: str = "parquet", topic: str = "ticks.trade"):
    """Capture only what a file-backed topic receives after the first start.

    On the first start the topic's end offsets are saved next to the
    checkpoint; restarts reuse them, so the start position never moves, as
    a Kafka consumer's committed start does.  Returns the running query.
    """
    start_path = f"{checkpoint}/start_offsets"
    try:
        start = spark.read.parquet(start_path)
    except AnalysisException:
        end_offsets(read_topic(spark, topic, topic_path)).write.parquet(start_path)
        start = spark.read.parquet(start_path)
    records = after_offsets(read_topic_stream(spark, topic, topic_path), start)
    return start_capture(records, lake_root, quarantine_path, f"{checkpoint}/stream", fmt)
