"""Publishing ticks and visa applications to their topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickflow.operators.ticks import normalize_trades, parse_frames, rejected_frames, trades, unreadable
from tickflow.operators.visas import empty_responses, flatten_responses, rejected_responses
from tickflow.schemas import TOPIC_RECORD, VISA_APPLICATION_COLUMNS
from tickflow.session import stream_id
from tickflow.sources.topic import as_records, next_offset, publish

TICK_TOPIC = "ticks.trade"
VISA_TOPIC = "visa.applications"
TICK_FIELDS = ["symbol", "last_px", "timestamp", "volume", "condition", "message_type"]


def subscribed_trades(frames: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Trades of subscribed symbols only.

    The watchlist is a short list of symbols; Spark broadcasts it when its
    measured size is under the broadcast threshold, so the trades are not
    shuffled for this filter, and falls back to a shuffled join otherwise.
    """
    return subscribed(normalize_trades(frames), watchlist)


def subscribed(ticks: DataFrame, watchlist: DataFrame) -> DataFrame:
    """The ``ticks`` of subscribed symbols."""
    return ticks.join(watchlist.where(F.col("subscribed")).select("symbol"), "symbol", "left_semi")


def tick_messages(ticks: DataFrame) -> DataFrame:
    """One message per tick: key is the symbol, value the JSON tick (nulls omitted)."""
    return ticks.select(
        F.col("symbol").alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in TICK_FIELDS])).alias("value"),
    )


def tick_publish(frames: DataFrame, watchlist: DataFrame, topic_path: str | None,
                 partitions: int = 12, bootstrap_servers: str | None = None,
                 quarantine_path: str | None = None) -> None:
    """Publish one tick message per subscribed trade to the tick topic.

    Frames that are not JSON objects are written to ``quarantine_path`` when
    given, instead of stopping the capture.
    """
    if quarantine_path:
        rejected_frames(frames).write.mode("append").parquet(quarantine_path)
    publish(tick_messages(subscribed_trades(frames, watchlist)), TICK_TOPIC, topic_path, partitions,
            bootstrap_servers)


def stored_tick_messages(stored: DataFrame) -> DataFrame:
    """Stored ticks as tick messages, trade time back in epoch milliseconds."""
    return tick_messages(stored.withColumn("timestamp", F.unix_millis(F.col("timestamp"))))


def visa_messages(apps: DataFrame) -> DataFrame:
    """One unkeyed message per application: the flat record as JSON."""
    return apps.select(
        F.lit(None).cast("string").alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in VISA_APPLICATION_COLUMNS])).alias("value"),
    )


def visa_publish(responses: DataFrame, topic_path: str | None, report_path: str | None = None,
                 quarantine_path: str | None = None, partitions: int = 4,
                 bootstrap_servers: str | None = None) -> None:
    """Flatten responses and publish one message per record to the visa topic.

    Responses with no records are written to ``report_path``; bodies that are
    not JSON objects to ``quarantine_path``.
    """
    if report_path:
        empty_responses(responses).write.mode("append").parquet(report_path)
    if quarantine_path:
        rejected_responses(responses).write.mode("append").parquet(quarantine_path)
    publish(visa_messages(flatten_responses(responses)), VISA_TOPIC, topic_path, partitions, bootstrap_servers)


def start_tick_publisher(frames: DataFrame, watchlist: DataFrame, topic_path: str | None, checkpoint: str,
                         quarantine_path: str, partitions: int = 12, bootstrap_servers: str | None = None,
                         trigger: dict | None = None):
    """Publish ticks while trade frames land, in feed order; returns the running query.

    In a file-backed topic each micro-batch has a folder and a range of offsets of
    its own.  The range follows that of the batch before, which the checkpoint
    keeps, so nothing looks through the topic, and a batch that is retried replaces
    what it had written, under the same offsets.  One publisher at a time writes to
    such a topic.  On Kafka, a retried batch may publish messages again.
    """
    def publish_batch(batch: DataFrame, n: int) -> None:
        spark, name = batch.sparkSession, stream_id(batch.sparkSession)
        parsed = parse_frames(batch).persist()
        try:
            unreadable(parsed).write.mode("overwrite").parquet(f"{quarantine_path}/publisher={name}/batch={n}")
            messages = tick_messages(subscribed(trades(parsed), watchlist).repartitionByRange("frame_seq", "position")
                                     .sortWithinPartitions("frame_seq", "position"))
            if bootstrap_servers:
                publish(messages, TICK_TOPIC, None, partitions, bootstrap_servers)
                return
            if n:
                (first,) = spark.read.schema("next long").parquet(f"{checkpoint}/offsets/{(n - 1) % 2}").first()
            else:
                first = next_offset(spark, topic_path)
            written = f"{topic_path}/publisher={name}/batch={n}"
            as_records(messages, TICK_TOPIC, partitions, first).write.mode("overwrite").parquet(written)
            last = spark.read.schema(TOPIC_RECORD).parquet(written).agg(F.max("offset")).first()[0]
            following = spark.range(1).select(F.lit(first if last is None else last + 1).cast("long").alias("next"))
            following.write.mode("overwrite").parquet(f"{checkpoint}/offsets/{n % 2}")
        finally:
            parsed.unpersist()

    writer = frames.writeStream.option("checkpointLocation", f"{checkpoint}/stream").foreachBatch(publish_batch)
    return (writer.trigger(**trigger) if trigger else writer).start()
