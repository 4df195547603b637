"""Word counts kept up to date over a stream of text files.

Counts are updated per micro-batch (update mode) into an exactly-once
changelog; the current counts are the latest entry per word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickflow.functions.text import words
from tickflow.streaming.changelog import latest, start_changelog


def word_count_stream(lines: DataFrame, text_col: str = "value") -> DataFrame:
    return (
        lines.select(F.explode(words(F.col(text_col))).alias("word"))
        .groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    )


def start_word_counts(lines: DataFrame, changelog_path: str, checkpoint: str, text_col: str = "value",
                      trigger: dict | None = None, state_partitions: int | None = None):
    """Run the count stream into the changelog; returns the query."""
    return start_changelog(word_count_stream(lines, text_col), changelog_path, checkpoint, trigger,
                           state_partitions)


def latest_counts(spark: SparkSession, changelog_path: str) -> DataFrame:
    """Each word's latest emitted count."""
    return latest(spark, changelog_path, ["word"], ["count"])
