"""The word-count job over a folder of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators.words import count_lines, word_counts


def word_count_job(spark: SparkSession, input_dir: str, output_dir: str,
                   max_lines_per_file: int = 1_000_000) -> DataFrame:
    """Count words across every text file under ``input_dir`` and write one
    ``(word,count)`` line per distinct word as text part files in
    ``output_dir``, rolling to a new part file every ``max_lines_per_file``
    lines; returns the lines read back."""
    lines = spark.read.text(input_dir)
    count_lines(word_counts(lines, "value")).write.option("maxRecordsPerFile", max_lines_per_file).text(output_dir)
    return spark.read.text(output_dir).withColumnRenamed("value", "line")
