"""The current state of each visa case, kept while overlapping API polls land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators.visas import case_parts, current_cases, merge_cases
from tickflow.streaming.partials import Summary, read_partials, start_partials


def start_case_stream(responses: DataFrame, checkpoint: str, trigger: dict | None = None):
    """Keep the cases of a stream of API responses under ``checkpoint``; returns the running query."""
    return start_partials(responses, {"cases": Summary(case_parts, merge_cases)}, checkpoint, trigger)


def read_cases(spark: SparkSession, checkpoint: str) -> DataFrame:
    """One row per case, as its latest response has it."""
    return current_cases(merge_cases(read_partials(spark, checkpoint, "cases")))
