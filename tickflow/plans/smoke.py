"""A cluster smoke job: the sum of a distributed range of integers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def range_sum(spark: SparkSession, start: int = 1, end: int = 100) -> DataFrame:
    """One row: the sum of the integers in ``[start, end)`` (1..99 gives 4950)."""
    return spark.range(start, end).agg(F.sum("id").alias("total"))
