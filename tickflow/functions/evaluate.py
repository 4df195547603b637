"""Evaluating an expensive column once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def with_evaluated(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """``df`` plus column ``name`` holding ``expr``, evaluated once per row.

    A filter on a parsed column is normally pushed below the projection that
    computes it, which repeats the parse once per use inside the filter.
    Spark moves neither filters nor expressions across a generator, so the
    value passes through a one-element ``explode``; rows are kept one for
    one, nulls included.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
