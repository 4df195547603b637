"""Sums and means that don't depend on the order of their rows.

Doubles are added as decimals.  Values that no decimal of that size holds, and
sums that outgrow it, fall back to plain double arithmetic, so no value stops a
job or is left out.  A sum is a struct, and sums of parts can be merged.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

EXACT = "decimal(38,18)"


def partial_sum(value: Column) -> Column:
    """Aggregate: the sum of ``value`` over a group."""
    exact = value.try_cast(EXACT)
    total = F.try_sum(exact)
    return F.struct(total.alias("exact"), F.when(total.isNull(), 0).otherwise(F.count(exact)).alias("n_exact"),
                    F.sum(value).alias("rough"), F.count(value).alias("n"))


def merged_sum(name: str) -> Column:
    """Aggregate: one sum from the sums of parts in column ``name``."""
    total = F.try_sum(F.col(f"{name}.exact"))
    return F.struct(total.alias("exact"), F.when(total.isNull(), 0).otherwise(F.sum(f"{name}.n_exact")).alias("n_exact"),
                    F.sum(f"{name}.rough").alias("rough"), F.sum(f"{name}.n").alias("n"))


def sum_value(name: str, scale: int) -> Column:
    """The sum as a double, rounded to ``scale`` places; null without values."""
    exact = F.col(f"{name}.n_exact") == F.col(f"{name}.n")
    return F.when(exact, F.round(f"{name}.exact", scale).cast("double")).otherwise(F.col(f"{name}.rough"))


def mean_value(name: str) -> Column:
    """The mean as a double; null without values."""
    n = F.col(f"{name}.n")
    return F.when(F.col(f"{name}.n_exact") == n, F.try_divide(f"{name}.exact", n.cast("decimal(18,0)")).cast("double")
                  ).otherwise(F.try_divide(f"{name}.rough", n))
