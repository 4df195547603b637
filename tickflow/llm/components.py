"""Connected components of links that may be as many as the documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickflow.llm.rows import WorkTables


def _large_star(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours, linked to the smallest node around it."""
    both = links.union(links.select("b", "a"))
    low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours, linked to the smallest of them."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    others = links.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return others.union(low).distinct()


def components(links: DataFrame, work: WorkTables) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (two long columns).

    ``root`` is the smallest node reachable.  Alternating star steps shorten
    every path to one link; each pass is a written table, so none repeats the
    ones before it.  Links from a node to itself count for nothing, and a node
    that has no other isn't returned.
    """
    a, b = links.columns
    now = work.save(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct())
    mark = None
    while True:
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
        if found == mark:
            break
        mark, before = found, now
        now = work.save(_small_star(_large_star(before)))
        work.drop(before)
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        now.select("b", "b").distinct())
