"""Evening out the shards of a corpus while moving as few bytes as possible.

Old shard sizes and new capacities make a flow network in which leaving bytes
where they are is free and moving one costs one.  Its cheapest flow says how
much goes from which shard to which.  Documents move in blocks, chosen by hash
within a shard; only shards that give blocks away are rewritten.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

from tickflow.llm.rows import WorkTables

#: Blocks in a shard.  With up to 64 shards, their sizes fit the driver with ease at any corpus size.
BLOCKS = 4096


def cheapest_flow(supply: list[int], capacity: list[int], cost: np.ndarray) -> np.ndarray:
    """Units from each supply to each capacity at the least total cost.

    Successive shortest paths: each round sends what it can along the cheapest
    path, which may take back part of an earlier choice.
    """
    left, room = list(supply), list(capacity)
    flow = np.zeros((len(supply), len(capacity)), object)
    while any(left):
        reach = [0 if n else np.inf for n in left] + [np.inf] * len(room)
        came: list[int | None] = [None] * len(reach)
        changed = True
        while changed:
            changed = False
            for i in range(len(left)):
                for j in range(len(room)):
                    to = len(left) + j
                    if reach[i] + cost[i, j] < reach[to]:
                        reach[to], came[to], changed = reach[i] + cost[i, j], i, True
                    if flow[i, j] and reach[to] - cost[i, j] < reach[i]:
                        reach[i], came[i], changed = reach[to] - cost[i, j], to, True
        end = min((j for j in range(len(room)) if room[j]), key=lambda j: reach[len(left) + j])
        path = [len(left) + end]
        while came[path[-1]] is not None:
            path.append(came[path[-1]])
        steps = list(zip(path[::-1], path[-2::-1]))
        n = min([left[path[-1]], room[end], *(flow[b, a - len(left)] for a, b in steps if a >= len(left))])
        for a, b in steps:
            if a < len(left):
                flow[a, b - len(left)] += n
            else:
                flow[b, a - len(left)] -= n
        left[path[-1]] -= n
        room[end] -= n
    return flow


def assign_blocks(blocks: list[tuple[int, int, int]], shards: int) -> dict[tuple[int, int], int]:
    """The new shard of each block, from rows of (shard, block, bytes)."""
    old = sorted({s for s, *_ in blocks})
    sizes = {s: 0 for s in old}
    for s, _, n in blocks:
        sizes[s] += n
    total = sum(sizes.values())
    cost = np.array([[int(s != j) for j in range(shards)] for s in old]).reshape(len(old), shards)
    flow = cheapest_flow([sizes[s] for s in old], [(total + j) // shards for j in range(shards)], cost)
    home, owed = {}, np.zeros(shards)
    for row, s in zip(flow, old):
        quota = np.where(row.astype(float) > 0, row.astype(float) + owed, -np.inf)
        owed[row.astype(float) > 0] = 0
        for _, block, n in sorted((b for b in blocks if b[0] == s), key=lambda b: (-b[2], b[1])):
            j = int(quota.argmax())
            home[s, block], quota[j] = j, quota[j] - n
        owed += np.where(np.isfinite(quota), quota, 0)
    return home


def reshard(docs: DataFrame, old: str, shards: int) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and the integer column ``old``, each row's
    present shard) over shards 0 to ``shards`` - 1 of near equal bytes.

    A document counts its UTF-8 bytes plus one, a null text none plus one; a
    null old shard counts as 0.  Returns ``doc_id``, ``text``, ``size``,
    ``shard``, and what ``with_slots`` needs: ``old_shard``, ``block`` and ``before``.
    Shards that lose documents are written anew to shared storage, and their
    rows come from the new files; the others are read from where they are.
    """
    spark = docs.sparkSession
    placed = docs.select(
        "doc_id", "text", F.coalesce(F.col(old), F.lit(0)).cast("int").alias("old_shard"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.pmod(F.xxhash64("doc_id", F.crc32(F.coalesce("text", F.lit("")))), F.lit(BLOCKS)).cast("int").alias("block"))
    sums = placed.groupBy("old_shard", "block").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()
    home = assign_blocks([(r.old_shard, r.block, r.bytes) for r in sums], shards)

    plan, filled = [], [0] * shards
    for r in sorted(sums, key=lambda r: (r.old_shard, r.block)):
        shard = home[r.old_shard, r.block]
        plan.append((r.old_shard, r.block, shard, filled[shard]))
        filled[shard] += r.n
    givers = sorted({s for s, _, shard, _ in plan if s != shard})
    places = F.broadcast(spark.createDataFrame(
        plan, "old_shard int, block int, shard int, before long"))  # a row for each block and old shard at most
    moved = placed.join(places, ["old_shard", "block"])
    rewritten = WorkTables(spark, "shards").save(
        moved.where(F.col("old_shard").isin(givers)).hint("rebalance", F.col("shard")), "shard")
    return rewritten.unionByName(moved.where(~F.col("old_shard").isin(givers)))


def with_slots(sharded: DataFrame) -> DataFrame:
    """Rows of ``reshard`` with ``slot``, their number within the shard from 0.

    Blocks follow one another, so only the rows of a block are put in order.
    Select the columns needed first: they are shuffled by block.
    """
    within = Window.partitionBy("old_shard", "block").orderBy("doc_id", "size")
    return sharded.withColumn("slot", F.col("before") + F.row_number().over(within) - 1)
