"""Packing documents into training sequences of a fixed length.

Lengths are whole numbers up to the capacity, so a histogram of them, whose
size the capacity bounds, holds all that a packing needs.  The plan is made on
that histogram by linear grouping:

1. Long pieces fall, by length, into groups of about equal cardinality, and
   each length is rounded up to the longest of its group.
2. A linear program over those few sizes finds how often to use each
   configuration (a choice of sizes that fit one sequence).
3. The actual pieces take the places of the rounded ones.
4. What is left, short pieces above all, goes by best fit into the gaps.

The result is a list of runs of places.  The n-th piece of a length, counted
over the whole corpus, finds its place by arithmetic, so the pieces themselves
never meet in one task.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from tickflow.llm.encoding import encoder
from tickflow.llm.rows import WorkTables, map_rows

#: Pieces up to this part of the capacity are short.
SHORT = 3
#: Groups of long pieces.
GROUPS = 200


def best_configuration(sizes: list[int], worth: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each size to put in one sequence for the greatest total worth."""
    value, picks = np.zeros(capacity + 1), []
    for _ in range(capacity // min(sizes)):
        better, pick = value.copy(), np.full(capacity + 1, -1)
        for g, size in enumerate(sizes):
            new = value[:capacity + 1 - size] + worth[g]
            gain = new > better[size:] + 1e-12
            better[size:][gain], pick[size:][gain] = new[gain], g
        picks.append(pick)
        value = better
    chosen, room = np.zeros(len(sizes)), capacity
    for pick in reversed(picks):
        if (g := pick[room]) >= 0:
            chosen[g] += 1
            room -= sizes[g]
    return chosen


def configurations(sizes: list[int], demand: list[int], capacity: int) -> list[tuple[int, list[int]]]:
    """Configurations and how many sequences use each, rounded down from the
    linear program's optimum (simplex; configurations are made as they pay)."""
    basis = np.diag([float(capacity // s) for s in sizes])
    need = np.array(demand, float)
    for _ in range(40 * len(sizes)):
        worth = np.linalg.solve(basis.T, np.ones(len(sizes)))
        new = best_configuration(sizes, np.maximum(worth, 0), capacity)
        if new @ worth <= 1 + 1e-7:
            break
        step, use = np.linalg.solve(basis, new), np.linalg.solve(basis, need)
        ratio = np.full(len(sizes), np.inf)
        np.divide(np.maximum(use, 0), step, out=ratio, where=step > 1e-9)
        basis[:, ratio.argmin()] = new
    use = np.floor(np.linalg.solve(basis, need) + 1e-6).astype(int)
    return [(int(n), basis[:, c].astype(int).tolist()) for c, n in enumerate(use) if n > 0]


def plan_places(lengths: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``lengths`` (pieces by length): rows of (length, first, n,
    sequence, each, offset).

    Pieces ``first`` to ``first + n - 1`` of that length fill sequences from
    ``sequence`` on, ``each`` in one, side by side from ``offset``.
    """
    left = {size: n for size, n in sorted(lengths.items(), reverse=True) if n}
    long = [size for size in left if size > capacity // SHORT]
    groups: list[list[int]] = [[]]
    share, held = sum(left[s] for s in long) / GROUPS, 0
    for size in long:
        groups[-1].append(size)
        held += left[size]
        if held >= share:
            groups, held = [*groups, []], 0
    groups = [g for g in groups if g]

    runs: list[tuple[int, int, dict[int, int]]] = []  # sequences alike, room in each, pieces in each by length

    def take(group: list[int], n: int) -> list[list[int]]:
        """The ``n`` longest pieces left of a group, as [length, pieces]."""
        taken = []
        for size in group:
            k = min(n, left[size])
            if k:
                taken.append([size, k])
                left[size] -= k
                n -= k
        return taken

    if groups:
        demand = [sum(left[s] for s in g) for g in groups]
        for n, counts in configurations([g[0] for g in groups], demand, capacity):
            columns = [take(g, n) for g, k in zip(groups, counts) for _ in range(k)]
            while n:
                alike = min(c[0][1] for c in columns)
                held_sizes: dict[int, int] = defaultdict(int)
                for c in columns:
                    held_sizes[c[0][0]] += 1
                    c[0][1] -= alike
                    if not c[0][1]:
                        c.pop(0)
                runs.append((alike, capacity - sum(s * k for s, k in held_sizes.items()), dict(held_sizes)))
                n -= alike

    by_room: dict[int, list] = defaultdict(list)
    for run in runs:
        by_room[run[1]].append(run)
    for size, n in left.items():
        while n:
            room = next((r for r in range(size, capacity + 1) if by_room[r]), None)
            if room is None:
                room = capacity
                by_room[room].append((-(-n // (capacity // size)), room, {}))
            count, _, pieces = by_room[room].pop()
            each = min(room // size, n)
            full = min(count, n // each)
            if count > full:
                by_room[room].append((count - full, room, pieces))
            by_room[room - each * size].append((full, room - each * size, pieces | {size: pieces.get(size, 0) + each}))
            n -= full * each

    places, sequence, placed = [], 0, defaultdict(int)
    for count, _, pieces in (run for r in sorted(by_room) for run in by_room[r]):
        offset = 0
        for size, each in pieces.items():
            places.append((size, placed[size], count * each, sequence, each, offset))
            placed[size] += count * each
            offset += size * each
        sequence += count
    return places


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048,
                   keep_ids: bool = False) -> DataFrame:
    """Every text of ``docs`` (``doc_id``, ``text``), encoded and ended with
    ``end_id``, in as few sequences of ``capacity`` tokens as the plan finds.

    One row per piece: ``doc_id``, ``piece``, ``start`` (its document's ids
    before it), ``length``, ``ids_crc32``, ``sequence_id``, ``offset`` and,
    with ``keep_ids``, ``ids`` (four bytes each, little-endian).  Only
    documents over the capacity are cut, and only their first piece may be
    shorter than it.  A null text counts as empty; repeated rows are packed as
    often as they occur.
    """
    spark, end = docs.sparkSession, end_id.to_bytes(4, "little")

    def pieces(rows):
        encode, part, seen = encoder(tokenizer_file).encode, TaskContext.get().partitionId(), defaultdict(int)
        for doc_id, text in rows:
            ids = encode(text) + end
            cuts = [0, *range(len(ids) // 4 % capacity or capacity, len(ids) // 4 + 1, capacity)]
            for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                raw = ids[4 * a:4 * b]
                yield doc_id, k, a, b - a, zlib.crc32(raw), part, seen[b - a], *([raw] if keep_ids else [])
                seen[b - a] += 1

    columns = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"
    made = WorkTables(spark, "packing").save(
        map_rows(docs.select("doc_id", "text"), pieces, columns + ", ids binary" * keep_ids))
    by_part = made.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    by_part = by_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    lengths = {r[0]: r[1] for r in made.groupBy("length").count().collect()}  # at most `capacity` rows
    places = F.broadcast(spark.createDataFrame(
        plan_places(lengths, capacity),
        "size long, first long, n long, sequence long, each long, place long"))  # bounded by the capacity too
    rank = F.col("before") + F.col("nth") - F.col("first")
    return (made.join(by_part, ["length", "part"])
            .join(places, (F.col("length") == F.col("size")) & (rank >= 0) & (rank < F.col("n")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("sequence") + F.floor(rank / F.col("each"))).alias("sequence_id"),
                    (F.col("place") + rank % F.col("each") * F.col("length")).alias("offset"),
                    *(["ids"] if keep_ids else [])))
