"""Boosted regression trees for any number of examples with a few features.

A tree grows level by level from sums over all examples, by feature and bin.  Many
examples are summed by Spark tasks; when only a few differ, the same sums are made
at once on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, functions as F

TREES, DEPTH, RATE, LEAST = 40, 3, 0.3, 3
#: A feature is cut at up to so many values, less one.
BINS = 64
#: So many different examples are summed on the driver; more are left to tasks.
FEW = 50_000
Tree = tuple | float


def cut_values(examples: DataFrame) -> list[np.ndarray]:
    """Where each feature may be cut: quantiles over all ``examples`` (``features``, ``n``)."""
    values = examples.select(F.posexplode("features").alias("place", "value"), "n").groupBy("place", "value").agg(F.sum("n").alias("n"))
    steps = [k / (BINS - 1) for k in range(BINS - 1)]
    found = values.groupBy("place").agg(F.percentile("value", steps, F.col("n")).alias("cuts")).orderBy("place").collect()
    return [np.unique(r.cuts) for r in found]


class Binned:
    """Examples as rows of ``x`` (a byte for each feature's bin), ``y`` (0 or 1), ``held`` and ``n``, how many are alike."""

    def __init__(self, rows: DataFrame, few: int = FEW):
        self.rows = rows.select("x", "y", "held", "n")
        found = self.rows.limit(few + 1).toArrow() if few else None
        self.few = self._arrays(found) if few and found.num_rows <= few else None

    @staticmethod
    def _arrays(t) -> tuple[np.ndarray, ...]:
        x, y, held, n = (t.column(k).to_pylist() for k in range(4))
        return np.frombuffer(b"".join(x), np.uint8).reshape(len(x), -1), np.array(y), np.array(held, bool), np.array(n, float)

    def total(self, count: Callable[..., np.ndarray]) -> np.ndarray:
        """The sum of ``count(x, y, held, n)`` over all examples."""
        if self.few:
            return count(*self.few)
        arrays = self._arrays

        def run(batches):
            import pyarrow as pa

            sums = sum(count(*arrays(b)) for b in batches if b.num_rows)
            if isinstance(sums, np.ndarray):
                yield pa.RecordBatch.from_pydict({"sums": pa.array([sums.astype(float).tobytes()], pa.binary())})

        return sum(np.frombuffer(r.sums) for r in self.rows.mapInArrow(run, "sums binary").collect())


def _leaves(tree: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The node where each row ends: the children of node ``k`` are ``2k`` and ``2k + 1``."""
    at, row = np.ones(len(x), int), np.arange(len(x))
    for _ in range(DEPTH):
        f = tree[0][at].astype(int)
        at = np.where(f < 0, at, 2 * at + (x[row, f] > tree[1][at]))
    return at


def chances(trees: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    """The probability of class 1 for rows of bins."""
    return 1 / (1 + np.exp(-np.clip(sum((t[2][_leaves(t, x)] for t in trees), np.zeros(len(x))), -30, 30)))


def fit_trees(examples: Binned, width: int) -> list[np.ndarray]:
    """Trees for the log-odds of ``y``, from the examples not held back.

    Each is an array of feature (-1 in leaves), highest bin of the lower side, and step, by node.
    """
    trees: list[np.ndarray] = []
    for _ in range(TREES):
        tree = np.array([[-1.0], [0.0], [0.0]]).repeat(2 << DEPTH, 1)
        for nodes in (1 << level for level in range(DEPTH)):

            def sums(x, y, held, n):
                p, at = chances(trees, x), _leaves(tree, x) - nodes
                here = (at >= 0) & ~held
                place = ((at[here, None] * width + np.arange(width)) * BINS + x[here]).ravel()
                return np.concatenate([np.bincount(place, np.repeat(w[here], width), nodes * width * BINS)
                                       for w in (n * (y - p), n * p * (1 - p), n)])

            slope, curve, n = low = examples.total(sums).reshape(3, nodes, width, BINS).cumsum(-1)
            high = low[..., -1:] - low
            score = lambda s: s[0] ** 2 / (s[1] + 1)
            gain = np.where((n >= LEAST) & (high[2] >= LEAST), score(low) + score(high) - score(low[..., -1:]), 0).round(6)
            if nodes == 1:
                tree[2, 1] = RATE * slope[0, 0, -1] / (curve[0, 0, -1] + 1)
            for k in range(nodes):
                f, cut = np.unravel_index(gain[k].argmax(), gain[k].shape)
                if gain[k, f, cut] > 0:
                    tree[:2, nodes + k] = f, cut
                    for child, side in enumerate((low, high), 2 * (nodes + k)):
                        tree[2, child] = RATE * side[0, k, f, cut] / (side[1, k, f, cut] + 1)
        trees.append(tree)
    return trees


def with_values(tree: np.ndarray, cuts: list[np.ndarray], node: int = 1) -> Tree:
    """A tree for features instead of bins: (feature, value, tree up to it, tree above it), or a leaf's step."""
    f, cut = int(tree[0, node]), int(tree[1, node])
    if f < 0:
        return float(tree[2, node])
    return f, float(cuts[f][cut]), with_values(tree, cuts, 2 * node), with_values(tree, cuts, 2 * node + 1)


def _step(tree: Tree, row) -> float:
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree


def probability(trees: list[Tree], row) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, sum(_step(t, row) for t in trees)))))
