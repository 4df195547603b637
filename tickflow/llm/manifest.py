"""A Merkle tree over a dataset: one digest stands for all rows, and a few digests prove one.

Rows are leaves, ordered within their group; every ``arity`` neighbours become
the SHA-256 of their digests until a group has one node, and the groups' nodes
become the root in the same way.  A parent keeps a copy of its hash state as it
was before each child.  To check a changed row, the state before its leaf is
resumed with the new digest and the siblings to the right; those to the left are
never hashed again.

A task holds ``arity ** LEVELS`` neighbouring nodes, a pack.  Packs become nodes
of the next layer, so the work of a group, however large, is spread over tasks.
Digests are lowercase hex text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame, Window, functions as F

from tickflow.llm.rows import WorkTables, map_rows

LEVELS = 10
#: The siblings of a node and of each node above it, nearest first.
PATH = "array<struct<before: array<string>, after: array<string>>>"


def row_digest(*fields: str | Column) -> Column:
    """The digest of a row: each field's UTF-8 length and text, ``-`` for null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def resumed(state, digest: str, after: Sequence[str]) -> str:
    """The parent's digest from its ``state`` before a child, that child's digest and those after it."""
    state = state.copy()
    state.update("".join((digest, *after)).encode())
    return state.hexdigest()


class Tree:
    """The tree over neighbouring nodes, up to a single one or by exactly ``height`` levels."""

    def __init__(self, nodes: Sequence[str], arity: int, height: int | None = None):
        self.arity, self.levels = arity, []
        while len(nodes) > 1 if height is None else len(self.levels) < height:
            states, parents = [], []
            for first in range(0, len(nodes), arity):
                state = sha256()
                for node in nodes[first:first + arity]:
                    states.append(state.copy())
                    state.update(node.encode())
                parents.append(state.hexdigest())
            self.levels.append((nodes, states))
            nodes = parents
        self.top = nodes[0]

    def path(self, i: int) -> Iterator[tuple]:
        """On the way up from leaf ``i``: the siblings before and after, and the parent's state between them."""
        for nodes, states in self.levels:
            first = i - i % self.arity
            yield nodes[first:i], nodes[i + 1:first + self.arity], states[i]
            i //= self.arity


def _numbered(nodes: DataFrame, work: WorkTables) -> DataFrame:
    """``nodes`` with their ``place`` in their ``group``, by ``key``, and the group's ``size``.

    Rows are sorted over all tasks; only how many each task has of each group is added up.
    """
    order = ["group", "key", "digest"]
    sorted_nodes = work.save(nodes.repartitionByRange(*order).sortWithinPartitions(*order)
                             .withColumn("at", F.monotonically_increasing_id()))
    sorted_nodes = sorted_nodes.withColumn("part", F.shiftright("at", 33))
    parts = sorted_nodes.groupBy("group", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    by_group = Window.partitionBy("group")
    before = F.sum("n").over(by_group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("group", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("n").over(by_group).alias("size"))
    return sorted_nodes.join(parts, ["group", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop(
        "at", "part", "shift")


def _climb(nodes: DataFrame, arity: int, work: WorkTables) -> tuple[list[DataFrame], DataFrame]:
    """The packs of each layer, and each group's single node: ``group``, ``digest``."""
    span, layers = arity ** LEVELS, []

    def tops(rows):
        for group, pack, size, digests in rows:
            yield group, pack, -(-size // span), Tree(digests, arity, LEVELS if size > span else None).top

    while True:
        members = F.struct("place", *(c for c in nodes.columns if c not in ("group", "size", "place")))
        packs = work.save(nodes.groupBy("group", F.floor(F.col("place") / span).alias("pack"))
                          .agg(F.first("size").alias("size"), F.sort_array(F.collect_list(members)).alias("members")))
        layers.append(packs)
        nodes = map_rows(packs.select("group", "pack", "size", "members.digest"), tops,
                         "group string, place long, size long, digest string")
        if packs.where(F.col("size") > span).isEmpty():
            return layers, nodes.select("group", "digest")


def _descend(packs: DataFrame, above: DataFrame, arity: int) -> DataFrame:
    """The path to the root of each node in ``packs``, given those of the packs: ``group``, ``pack``, ``path``."""
    span = arity ** LEVELS

    def paths(rows):
        for group, first, size, digests, path in rows:
            tree = Tree(digests, arity, LEVELS if size > span else None)
            for i in range(len(digests)):
                yield group, first + i, [{"before": b, "after": a} for b, a, _ in tree.path(i)] + path

    joined = packs.join(above, ["group", "pack"])
    return map_rows(joined.select("group", F.col("pack") * span, "size", "members.digest", "path"), paths,
                    f"group string, pack long, path {PATH}")


def prove_rows(rows: DataFrame, group: str, key: str, digest: str, received: str, arity: int = 2) -> DataFrame:
    """Each row's proof, and whether the copy received of it belongs to the dataset.

    ``digest`` is the column of the rows' digests (``row_digest``), ``received``
    that of the copies to check, null where they are the same.  Leaves stand in
    ascending order of ``key`` (nulls first, equal ones by digest), groups in that
    of their text (null first).  Returned are ``key``, ``leaf``, ``subroot`` (the
    group's node), ``root``, ``siblings`` (on the way up, left to right) and
    ``folded_root``, the root that the received copy leads to.  Repeated rows are
    leaves of their own; an empty dataset has no root and gives no rows.
    """
    span, work = arity ** LEVELS, WorkTables(rows.sparkSession, "manifest")
    leaves = work.save(rows.select(
        F.coalesce(F.concat(F.lit(":"), F.col(group).cast("string")), F.lit("")).alias("group"),
        F.col(key).alias("key"), F.col(digest).alias("digest"), F.col(received).alias("received")))
    layers, subroots = _climb(_numbered(leaves, work), arity, work)
    groups = work.save(_numbered(subroots.select(F.lit("").alias("group"), F.col("group").alias("key"), "digest"), work))
    group_layers, root = _climb(groups, arity, work)

    above = root.select("group", F.lit(0).cast("long").alias("pack"), F.array().cast(PATH).alias("path"))
    for packs in reversed(group_layers):
        above = _descend(packs, above, arity)
    named = groups.join(above.withColumnRenamed("pack", "place"), ["group", "place"]).crossJoin(
        F.broadcast(root.select(F.col("digest").alias("root"))))
    named = work.save(named.select(F.col("key").alias("group"), F.col("digest").alias("subroot"), "root", "path"))
    above = named.select("group", F.lit(0).cast("long").alias("pack"), "path")
    for packs in reversed(layers[1:]):
        above = _descend(packs, above, arity)

    def proofs(rows):
        for subroot, root, size, members, path in rows:
            tree = Tree([m["digest"] for m in members], arity, LEVELS if size > span else None)
            upper = [(sha256("".join(p["before"]).encode()), p["after"]) for p in path]
            upper_siblings = [s for p in path for s in (*p["before"], *p["after"])]
            for i, m in enumerate(members):
                now, siblings = m["received"] or m["digest"], []
                for before, after, state in tree.path(i):
                    now = resumed(state, now, after)
                    siblings += (*before, *after)
                for state, after in upper:
                    now = resumed(state, now, after)
                yield m["key"], m["digest"], subroot, root, siblings + upper_siblings, now

    last = layers[0].join(above, ["group", "pack"]).join(named.select("group", "subroot", "root"), "group")
    kind = rows.schema[key].dataType.simpleString()
    return map_rows(last.select("subroot", "root", "size", "members", "path"), proofs,
                    f"key {kind}, leaf string, subroot string, root string, siblings array<string>, folded_root string",
                    batch=500).withColumnRenamed("key", key)
