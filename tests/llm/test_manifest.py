"""The Merkle tree over a dataset, against a plain one built in memory."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tickflow.llm import manifest
from tickflow.llm.manifest import prove_rows, row_digest

SCHEMA = "doc_id long, lang string, text string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(*fields) -> str:
    return digest("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def plain_fold(nodes: list[str], i: int, now: str, arity: int) -> tuple[str, list[str]]:
    """The top of a tree over ``nodes`` when node ``i`` is ``now``, and the siblings on the way."""
    siblings = []
    while len(nodes) > 1:
        runs = [nodes[k:k + arity] for k in range(0, len(nodes), arity)]
        run, at = list(runs[i // arity]), i % arity
        siblings += run[:at] + run[at + 1:]
        run[at] = now
        now, nodes, i = digest("".join(run)), [digest("".join(r)) for r in runs], i // arity
    return now, siblings


@pytest.mark.parametrize("arity, levels", [(2, 10), (2, 2), (3, 1)])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, arity, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rows = [(i, ("en", "é", None, "zz")[i % 7 % 4], f"text {i}") for i in range(45)]
    rows += [(100, "one", None), (101, "en", ""), (101, "en", ""), (None, "en", "no id")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    changed = F.when(F.col("doc_id") % 3 == 0, row_digest("doc_id", "lang", F.lit("changed")))
    # Columns named like the operator's own don't disturb it.
    docs = docs.select("*", row_digest("doc_id", "lang", "text").alias("digest"), changed.alias("received"),
                       F.lit("x").alias("group"), F.lit(1).alias("place"))
    got = sorted(map(tuple, prove_rows(docs, "lang", "doc_id", "digest", "received", arity).collect()), key=str)

    groups = {}
    for doc_id, lang, text in rows:
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf(doc_id, lang, text), doc_id))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    leaves = {g: [m[2] for m in sorted(groups[g])] for g in names}
    tops = [plain_fold(leaves[g], 0, leaves[g][0], arity)[0] for g in names]
    root, want = plain_fold(tops, 0, tops[0], arity)[0], []
    for k, g in enumerate(names):
        for i, (_, _, own, doc_id) in enumerate(sorted(groups[g])):
            now = leaf(doc_id, g, "changed") if doc_id is not None and doc_id % 3 == 0 else own
            below, low = plain_fold(leaves[g], i, now, arity)
            folded, high = plain_fold(tops, k, below, arity)
            want.append((doc_id, own, tops[k], root, low + high, folded))
    assert got == sorted(want, key=str)


def test_empty_and_single(spark):
    docs = spark.createDataFrame([(1, None, "only")], SCHEMA).select(
        "*", row_digest("text").alias("digest"), F.lit(None).cast("string").alias("received"))
    assert prove_rows(docs.limit(0), "lang", "doc_id", "digest", "received").count() == 0
    (row,) = prove_rows(docs, "lang", "doc_id", "digest", "received").collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == leaf("only") and row.siblings == []
