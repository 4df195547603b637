"""Quality rules learned as a decision list.

Labelled documents, reduced to a few statistics of their texts, teach an
ordered list of readable rules such as "symbols per word over 0.6 and words
over 40: drop".  Sequential covering adds one rule at a time: it grows by the
condition that gains most, is pruned on examples set aside, and takes the
examples it covers out of the game.  The list runs as one conditional
expression in Spark.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from tickflow.functions.evaluate import with_evaluated
from tickflow.llm.rows import bounded_sample

#: At most so many labelled documents are learnt from.
EXAMPLES = 20_000
#: A rule must be right this often on the examples set aside, and cover so many.
PRECISION, LEAST_COVERED = 0.9, 3
#: Thresholds tried for a statistic.
STEPS = 40
MOST_RULES = 12

BLANK = "[ \\\\t-\\\\r]+"
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "shouts_per_word": "n_exclamations / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "words": "n_words",
}


COUNTS = ("n_words", "word_chars", "n_symbols", "n_exclamations", "n_lines", "n_dup_lines", "n_repeat_words")


class Condition(NamedTuple):
    feature: str
    above: bool
    value: float


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with its ``text`` replaced by counts.

    ``n_words`` (ended by ASCII white space), ``word_chars`` (code points in
    words), ``n_symbols`` (of ``#*$%&|<>``), ``n_exclamations``, ``n_lines``
    (with a word), ``n_dup_lines`` (equal to an earlier one), ``n_repeat_words``
    (words in runs of three that occur twice or more in the text, the first
    included).  All are zero for an empty or null text.  Columns of ``docs``
    with one of these names are replaced.
    """
    kept = F.struct(F.lit(0).alias("text"), *(c for c in docs.columns if c not in ("text", *COUNTS)))
    found = docs.select(kept.alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    found = with_evaluated(found, "words", F.expr(f"array_remove(split(text, '{BLANK}'), '')"))
    found = with_evaluated(found, "runs", F.expr(
        "transform(slice(words, 1, greatest(size(words) - 2, 0)), (w, i) -> xxhash64(w, words[i + 1], words[i + 2]))"))
    found = with_evaluated(found, "lines", F.expr("filter(split(text, '\\n'), x -> x rlike '[^ \\\\t-\\\\r]')"))
    # Runs in order of their hash: equal ones are neighbours.  The sorted array is bound to `s` once.
    repeated = """transform(array(array_sort(transform(runs, (h, i) -> struct(h, i)))), s ->
        size(array_distinct(flatten(transform(
            filter(s, (x, k) -> x.h = get(s, k - 1).h or x.h = get(s, k + 1).h),
            x -> array(x.i, x.i + 1, x.i + 2))))))[0]"""
    return found.select(
        "row.*",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.length("text") - F.length(F.replace("text", F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("runs")) == F.size("runs"), 0).otherwise(F.expr(repeated))
        .cast("long").alias("n_repeat_words")).drop("text")


def _covers(rule: Sequence[Condition], x: dict[str, np.ndarray], size: int) -> np.ndarray:
    held = np.ones(size, bool)
    for c in rule:
        held &= x[c.feature] > c.value if c.above else x[c.feature] <= c.value
    return held


def learn_rules(x: dict[str, np.ndarray], bad: np.ndarray) -> list[list[Condition]]:
    """Rules for the examples marked ``bad``, from their statistics ``x``.

    Every third example is set aside for pruning.  A rule that isn't precise
    enough on those is given up, and the examples it grew from with it.
    """
    aside, left, rules = np.arange(len(bad)) % 3 == 2, np.ones(len(bad), bool), []
    steps = {f: np.unique(np.quantile(v, np.linspace(0, 1, STEPS + 1))) for f, v in x.items()} if len(bad) else {}
    growing = ~aside
    while len(rules) < MOST_RULES and (left & bad & growing).any():
        rule: list[Condition] = []
        held = left & growing
        while (held & ~bad).any():
            p, n = (held & bad).sum(), (held & ~bad).sum()
            best = (0.0, None, None)
            for f, values in steps.items():
                for value in values:
                    for above in (True, False):
                        now = held & ((x[f] > value) == above)
                        if p1 := (now & bad).sum():
                            gain = p1 * (math.log2(p1 / now.sum()) - math.log2(p / (p + n)))
                            if gain > best[0] + 1e-9:
                                best = gain, Condition(f, above, float(value)), now
            if best[1] is None:
                break
            rule, held = [*rule, best[1]], best[2]

        def worth(r):
            now = _covers(r, x, len(bad)) & left & aside
            p, n = (now & bad).sum(), (now & ~bad).sum()
            return (p - n) / (p + n) if p + n else -1.0

        if not rule:
            break
        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth)
        now = _covers(rule, x, len(bad)) & left & aside
        if now.sum() < LEAST_COVERED or (now & bad).sum() < PRECISION * now.sum():
            growing &= ~(held & bad)
            continue
        rules.append(rule)
        left &= ~_covers(rule, x, len(bad))
    return rules


def learn_quality_rules(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> list[list[Condition]]:
    """Rules for low quality from ``docs`` and ``labels`` (``quality`` 0 or 1), joined on ``key``.

    Uses at most ``EXAMPLES`` keys; without examples of low quality the list is empty.
    """
    chosen = bounded_sample(labels.select(key, "quality").where("quality is not null"), key, EXAMPLES)
    rows = text_statistics(docs.select(key, "text").join(F.broadcast(chosen), key)).select(
        "quality", *(F.expr(e).cast("double").alias(f) for f, e in FEATURES.items())).orderBy(F.xxhash64(key)).collect()
    return learn_rules({f: np.array([r[f] for r in rows]) for f in FEATURES}, np.array([r.quality == 0 for r in rows], bool))


def keep_column(rules: list[list[Condition]]) -> Column:
    """The list as one expression over ``text_statistics``: false where a rule fits, else true."""
    verdict = F.when(F.lit(False), False)
    for rule in rules:
        fits = F.lit(True)
        for c in rule:
            value = F.expr(FEATURES[c.feature])
            fits = fits & (value > c.value if c.above else value <= c.value)
        verdict = verdict.when(fits, False)
    return verdict.otherwise(True)
