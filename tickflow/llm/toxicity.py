"""A toxicity score that doesn't hold group names against a text.

Insults and the groups they aim at occur together, so a plain classifier
learns to punish the mere mention of a group.  Here every labelled example that
names one is also read with the name swapped for others and for a neutral word,
and the fit pays for each change of score.  Names then carry hardly any weight,
while the insults keep theirs.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, functions as F

from tickflow.llm.rows import bounded_sample, map_rows

WORD = re.compile(r"[^\W\d_]+")
#: Names of groups that a text may mention, and a word that names none.
GROUP_NAMES = (
    "african", "americans", "arabs", "asian", "atheists", "black", "blind", "buddhists", "catholic", "christians",
    "deaf", "disabled", "europeans", "female", "gay", "hindus", "immigrants", "jewish", "jews", "latino", "lesbian",
    "male", "men", "mexican", "muslim", "muslims", "old", "refugees", "straight", "transgender", "white", "women",
    "young")
NEUTRAL = "people"
#: Insults are inflected and compounded: how a word begins counts too, by so many letters.
BEGINNINGS = (4, 5, 7)
#: At most so many labelled texts are learnt from.
EXAMPLES = 20_000
#: At most so many words carry weight, each with at least this evidence (log-likelihood ratio) for a class.
VOCABULARY, EVIDENCE = 500, 20.0
#: Cost of large weights; cost of a changed score between a text and its counterfactual.
RIDGE, FAIRNESS = 0.01, 10.0


def words_of(text: str | None) -> set[str]:
    """The lower-cased words of a text, and beginnings such as ``idio*``."""
    words = set(WORD.findall((text or "").lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in BEGINNINGS))


def telling_words(examples: DataFrame) -> list[str]:
    """The words whose presence says most about ``toxic`` in ``examples`` (``text``, ``toxic``)."""

    def count(rows):
        seen, texts = Counter(), Counter()
        for text, toxic in rows:
            texts[toxic] += 1
            seen.update((w, toxic) for w in words_of(text))
            if len(seen) > 200_000:
                yield from ((w, t, n) for (w, t), n in seen.items())
                seen.clear()
        yield from ((w, t, n) for (w, t), n in seen.items())
        yield from ((None, t, n) for t, n in texts.items())

    found = map_rows(examples.select("text", "toxic"), count, "word string, toxic int, n long").groupBy("word").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("toxic") == 1, 0).otherwise(F.col("n"))).alias("good"))
    totals = found.where("word is null").first()
    if totals is None or not totals.bad or not totals.good:
        return []
    share = totals.bad / (totals.bad + totals.good)
    term = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)
    bad, both = F.col("bad"), F.col("bad") + F.col("good")
    evidence = 2 * (term(bad, both * share) + term(F.col("good"), both * (1 - share)))
    best = found.where("word is not null").withColumn("evidence", evidence).where(F.col("evidence") >= EVIDENCE)
    return [r.word for r in best.orderBy(F.desc("evidence"), "word").limit(VOCABULARY).collect()]


def fit_weights(examples: list[tuple[Iterable[str], int, int]], vocabulary: list[str],
                fairness: float = FAIRNESS) -> dict[str, float]:
    """Logistic regression on the presence of words, by Newton's method.

    ``examples`` are sets of words, the class, and how many texts are like that.

    The weight of ``''`` is the constant.  ``fairness`` times the squared change
    of score is added for every group name of an example, swapped in turn for
    each other name and for the neutral word.
    """
    names = [*GROUP_NAMES, NEUTRAL]
    features = ["", *dict.fromkeys([*vocabulary, *names])]
    at = {w: k for k, w in enumerate(features)}
    x = np.zeros((len(examples), len(features)), np.float32)
    cost = np.diag([1e-6] + [RIDGE] * (len(features) - 1))
    for row, (words, _, n) in zip(x, examples):
        row[0] = 1
        row[[at[w] for w in words if w in at]] = 1
        for name in set(words).intersection(GROUP_NAMES):
            for other in names:
                if other != name:
                    i, j = at[name], at[other]
                    price = n * fairness / len(names)
                    cost[i, i] += price
                    if not row[j]:
                        cost[j, j] += price
                        cost[i, j] -= price
                        cost[j, i] -= price
    y, times = np.array([t for _, t, _ in examples], float), np.array([n for *_, n in examples], float)
    w = np.zeros(len(features))
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (times * p * (1 - p))[:, None]).T @ x + cost, x.T @ (times * (p - y)) + cost @ w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return {f: float(v) for f, v in zip(features, w) if abs(v) > 1e-9 or not f}


def learn_toxicity(examples: DataFrame, key: str = "doc_id") -> dict[str, float]:
    """Weights from labelled rows (``key``, ``text``, ``toxic`` 0 or 1).

    Learns from at most ``EXAMPLES`` keys.  Rows without a label are left out;
    without examples of both classes, every text scores zero.
    """
    chosen = bounded_sample(examples.select(key, "text", "toxic").where("toxic is not null"), key, EXAMPLES)
    vocabulary = telling_words(chosen)
    if not vocabulary:
        return {"": -30.0}
    wanted = frozenset(vocabulary).union(GROUP_NAMES, [NEUTRAL])

    def present(rows):
        for text, toxic in rows:
            yield sorted(words_of(text) & wanted), toxic

    rows = map_rows(chosen.select("text", "toxic"), present, "words array<string>, toxic int")
    rows = rows.groupBy("words", "toxic").agg(F.count("*").alias("n")).orderBy("words", "toxic").collect()
    return fit_weights([(r.words, r.toxic, r.n) for r in rows], vocabulary)


def score(text: str | None, weights: dict[str, float]) -> float:
    """From 0 to 1; a null text counts as empty."""
    known = words_of(text) & weights.keys()
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, weights[""] + sum(weights[w] for w in sorted(known))))))


def score_toxicity(docs: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``doc_id`` and ``score`` for every row of ``docs`` (``doc_id``, ``text``)."""

    def rows(found):
        for doc_id, text in found:
            yield doc_id, score(text, weights)

    return map_rows(docs.select("doc_id", "text"), rows, "doc_id long, score double")


def drop_toxic(docs: DataFrame, weights: dict[str, float], limit: float) -> DataFrame:
    """``docs`` without the texts that score ``limit`` or more."""
    at = docs.columns.index("text")

    def rows(found):
        return (row for row in found if score(row[at], weights) < limit)

    return map_rows(docs, rows, docs.schema, batch=500)
