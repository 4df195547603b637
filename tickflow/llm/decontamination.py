"""Benchmark passages inside documents, found by greedy string tiling.

Five words that a document shares with a benchmark item are a seed.  From the
seeds, the longest common run of words that no tile covers yet becomes a tile,
again and again, until no run of five is left.  The share of the item under
tiles is its coverage; since tiles may lie in any order, a passage whose
sentences were moved around is covered as well as one that was copied whole.
Items shorter than a seed have to occur whole.  In scripts written without
spaces, each character counts as a word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
from pyspark.sql import DataFrame

from tickflow.llm.rows import map_rows

#: Thai, Lao, Burmese, Khmer, kana and Han.
UNSPACED = ("\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
            "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff")
WORD = re.compile(rf"[^\W_{UNSPACED}]+|(?!\W)[{UNSPACED}]")
SEED = 5
COVERAGE = 0.8
#: Benchmark words sent to the workers at a time; a larger benchmark takes more than one pass.
BLOCK_WORDS = 1_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)


def word_codes(text: str | None) -> np.ndarray:
    """A number for each lower-cased word; equal words have equal numbers within a process."""
    return np.fromiter(map(hash, WORD.findall((text or "").lower())), np.int64).view(np.uint64)


def rolling(codes: np.ndarray, size: int = SEED) -> np.ndarray:
    """The Karp-Rabin hash of every run of ``size`` words."""
    found = np.zeros(max(0, len(codes) - size + 1), np.uint64)
    for k in range(size if len(found) else 0):
        found = found * BASE + codes[k:k + len(found)]
    return found


def tile(doc: np.ndarray, item: np.ndarray, starts: list[tuple[int, int]], least: float = 0) -> list[tuple[int, int, int]]:
    """Tiles (place in ``doc``, place in ``item``, length) of ``SEED`` words or more, longest first.

    ``starts`` are the places where runs of shared words begin.  There are no
    tiles if all runs together touch fewer than ``least`` words of the item.
    """
    runs, touched = [], np.zeros(len(item), bool)
    for i, j in starts:
        size = min(len(doc) - i, len(item) - j)
        same = doc[i:i + size] == item[j:j + size]
        n = size if same.all() else int(same.argmin())
        if n >= SEED:
            runs.append((-n, i, j))
            touched[j:j + n] = True
    if touched.sum() < least:
        return []
    heapify(runs)
    free_doc, free_item = np.ones(len(doc), bool), np.ones(len(item), bool)
    tiles = []
    while runs:
        n, i, j = heappop(runs)
        free = free_doc[i:i - n] & free_item[j:j - n]
        if free.all():
            tiles.append((i, j, -n))
            free_doc[i:i - n] = free_item[j:j - n] = False
        elif free.any():  # what earlier tiles have left of the run
            edges = np.flatnonzero(np.diff(free, prepend=False, append=False)).tolist()
            for a, b in zip(edges[::2], edges[1::2]):
                if b - a >= SEED:
                    heappush(runs, (a - b, i + a, j + a))
    return tiles


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, words = [], 0
    for item_id, text in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        block.append((item_id, text))
        words += len(text) // 4
        if words >= BLOCK_WORDS:
            yield block
            block, words = [], 0
    yield block


class Finder:
    """Looks for the benchmark passages ``items`` (item_id, text) in one text after another."""

    def __init__(self, items: list[tuple[int, str]], coverage: float):
        self.ids, self.coverage = [item_id for item_id, _ in items], coverage
        self.codes = [word_codes(text) for _, text in items]
        self.places = defaultdict(list)
        for k, item in enumerate(self.codes):
            for j, h in enumerate(rolling(item).tolist()):
                self.places[h].append((k, j))
        self.seeds = np.array(sorted(self.places), np.uint64)
        self.short: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))  # by length and hash
        for k, item in enumerate(self.codes):
            if 0 < len(item) < SEED:
                self.short[len(item)][int(rolling(item, len(item))[0])].append(k)

    def _short_items(self, doc: np.ndarray) -> list[tuple[int, int, int, int]]:
        """The items shorter than a seed that ``doc`` holds."""
        return [(self.ids[k], size, size, 1) for size, items in self.short.items()
                for h in items.keys() & set(rolling(doc, size).tolist()) for k in items[h]]

    def __call__(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """(item_id, words of the item, words under tiles, tiles) of each item that ``text`` covers."""
        doc = word_codes(text)
        runs, found = rolling(doc), self._short_items(doc)
        if not len(self.seeds) or not len(runs):
            return found
        near = np.minimum(np.searchsorted(self.seeds, runs), len(self.seeds) - 1)
        hits = defaultdict(list)
        for i in np.flatnonzero(self.seeds[near] == runs).tolist():
            hits[int(runs[i])].append(i)
        before, starts = [None, *doc.tolist()] if hits else [], defaultdict(list)
        for h, places in hits.items():
            for k, j in self.places[h]:  # seeds that go on with a run aren't kept, however often a word repeats
                last = int(self.codes[k][j - 1]) if j else None
                starts[k] += [(i, j) for i in places if last is None or before[i] != last]
        for k, begun in starts.items():
            words = len(self.codes[k])
            tiles = tile(doc, self.codes[k], begun, self.coverage * words)
            if tiles and (covered := sum(n for *_, n in tiles)) >= self.coverage * words:
                found.append((self.ids[k], words, covered, len(tiles)))
        return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` where the document's whole text covers
    the item's words by ``coverage`` or more; also ``item_words``, ``covered``
    and ``tiles``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  Null texts count as empty, and items without a word are never
    found.  A repeated row gives its pairs again.
    """
    found = None
    for block in _blocks(benchmark):
        def pairs(rows, items=block):
            find = Finder(items, coverage)
            return ((doc_id, *leak) for doc_id, text in rows for leak in find(text))

        part = map_rows(docs.select("doc_id", "text"), pairs,
                        "doc_id long, item_id long, item_words int, covered int, tiles int")
        found = part if found is None else found.union(part)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    at = docs.columns.index("text")
    for block in _blocks(benchmark):
        def clean(rows, items=block):
            find = Finder(items, coverage)
            return (row for row in rows if not find(row[at]))

        docs = map_rows(docs, clean, docs.schema, batch=500)
    return docs
