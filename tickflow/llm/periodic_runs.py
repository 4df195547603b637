"""Stretches of a text that repeat one passage over and over, with their exact period.

A run is a stretch of words in which words ``period`` apart are the same, at
least ``REPEATS`` periods and ``SHORTEST`` words long.  It is found from within:

- The words are cut into blocks of 8, 16, 32 ... words.  A run holds a whole block
  that is no longer than its period (or than 8), and that occurs again one period
  further on, in the neighbouring window.
- A suffix array lists all places of a block next to each other, and a wavelet
  tree over it gives the first place in the window (range successor).
- Places of a block that overlap lie in an arithmetic progression.  Its first two
  members, and the distances between the ends of the two stretches that repeat by
  its step, are the only candidates for the period.

Each candidate is then followed word by word as far as it holds.  Blocks that
occur once, as nearly all do, cost nothing further.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame

from tickflow.llm.rows import map_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SHORTEST, REPEATS = 24, 3
#: The smallest block: one in any run of SHORTEST words has its next occurrence within the run.
BLOCK = 8
#: Words of several texts are looked through together, up to about this many.
BATCH_WORDS = 200_000
NONE = 1 << 60


class WaveletTree:
    """Which of the numbers ``values[lo:hi]`` comes next after a given one."""

    def __init__(self, values: np.ndarray):
        self.bits = range(int(values.max()).bit_length() - 1, -1, -1)
        self.ones = []
        for bit in self.bits:
            one = values >> bit & 1
            self.ones.append(np.concatenate(([0], np.cumsum(one))))
            values = np.concatenate((values[one == 0], values[one == 1]))

    def _below(self, lo: np.ndarray, hi: np.ndarray, least: np.ndarray) -> np.ndarray:
        """How many of the values are smaller than ``least``."""
        n = np.zeros(len(lo), np.int64)
        for bit, ones in zip(self.bits, self.ones):
            one, lo1, hi1, zeros = least >> bit & 1, ones[lo], ones[hi], len(ones) - 1 - ones[-1]
            n += np.where(one == 1, hi - lo - hi1 + lo1, 0)
            lo, hi = np.where(one == 1, zeros + lo1, lo - lo1), np.where(one == 1, zeros + hi1, hi - hi1)
        return n

    def successor(self, lo: np.ndarray, hi: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest value from ``least`` on for each range; ``NONE`` where there isn't any."""
        nth = np.where(least >> len(self.bits) > 0, hi - lo, self._below(lo, hi, least))
        missing, found = nth >= hi - lo, np.zeros(len(lo), np.int64)
        nth = np.where(missing, 0, nth)
        for bit, ones in zip(self.bits, self.ones):
            lo1, hi1, zeros = ones[lo], ones[hi], len(ones) - 1 - ones[-1]
            smaller = hi - lo - hi1 + lo1
            one = nth >= smaller
            found += one.astype(np.int64) << bit
            nth = np.where(one, nth - smaller, nth)
            lo, hi = np.where(one, zeros + lo1, lo - lo1), np.where(one, zeros + hi1, hi - hi1)
        return np.where(missing, NONE, found)


class Stretches:
    """How far words a given distance apart stay the same."""

    def __init__(self, words: np.ndarray):
        self.words, self.last = words, {}

    def _same(self, a: int, b: int, step: int) -> int:
        """How many words from ``a`` and from ``b`` on agree, to the right or (``step`` -1) to the left."""
        words, done, size = self.words, 0, 16
        while True:
            size = min(size, len(words) - b if step > 0 else a + 1)
            if size <= 0:
                return done
            if step > 0:
                differs = words[a:a + size] != words[b:b + size]
            else:
                differs = (words[a - size + 1:a + 1] != words[b - size + 1:b + 1])[::-1]
            at = int(differs.argmax())
            if differs[at]:
                return done + at
            done, a, b, size = done + size, a + step * size, b + step * size, 2 * size

    def around(self, at: int, period: int) -> tuple[int, int]:
        """The longest stretch with ``period`` that holds the words ``at`` and ``at + period``; empty if they differ."""
        start, end = self.last.get(period, (0, 0))
        if not start <= at < at + period < end:
            right = self._same(at, at + period, 1)
            start, end = at, at
            if right:
                start, end = at - self._same(at - 1, at - 1 + period, -1), at + period + right
                self.last[period] = start, end
        return start, end


def _repeated(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks of ``BLOCK`` words begin that occur again in the same text, and a number for each such block."""
    n = len(words) - BLOCK + 1
    if n < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    mixed = text[:n].astype(np.uint64)  # a quick sieve: equal blocks have equal sums
    for k in range(BLOCK):
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + words[k:n + k].astype(np.uint64)
    order = np.argsort(mixed)
    twice = mixed[order[1:]] == mixed[order[:-1]]
    at = np.sort(order[np.append(twice, False) | np.insert(twice, 0, False)])
    blocks = np.column_stack([text[at], *(words[at + k] for k in range(BLOCK))])
    if not len(at):
        return at, at
    return at, np.unique(blocks, axis=0, return_inverse=True)[1].ravel()


def _places(words: np.ndarray, text: np.ndarray, longest: int) -> Iterator[tuple]:
    """Blocks that occur again soon: their length, where they stand, and the next two places in a window after them."""
    at, block = _repeated(words, text)
    if not len(at):
        return
    size, found = BLOCK, []
    order = np.lexsort((at, block))
    while True:
        # ``order`` sorts the places by their first ``size`` words; those with equal ones have the same ``rank``.
        new = np.append(True, block[order[1:]] != block[order[:-1]])
        first = np.flatnonzero(new)
        which = np.cumsum(new) - 1
        rank = np.empty(len(at), np.int64)
        rank[order] = first[which]
        ends = np.append(first[1:], len(at))
        aligned = np.flatnonzero(at % size == 0)
        lo, hi = rank[aligned], np.empty(len(at), np.int64)
        hi[order] = ends[which]
        hi = hi[aligned]
        several = hi - lo > 1
        found.append((size, at[aligned][several], lo[several], hi[several]))
        if 2 * size * REPEATS > longest or not several.any() and (ends - first).max() < 2:
            break
        # Twice the length: the same first half and the same second half.
        second = np.searchsorted(at, at + size)
        known = (second < len(at)) & (at[np.minimum(second, len(at) - 1)] == at + size)
        half = np.where(known, rank[np.minimum(second, len(at) - 1)], len(at) + np.arange(len(at)))
        block = rank * (2 * len(at) + 1) + half
        order, size = np.argsort(block, kind="stable"), 2 * size
    tree = WaveletTree(at[order])
    for size, block_at, lo, hi in found:
        for shift in (1, size) if size == BLOCK else (size,):
            begin = block_at + shift
            one = tree.successor(lo, hi, begin)
            near = one < begin + size
            two = tree.successor(lo[near], hi[near], one[near] + 1)
            yield from zip(block_at[near].tolist(), one[near].tolist(),
                           np.where(two < begin[near] + size, two, -1).tolist())


def find_runs(words: np.ndarray, text: np.ndarray) -> list[tuple[int, int, int]]:
    """``start``, ``length`` and smallest period of every run in ``words``, sorted.

    ``words`` are numbers; ``text`` numbers the texts they belong to.  Between two
    texts stands a number that occurs nowhere else.
    """
    longest = int(np.bincount(text).max()) if len(text) else 0
    if longest < SHORTEST:
        return []
    stretches, runs = Stretches(words), {}
    for at, one, two in _places(words, text, longest):
        periods = {one - at}
        if two >= 0:
            periods.add(two - at)
            step = two - one
            here, there = stretches.around(at, step), stretches.around(one, step)
            periods |= {there[0] - here[0], there[1] - here[1]}
        for period in periods:
            if period > 0:
                start, end = stretches.around(at, period)
                if end - start >= max(SHORTEST, REPEATS * period):
                    runs[start, end] = min(period, runs.get((start, end), period))
    return sorted((start, end - start, period) for (start, end), period in runs.items())


def collapsed(words: list[str], runs: Iterable[tuple[int, int, int]]) -> list[str]:
    """``words`` with each run cut down to its first period."""
    kept, upto = [], 0
    dropped = sorted((start + period, start + length) for start, length, period in runs)
    for start, end in dropped:
        kept += words[upto:start]
        upto = max(upto, end)
    return kept + words[upto:]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (by start, then period; places count words from 0) and ``collapsed``.

    ``collapsed`` is the text with one space between words and each run cut down
    to its first period.  A null or blank text has no runs and collapses to ''.
    """
    def batches(rows):
        held, size = [], 0
        for doc_id, text in rows:
            held.append((doc_id, WORD.findall(text or "")))
            size += len(held[-1][1])
            if size >= BATCH_WORDS:
                yield held
                held, size = [], 0
        yield held

    def found(rows):
        for held in batches(rows):
            long = [words for _, words in held if len(words) >= SHORTEST]
            numbers: dict[str, int] = {}
            ids = [numbers.setdefault(w, len(numbers)) for words in long for w in (*words, None)]
            lengths = np.array([len(words) + 1 for words in long], np.int64)
            text, ends = np.repeat(np.arange(len(long)), lengths), np.cumsum(lengths)
            ids = np.array(ids, np.int64)
            ids[ends - 1] = len(numbers) + np.arange(len(long))
            runs, after, begin, number = find_runs(ids, text), 0, 0, 0
            for doc_id, words in held:
                own = []
                if len(words) >= SHORTEST:
                    end = int(ends[number])
                    while after < len(runs) and runs[after][0] < end:
                        start, length, period = runs[after]
                        own.append((start - begin, length, period))
                        after += 1
                    begin, number = end, number + 1
                yield (doc_id, [dict(zip(("start", "length", "period"), run)) for run in own],
                       " ".join(collapsed(words, own) if own else words))

    return map_rows(docs.select("doc_id", "text"), found,
                    "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string",
                    batch=500)
