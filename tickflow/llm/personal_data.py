"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns find what is certain.  They take numbers in a row for one long
number, so such rows are taken apart and looked at again.  People also write such
data in other ways: "name (at) mail dot example dot com", a phone number without
its plus sign, a card number with dots.  Generous patterns propose every span that
might be one of these, the same digits often as several kinds and in several
lengths, and boosted trees judge the proposals by format and context.

The trees learn from the whole corpus itself.  Each span that the strict patterns confirm
is an example, and so is the same span written anew in its place, in the ways above;
dates, book numbers and wrong check digits put there are examples against.  So the
label doesn't follow from what the strict patterns see.  On documents held back,
each kind gets the lowest threshold that keeps its precision; proposals over it are
added to the confirmed spans.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, functions as F

from tickflow.llm.boosting import Binned, chances, cut_values, fit_trees, probability, with_values
from tickflow.llm.rows import WorkTables, map_rows

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.98
#: Thresholds are looked for among so many scores.
SCORES = 1000
#: A kind needs so many confirmed proposals among those held back to be added to.
LEAST_CONFIRMED = 5

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What might be an address, or a number in one of many notations.
ADDRESS_LIKE = re.compile(r"(?<=@)[^\s@,;<>]*[^\s@,;<>.!?]")
_DOT = r"(?:\.| ?[\[({] ?(?:dot|\.) ?[\])}] ?| dot )"
SPELT_ADDRESS = re.compile(
    r"(?<=[a-z0-9_%+-])(?: ?[\[({] ?| )(?:at|@)(?: ?[\])}] ?| )" + rf"[a-z0-9-]++(?:{_DOT}[a-z0-9-]++)+", re.ASCII | re.IGNORECASE)
IP_LIKE = re.compile(r"(?<![0-9])[0-9]{1,3}(?:(?: ?\. ?|\[\.\]|\(\.\))[0-9]{1,3}){3}(?![0-9])")
NUMBER_LIKE = re.compile(r"[+(]?[0-9](?:[ ()./_-]{0,2}[0-9]){6,}")
DIGITS = re.compile(r"[0-9]+")
#: A first word that is more likely a mailbox than prose.
NAME_LIKE = re.compile(r"[A-Za-z]*[0-9._%+-]")
CARD_DIGITS, PHONE_DIGITS = range(14, 20), range(10, 16)
#: Words before a number that tell what it is.
CONTEXT = tuple(re.compile(p) for p in (
    r"mail|contact|write", r"\bip\b|host|server|address", r"card|visa|credit|payment", r"phone|tel|call|mobile|fax"))
#: Characters around a span that the features look at.
AROUND = 30

Span = tuple[int, int, int]  # kind, start, end


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Each ``@`` with the longest name before it and a domain after it; looks at no character twice."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield 0, start, end
        at = text.find("@", domain.end() if domain else at + 1)


def certain_spans(text: str) -> list[Span]:
    """What the strict patterns find, by start, then kind."""
    found = list(_emails(text))
    found += [(1, *m.span()) for m in IP.finditer(text)
              if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if len(digits) in CARD_DIGITS and luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in PHONE.finditer(text) if sum(map(str.isdigit, m[0])) in PHONE_DIGITS]
    return sorted(found, key=lambda s: (s[1], s[0], s[2]))


class Taken:
    """Which characters of a text lie in one of ``spans``."""

    def __init__(self, text: str, spans: list[Span]):
        self.marks = bytearray(len(text))
        for _, start, end in spans:
            self.add(start, end)

    def add(self, start: int, end: int) -> None:
        self.marks[start:end] = b"\1" * (end - start)

    def free(self, start: int, end: int) -> bool:
        return self.marks.find(1, start, end) < 0


def spans_in_rows(text: str, certain: list[Span]) -> list[Span]:
    """Phone and card numbers that the strict patterns miss because other numbers stand next to them."""
    taken, cards, found = Taken(text, certain), {s for s in certain if s[0] == 2}, []

    def take(kind, start, end):
        found.append((kind, start, end))
        taken.add(start, end)

    for m in PHONE.finditer(text):
        n, ends = 0, []
        for g in DIGITS.finditer(text, *m.span()):
            n += len(g[0])
            if n > PHONE_DIGITS[-1]:
                break
            if n in PHONE_DIGITS and g.end() < m.end() and taken.free(m.start(), g.end()):
                # Numbers of country code 1 have eleven digits; others go on as far as they can.
                ends.append((n == 11 and text[m.start() + 1] == "1", text[g.end()] not in ".-", n, g.end()))
        else:
            continue  # short enough to be judged as a whole
        if ends:
            take(3, m.start(), max(ends)[-1])
    for m in CARD.finditer(text):
        if m.end() - m.start() < CARD_DIGITS[0] or (2, *m.span()) in cards:
            continue
        groups = [g.span() for g in DIGITS.finditer(text, *m.span())]

        def apart(k):
            """Whether group ``k`` can't belong to a card number printed in groups."""
            return not 0 <= k < len(groups) or not 4 <= groups[k][1] - groups[k][0] < CARD_DIGITS[0] or not taken.free(*groups[k])

        for i, (start, _) in enumerate(groups):
            n = 0
            for j in range(i, len(groups)):
                n += groups[j][1] - groups[j][0]
                if n > CARD_DIGITS[-1] or j > i and (apart(i) or apart(j)):
                    break
                # In a list of numbers, some neighbours have a right check digit by chance: one side must be clear.
                if n in CARD_DIGITS and (i == j or apart(i - 1) or apart(j + 1)) and taken.free(start, groups[j][1]) \
                        and luhn("".join(text[a:b] for a, b in groups[i:j + 1])):
                    take(2, start, groups[j][1])
                    break
    return found


def confirmed_spans(text: str) -> set[Span]:
    """All that is found without the trees."""
    certain = certain_spans(text)
    return {*certain, *spans_in_rows(text, certain)}


def _parts(text: str, start: int, end: int) -> Iterator[Span]:
    """A run of digit groups as each kind of number, whole and in parts as long as that kind can be."""
    yield from ((kind, start, end) for kind in (1, 2, 3))
    groups = [g.span() for g in DIGITS.finditer(text, start, end)]
    for i, (a, _) in enumerate(groups):
        a = a - (text[a - 1] == "(") if i else start
        n = 0
        for j in range(i, len(groups)):
            b = groups[j][1]
            n += b - groups[j][0]
            if n > CARD_DIGITS[-1]:
                break
            if (a, b) != (start, end):
                yield from ((kind, a, b) for kind, fits in (
                    (1, j - i == 3 and n <= 12), (2, n in CARD_DIGITS), (3, n in PHONE_DIGITS)) if fits)


def proposals(text: str) -> Iterator[tuple[Span, list[float]]]:
    """Spans that might be personal data, with the features that the trees judge."""
    spans = []
    for start, end in (*((m.start() - 1, m.end()) for m in ADDRESS_LIKE.finditer(text)),
                       *(m.span() for m in SPELT_ADDRESS.finditer(text))):
        while start and text[start - 1] in LOCAL:
            start -= 1
        spans.append((0, start, end))
    spans += [(1, *m.span()) for m in IP_LIKE.finditer(text)]
    for m in NUMBER_LIKE.finditer(text):
        spans += _parts(text, *m.span())
    for kind, start, end in dict.fromkeys(spans):
        found = text[start:end]
        before = text[max(0, start - AROUND):start].lower()
        numbers = DIGITS.findall(found)
        groups = [len(g) for g in numbers] or [0]
        checked, ip = luhn("".join(numbers)), len(groups) == 4 and max(groups) <= 3 and max(map(int, numbers)) <= 255
        card, phone = sum(groups) in CARD_DIGITS, sum(groups) in PHONE_DIGITS
        yield (kind, start, end), [float(v) for v in (
            kind, end - start, sum(groups), len(groups), max(groups), min(groups), found.count("."), found.count("-"),
            found.count(" "), found.count("("), found.count("@"), found[0] == "+", start == 0 or text[start - 1].isalnum(),
            end < len(text) and text[end].isalnum(), (True, ip, card and checked, phone)[kind], checked, card, phone, ip,
            found.count("/"), found.count("_"), found.count("["), " dot " in found.lower(), NAME_LIKE.match(found) is not None,
            bool(DIGITS.search(text, max(0, start - 2), start)), bool(DIGITS.search(text, end, end + 2)),
            *(bool(c.search(before)) for c in CONTEXT))]


def written_anew(kind: int, found: str) -> Iterator[tuple[str, bool]]:
    """A confirmed span in ways that the strict patterns miss, and things that only look like it (false)."""
    if kind == 0:
        name, host = found.split("@")
        for who in dict.fromkeys((name, "".join(filter(str.isalpha, name)) or name)):
            yield from ((f"{who}{at}{host}", True) for at in (" (at) ", "(at)", "[at]", " @ "))
            yield from ((f"{who}{at}{host.replace('.', dot)}", True) for at, dot in (
                (" at ", " dot "), (" (at) ", " dot "), (" [at] ", " [dot] ")))
        yield from ((f"{word} at {host}", False) for word in ("look", "more", "available"))
        return
    groups = DIGITS.findall(found)
    digits = "".join(groups)
    if kind == 1:
        yield from ((dot.join(groups), True) for dot in ("[.]", "(.)", " . "))
        yield " . ".join([groups[0], str(256 + int(groups[1])), *groups[2:]]), False
    elif kind == 2:
        wrong = digits[:-1] + str((int(digits[-1]) + 3) % 10)
        for between in (".", "/", "_", "  "):
            yield from ((between.join(d[k:k + 4] for k in range(0, len(d), 4)), d is digits) for d in (digits, wrong))
    else:
        yield from ((between.join(groups), True) for between in ("-", " ", ".", "/"))
        yield "00" + " ".join(groups), True
        if groups[0] == "1" and len(groups) == 4:
            yield f"({groups[1]}) {groups[2]}-{groups[3]}", True
        yield digits, False
        yield " ".join(digits[k:k + 3] for k in (1, 4, 7, 2)), False
        yield f"978-{digits[1]}-{digits[2:4]}-{digits[4:9]}7-{digits[9]}", False
        year, month, day, hour = 1950 + int(digits[1:3]), 1 + int(digits[3]), 10 + int(digits[4]), 10 + int(digits[5])
        yield from ((date, False) for date in (f"{year}-{month:02}-{day} {hour}:00", f"{day}/{month:02}/{year} {hour}:00",
                                               f"{day}.{month:02}.{year} - {day + 9}.{month:02}.{year}"))


def examples(text: str) -> Iterator[tuple[list[float], int]]:
    """Features of the proposals in ``text``, and in its confirmed spans written anew, with whether each is right.

    Proposals that overlap a confirmed span teach nothing: they are never judged.
    """
    confirmed = confirmed_spans(text)
    taken = Taken(text, confirmed)
    for span, features in proposals(text):
        if span in confirmed or taken.free(*span[1:]):
            yield features, int(span in confirmed)
    for kind, start, end in sorted(confirmed):
        before, after = text[max(0, start - AROUND):start], text[end:end + AROUND]
        for anew, right in written_anew(kind, text[start:end]):
            a, b, changed = len(before), len(before) + len(anew), before + anew + after
            taken = Taken(changed, confirmed_spans(changed))
            for span, features in proposals(changed):
                if span[1] < b and a < span[2] and taken.free(*span[1:]):
                    yield features, int(right and span == (kind, a, b))


class Model:
    """Trees and a threshold for each kind; without trees, only what the strict rules confirm is found."""

    def __init__(self, trees: list = (), thresholds: tuple[float, ...] = (2.0,) * len(KINDS)):
        self.trees, self.thresholds = trees, thresholds

    def find(self, text: str | None) -> tuple[list[Span], list[Span]]:
        """The certain spans, and all spans: those added overlap none that is confirmed or more probable."""
        text = text or ""
        certain = certain_spans(text)
        spans = certain + spans_in_rows(text, certain)
        taken = Taken(text, spans)
        judged = proposals(text) if min(self.thresholds) <= 1 else ()
        for p, (kind, start, end) in sorted((-probability(self.trees, row), span) for span, row in judged):
            if -p >= self.thresholds[kind] and taken.free(start, end):
                spans.append((kind, start, end))
                taken.add(start, end)
        return certain, sorted(spans, key=lambda s: (s[1], s[0], s[2]))


def fit_model(examples: Binned, cuts: list[np.ndarray]) -> Model:
    """A model from ``examples``; thresholds, in steps of a thousandth, come from those held back."""
    right, n = examples.total(lambda x, y, held, n: np.array([(n * y)[~held].sum(), n[~held].sum()]))
    if not 0 < right < n:
        return Model()
    trees = fit_trees(examples, len(cuts))

    def scores(x, y, held, n):
        place = x[:, 0].astype(int) * (SCORES + 1) + (chances(trees, x) * SCORES).astype(int)
        return np.concatenate([np.bincount(place[held], w[held], len(KINDS) * (SCORES + 1)) for w in (n * y, n)])

    thresholds = []
    for right, n in examples.total(scores).reshape(2, len(KINDS), SCORES + 1)[..., ::-1].cumsum(-1)[..., ::-1].swapaxes(0, 1):
        good = np.flatnonzero((n > 0) & (right >= PRECISION * n))
        thresholds.append(max(0.5, float(good[0]) / SCORES) if len(good) and right[0] >= LEAST_CONFIRMED else 2.0)
    return Model([with_values(t, cuts) for t in trees], tuple(thresholds))


def learn_personal_data(docs: DataFrame) -> Model:
    """A model for ``docs`` (``text``), from the proposals in all of them.

    A third of the texts is held back to set the thresholds; copies of a text go to the same side.
    """
    def rows(found):
        for (text,) in found:
            held = zlib.crc32((text or "").encode()) % 3 == 2
            for features, right in examples(text or ""):
                yield features, right, held

    tables = WorkTables(docs.sparkSession, "personal-data")
    found = map_rows(docs.select("text"), rows, "features array<double>, y int, held boolean")
    saved = tables.save(found.groupBy("features", "y", "held").agg(F.count("*").alias("n")))
    cuts = cut_values(saved)
    if not cuts:
        tables.drop(saved)
        return Model()
    cuts[0] = np.arange(len(KINDS) - 1.0)

    def bins(found):
        for features, *rest in found:
            yield bytes(bisect_left(c, v) for c, v in zip(cuts, features)), *rest

    binned = map_rows(saved, bins, "x binary, y int, held boolean, n long")
    alike = tables.save(binned.groupBy("x", "y", "held").agg(F.sum("n").alias("n")))
    model = fit_model(Binned(alike), cuts)
    tables.drop(saved)
    tables.drop(alike)
    return model


def find_personal_data(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``certain`` and ``spans`` for every row of ``docs`` (``doc_id``, ``text``).

    Both are arrays of kind, start and end (in code points, end exclusive), by
    start, then kind as in ``KINDS``.  A null text counts as empty.
    """
    def rows(found):
        for doc_id, text in found:
            yield doc_id, *([{"kind": KINDS[k], "start": a, "end": b} for k, a, b in s] for s in model.find(text))

    spans = "array<struct<kind: string, start: long, end: long>>"
    return map_rows(docs.select("doc_id", "text"), rows, f"doc_id long, certain {spans}, spans {spans}")


def redact(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with each span in ``text`` replaced by its kind, such as ``[EMAIL]``."""
    at = docs.columns.index("text")

    def clean(text):
        out, end = [], 0
        for kind, a, b in model.find(text)[1]:
            if b > end:
                out += [text[end:max(a, end)], f"[{KINDS[kind].upper()}]" if a >= end else ""]
                end = b
        return "".join(out) + text[end:]

    def rows(found):
        for row in found:
            yield *row[:at], row[at] and clean(row[at]), *row[at + 1:]

    return map_rows(docs, rows, docs.schema, batch=500)
