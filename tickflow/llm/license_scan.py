"""Licence notices in documents, by an exact set-similarity join.

A text block matches a template when it holds at least ``CONTAINMENT`` of the
template's distinct words.  Words are put in one global order, rarest in the
corpus first.  A template can then miss so few words that a matching block must
hold one of its first few, its prefix: blocks are only compared with templates
whose prefix they touch, if they are long enough, and only while the words still
to come can reach the threshold.

Notices of one sentence name their licence in a word or two, so a block must
hold all their words.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame, functions as F

from tickflow.llm.rows import map_rows

#: Names that licences go by; a text that has one, word for word, has its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening words of common licence notices, by label.
TEMPLATES = {
    "apache": "licensed under the apache license version 2 0 you may not use this file except in compliance with the "
              "license",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided "
           "that the following conditions are met",
    "cc-by": "this work is licensed under a creative commons attribution 4 0 international license",
    "cc-by-nc": "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
    "cc-by-nc-nd": "this work is licensed under a creative commons attribution noncommercial noderivatives 4 0 "
                   "international license",
    "cc-by-nc-sa": "this work is licensed under a creative commons attribution noncommercial sharealike 4 0 "
                   "international license",
    "cc-by-nd": "this work is licensed under a creative commons attribution noderivatives 4 0 international license",
    "cc-by-sa": "this work is licensed under a creative commons attribution sharealike 4 0 international license",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu "
           "general public license as published by the free software foundation",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
           "granted provided that the above copyright notice and this permission notice appear in all copies",
    "lgpl": "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser "
            "general public license as published by the free software foundation",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
           "associated documentation files",
    "mpl": "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was "
           "not distributed with this file you can obtain one at",
}
#: Notices of one sentence, by label.
SHORT_NOTICES = {
    "apache": "licensed under the apache license",
    "bsd": "released under the bsd license",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by-nc-nd": "licensed under cc by nc nd 4 0",
    "cc-by-nc-sa": "licensed under cc by nc sa 4 0",
    "cc-by-nd": "licensed under cc by nd 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
    "isc": "released under the isc license",
    "lgpl": "under the gnu lesser general public license",
    "mit": "released under the mit license",
    "mpl": "under the mozilla public license",
}
CONTAINMENT = 0.8
#: All but 0-9, a-z and what lies beyond ASCII ends a word.
BREAKS = bytes(c if chr(c).isdigit() or chr(c).islower() or c > 127 else 32 for c in range(128)) + bytes(range(128, 256))


def words_of(text: str | None) -> list[bytes]:
    """Words with A-Z lower-cased, as UTF-8."""
    return (text or "").encode().lower().translate(BREAKS).split()


def document_frequency(docs: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """In how many rows of ``docs`` each of ``words`` occurs."""

    def count(rows):
        seen = Counter()
        for (text,) in rows:
            seen.update(words.intersection(words_of(text)))
        return iter(seen.items())

    found = map_rows(docs.select("text"), count, "word binary, n long").groupBy("word").agg(F.sum("n"))
    return {bytes(w): n for w, n in found.collect()}  # a row for each of `words` at most


class TemplateIndex:
    """Templates filed under the words of their prefix."""

    def __init__(self, templates: dict[str, str], frequency: dict[bytes, int], containment: float):
        self.containment = containment
        self.order = lambda w: (frequency.get(w, 0), w)
        self.templates = [(label, sorted(set(words_of(t)), key=self.order)) for label, t in templates.items()]
        self.least = [math.ceil(containment * len(words) - 1e-9) for _, words in self.templates]
        self.prefix: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for k, (_, words) in enumerate(self.templates):
            for i, w in enumerate(words[:len(words) - self.least[k] + 1]):
                self.prefix[w].append((k, i))
        self.vocabulary = {w for _, words in self.templates for w in words}
        self.window = max((len(words_of(t)) for t in templates.values()), default=1)

    def blocks(self, words: list[bytes]) -> Iterator[set[bytes]]:
        """Overlapping blocks of twice the longest template: any notice lies whole in one of them."""
        for at in range(0, max(1, len(words) - self.window), self.window):
            yield self.vocabulary.intersection(words[at:at + 2 * self.window])

    def matches(self, block: set[bytes]) -> Iterator[tuple[str, float]]:
        """Templates that ``block`` (its words known to some template) holds well enough, and how well."""
        held = sorted(block, key=self.order)
        done = set()
        for at, w in enumerate(held):
            for k, i in self.prefix.get(w, ()):
                label, words = self.templates[k]
                if k in done or len(held) < self.least[k]:
                    continue
                done.add(k)  # w is the first word in common, so what follows it bounds the overlap
                if min(len(words) - i, len(held) - at) >= self.least[k]:
                    common = len(block.intersection(words))
                    if common >= self.least[k]:
                        yield label, common / len(words)

    def closest(self, block: set[bytes]) -> list[tuple[str, float]]:
        """The matches of ``block`` without those that only resemble a better one.

        Notices of related licences differ in a word or two: of two that share
        most words, the one held less well goes, and so does one whose words
        all belong to the other.
        """
        texts, kept = {label: set(words) for label, words in self.templates}, []
        for label, share in sorted(self.matches(block), key=lambda m: (-m[1], -len(texts[m[0]]), m[0])):
            own = texts[label]
            if not any(own < texts[k] or share < s and len(own & texts[k]) >= self.containment * len(own) for k, s in kept):
                kept.append((label, share))
        return kept


def phrase_places(words: list[bytes], phrases: dict[str, str]) -> list[tuple[int, str]]:
    """(first word, label) of every place where a phrase's words stand together."""
    line, found = b" " + b" ".join(words) + b" ", []
    for phrase, label in phrases.items():
        wanted = f" {phrase} ".encode()
        word, last, at = 0, 0, line.find(wanted)
        while at >= 0:
            word, last = word + line.count(b" ", last, at), at
            found.append((word, label))
            at = line.find(wanted, at + 1)
    return sorted(found)


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES,
                  containment: float = CONTAINMENT, short: dict[str, str] = SHORT_NOTICES) -> DataFrame:
    """Licences named or quoted in each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``places`` (first word and label of each
    phrase, in order), ``notices`` (label and containment of each template or
    short notice found; the best block counts).  A null text counts as empty.
    """
    frequency = document_frequency(docs, {w for t in (*templates.values(), *short.values()) for w in words_of(t)})

    def rows(found):
        indexes = TemplateIndex(templates, frequency, containment), TemplateIndex(short, frequency, 1.0)
        for doc_id, text in found:
            words = words_of(text)
            best: dict[str, float] = {}
            for known in indexes:
                if not known.prefix.keys().isdisjoint(words):
                    for block in known.blocks(words):
                        for label, share in known.closest(block):
                            best[label] = max(share, best.get(label, 0.0))
            yield (doc_id, len(words), [{"word": w, "label": x} for w, x in phrase_places(words, phrases)],
                   [{"label": x, "containment": s} for x, s in sorted(best.items())])

    return map_rows(docs.select("doc_id", "text"), rows,
                    "doc_id long, n_words long, places array<struct<word: long, label: string>>, "
                    "notices array<struct<label: string, containment: double>>")
