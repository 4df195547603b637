"""Token ids of whole texts, mostly at the speed of a dictionary look-up.

A byte-level BPE tokenizer first splits a text into words, numbers, symbols and
white space, and never joins across such a split.  A text's ids are therefore
the ids of its chunks one after the other.  Words repeat far more often than
texts do: each worker keeps the ids of the chunks it has met and asks the
tokenizer only for new ones.

A control token written out in a text, such as ``<|endoftext|>``, gets its own id,
as the tokenizer gives it.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

#: Unicode white space, as the tokenizer's own split pattern sees it.
SPACE = "\t-\r \x85\xa0  -     　"
LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
#: A word of common letters up to ASCII of another kind; else all up to the next white space;
#: white space up to the last blank before a word.
CHUNK = re.compile(
    f" ?[{LETTER}]+(?=[\t-@\\[-`{{-~]|$)| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
PLAIN_WORD = re.compile(f" [{LETTER}]+")
#: Longer chunks are encoded each time they occur, so that what is remembered stays small.
LONG_CHUNK = 48
#: Chunks that a worker remembers; about 140 MB.
REMEMBERED = 600_000


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer file ``name`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts to ids, each id four bytes, little-endian."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        control = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.control = {t: np.array([i], "<u4").tobytes() for t, i in control.items()}
        self.around_control = re.compile("(" + "|".join(map(re.escape, sorted(control, key=len, reverse=True))) + ")")
        vocabulary = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that start with a space
        self.after_space[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True
        self.known: dict[str, bytes] = {}

    def _learn(self, chunks: list[str]) -> dict[str, bytes]:
        """The ids of new chunks; plain words go to the tokenizer as one text, which is quicker."""
        words, others = [], []
        for c in chunks:
            (words if PLAIN_WORD.fullmatch(c) else others).append(c)
        found = {}
        if words:
            ids = np.asarray(self.tokenizer.encode_batch_fast(["".join(words)], add_special_tokens=False)[0].ids, "<u4")
            raw, starts = ids.tobytes(), (4 * np.flatnonzero(self.after_space[ids])).tolist()
            found = {w: raw[a:b] for w, a, b in zip(words, starts, [*starts[1:], len(raw)], strict=True)}
        for c, e in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            found[c] = np.asarray(e.ids, "<u4").tobytes()
        return found

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; none for an empty text or null."""
        if text and any(token in text for token in self.control):
            parts = self.around_control.split(text)
            return b"".join(self.control[p] if k % 2 else self._plain(p) for k, p in enumerate(parts))
        return self._plain(text or "")

    def _plain(self, text: str) -> bytes:
        chunks = CHUNK.findall(text)
        ids = list(map(self.known.get, chunks))
        if None in ids:
            new = [k for k, x in enumerate(ids) if x is None]
            learnt = self._learn(list({chunks[k] for k in new}))
            for k in new:
                ids[k] = learnt[chunks[k]]
            if len(self.known) > REMEMBERED:
                self.known.clear()
            self.known.update((c, x) for c, x in learnt.items() if len(c) <= LONG_CHUNK)
        return b"".join(ids)


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> Encoder:
    """This process's encoder for ``tokenizer_file``."""
    return Encoder(tokenizer_file)
