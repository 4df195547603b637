"""SentencePiece BPE ids by a table of prefixes, and text back from ids.

BPE joins the best pair of neighbouring pieces again and again.  Which pieces a
text ends up with can be told without replaying that: a row of pieces is the
result exactly if every two neighbours in it would stay apart if they stood
alone.  So each prefix of a word has one last piece, the one among those that
end there (an automaton finds them) which stays apart from the last piece of the
shorter prefix.  The table keeps it, and the ids are read off backwards.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

from pyspark.sql import DataFrame

from tickflow.llm.rows import map_rows

SPACE = "▁"
#: Words and pairs of pieces that a worker remembers.
REMEMBERED = 400_000
#: Longer words are encoded each time they occur, so that what is remembered stays small.
LONG_WORD = 48


def default_model(name: str = "piece_bpe_32k.model") -> str:
    """The model file ``name`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class PieceEncoder:
    """Encodes and decodes texts as the model in ``model_file`` does."""

    def __init__(self, model_file: str):
        from ahocorasick import Automaton
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        size = self.model.vocab_size()
        special = {i for i in range(size) if self.model.is_control(i) or self.model.is_unknown(i)
                   or self.model.is_byte(i) or self.model.is_unused(i)}
        self.text = [self.model.id_to_piece(i) for i in range(size)]
        self.ids = {piece: i for i, piece in enumerate(self.text) if i not in special}
        self.score = [self.model.get_score(i) for i in range(size)]
        self.byte_ids = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.growth = {i: steps for i in self.ids.values() if (steps := self._grown(self.text[i]))}
        self.apart: dict[tuple[int, int], bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}
        self.automaton = Automaton()
        for i in self.growth:
            self.automaton.add_word(self.text[i], (i, len(self.text[i])))
        self.automaton.make_automaton()
        # No piece goes on after a space that follows something else, nor holds these line breaks and tabs.
        alone = "".join(c for c in "\n\t" if not any(c in piece for piece in self.ids))
        joined = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids)
        self.words = re.compile(r"(?s).+" if joined else f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+|[{alone or SPACE}]")

    def _grown(self, piece: str) -> list[tuple] | None:
        """How ``piece`` comes about from its characters: for each join its score and the first and last
        piece before it; at the end both are ``piece``.  None if its characters end up as other pieces."""
        parts, steps = list(piece), []
        while len(parts) > 1:
            joins = [(-self.score[self.ids[a + b]], at) for at, (a, b) in enumerate(zip(parts, parts[1:]))
                     if a + b in self.ids]
            if not joins:
                return None
            cost, at = min(joins)
            steps.append((-cost, parts[0], parts[-1]))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [*steps, (float("-inf"), piece, piece)]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether ``left`` and ``right``, standing alone, are never joined across their border.

        Both grow as they would by themselves; the best join goes first, the leftmost of equal ones.
        """
        a, b = self.growth[left], self.growth[right]
        i = j = 0
        while True:
            (join_left, _, last), (join_right, first, _) = a[i], b[j]
            across = self.ids.get(last + first)
            if across is not None and self.score[across] > join_left and self.score[across] >= join_right:
                return False
            if i == len(a) - 1 and j == len(b) - 1:
                return True
            if j == len(b) - 1 or i < len(a) - 1 and join_left >= join_right:
                i += 1
            else:
                j += 1

    def _encode_word(self, word: str) -> tuple[int, ...]:
        table: list[int | None] = [None] * (len(word) + 1)  # None: a character without a piece
        for last, (piece, length) in self.automaton.iter(word):
            if table[last + 1] is None:
                before = table[last + 1 - length]
                if before is not None:
                    fits = self.apart.get((before, piece))
                    if fits is None:
                        fits = self.apart[before, piece] = self._stay_apart(before, piece)
                    if not fits:
                        continue
                table[last + 1] = piece
        ids, end = [], len(word)
        while end:
            piece = table[end]
            if piece is None:
                end -= 1
                ids += [self.byte_ids[b] for b in reversed(word[end].encode())]
            else:
                ids.append(piece)
                end -= len(self.text[piece])
        return tuple(reversed(ids))

    def encode(self, text: str | None) -> list[int]:
        """The ids of ``text``; none for an empty text or null."""
        if not text:
            return []
        ids: list[int] = []
        for word in self.words.findall(SPACE + text.replace(" ", SPACE)):
            found = self.known.get(word)
            if found is None:
                found = self._encode_word(word)
                if len(word) <= LONG_WORD:
                    self.known[word] = found
            ids += found
        for memory in (self.known, self.apart):
            if len(memory) > REMEMBERED:
                memory.clear()
        return ids


@lru_cache(maxsize=2)
def piece_encoder(model_file: str) -> PieceEncoder:
    """This process's encoder for ``model_file``."""
    return PieceEncoder(model_file)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``, the text that the ids stand for.

    A null text counts as empty and has no ids.  Characters that the model
    doesn't know become bytes.
    """
    def encoded(rows):
        encoder = piece_encoder(model_file)
        for doc_id, text in rows:
            ids = encoder.encode(text)
            yield doc_id, ids, encoder.model.decode(ids)

    return map_rows(docs.select("doc_id", "text"), encoded, "doc_id long, ids array<int>, decoded string", batch=200)
