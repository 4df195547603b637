"""The ready-made corpus jobs over small tables, against plain Python, and over empty ones."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer
from tickflow.llm import queries
from tickflow.llm.encoding import default_tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PASSAGE = "the quick brown fox jumps over the lazy dog while seven calm owls watch from an old oak tree tonight"
# Texts made up for the tests; the card number is a well-known test number.
TEXTS = [
    None, "", " \n\t", "word " * 3000, "same line\nsame line\n\nother | # !!", "a b c a b c a b", "x" * 100_000,
    "Mail a.b@mail.example.com or 10.0.0.1, not 300.1.1.1; card 4111 1111 1111 1111, tel +1 (743) 555-3824.",
    "Under the MIT License, the Apache-License; CC BY 4.0 <|endoftext|> GNU general PUBLIC license", f"So {PASSAGE}, they say.",
    *(" ".join(f"w{(k * j * j + j) % 997}" for j in range(300)) for k in range(1, 30)),
]
TEXTS.append(TEXTS[-1])
URLS = [None, "", "no scheme", "http://x.EXAMPLE.org/es/a?q", "http://example.org/en/12", "https://a.org", "ftp://b.com/de/x#y",
        "http://b.com/fr/", "http://notexample.org/es/", "http://c.net/de/"]
TABLES = {
    "documents": ("doc_id long, text string, lang string, source string, n_chars long",
                  [(k, t, "en", None, len(t or "")) for k, t in enumerate(TEXTS)]),
    "labels": ("doc_id long, quality int, toxic int", [(k, k % 2, 0) for k in range(20)] + [(3, None, None)]),
    "benchmark": ("item_id long, text string", [(1, PASSAGE), (2, None)]),
    "pages": ("page_id long, url string, html string", [(k, u, None) for k, u in enumerate(URLS)]),
}


def written(spark, folder, most=None):
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows[:most], schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return written(spark, tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="module")
def ids():
    plain = Tokenizer.from_file(default_tokenizer())
    return {k: plain.encode(t or "", add_special_tokens=False).ids for k, t in enumerate(TEXTS)}


def crc(ids):
    return zlib.crc32(np.asarray(ids, "<u4").tobytes())


def by_id(found):
    rows = {r.doc_id: r for r in found.collect()}
    assert sorted(rows) == list(range(len(TEXTS)))
    return rows


def test_token_planes(spark, root, ids):
    start = 0
    for k, r in sorted(by_id(queries.token_planes(spark, root)).items()):
        assert r[1:4] == (start, len(ids[k]) + 1, crc(ids[k] + [2]))
        start += r.n_tokens


def test_packed_sequences(spark, root, ids):
    rows = queries.packed_sequences(spark, root).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        whole = ids[r.doc_id] + [0]
        assert r.piece == len(pieces[r.doc_id]) and r.start == sum(pieces[r.doc_id])
        assert r.ids_crc32 == crc(whole[r.start:r.start + r.length])
        pieces[r.doc_id].append(r.length)
        sequences[r.sequence_id].append((r.offset, r.length))
    for k, lengths in pieces.items():
        assert sum(lengths) == len(ids[k]) + 1 and all(n == 2048 for n in lengths[1:])
        assert len(lengths) == -(-sum(lengths) // 2048)
    for placed in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(placed)]).tolist()
        assert [at for at, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 2048
    assert len(pieces) == len(TEXTS)


def test_page_verdicts(spark, root):
    rules = {("org", "/"): "allow", ("example.org", "/es/"): "block", ("example.org", "/en/1"): "block",
             ("com", "/fr/"): "allow", ("com", "/de/"): "block"}
    rows = {r.page_id: r for r in queries.page_verdicts(spark, root).collect()}
    for k, url in enumerate(URLS):
        found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [h + p for h, p in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        rule = max(fits, key=len, default=None)
        assert rows[k][1:4] == (host, path, rule)
        assert rule is None or rows[k].verdict == next(v for (h, p), v in rules.items() if h + p == rule)


def test_personal_data_spans(spark, root):
    def strict(text):
        digits = lambda m: re.sub("[^0-9]", "", m)
        luhn = lambda d: sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(d))) % 10 == 0
        kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
                 ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
                 ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
                 ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
        found = [(m.start(), k, kind, m.end()) for k, (kind, p, right) in enumerate(kinds)
                 for m in re.finditer(p, text) if right(m[0])]
        return [f"{kind}:{a}:{b}" for a, _, kind, b in sorted(found)]

    for k, r in by_id(queries.personal_data_spans(spark, root)).items():
        # The address pattern takes quadratic time on one very long word, which holds no address.
        want = strict(TEXTS[k] or "") if k != 6 else []
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [
            sum(s.startswith(kind) for s in want) for kind in ("email", "ip", "card", "phone")]
        assert set(want) <= set(r.spans.split(","))


def test_quality_verdicts(spark, root):
    for k, r in by_id(queries.quality_verdicts(spark, root)).items():
        text = TEXTS[k] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = Counter(line for line in text.split("\n") if WORD.search(line))
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert r[1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                          sum(n - 1 for n in lines.values()), len(repeated), failed)
        assert not (failed and r.kept)


def test_license_notices(spark, root):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    for k, r in by_id(queries.license_notices(spark, root)).items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (TEXTS[k] or "").lower())
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        labels = sorted({label for _, label in places})
        assert r[1:6] == (len(words), len(places), min(places, default=[None])[0], max(places, default=[None])[0], ",".join(labels))
        assert set(labels) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1


def test_balanced_shards(spark, root):
    slots, sizes = defaultdict(list), Counter()
    for k, r in by_id(queries.balanced_shards(spark, root)).items():
        text = (TEXTS[k] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(text) + 1, zlib.crc32(text), "bytes", None)
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert set(slots) <= set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_leaks_and_toxicity(spark, root):
    assert {r.doc_id for r in queries.benchmark_leaks(spark, root).collect()} == {9}
    for k, r in by_id(queries.toxicity_scores(spark, root)).items():
        assert r.held_out == (zlib.crc32(str(k).encode()) % 3 == 1) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7)
