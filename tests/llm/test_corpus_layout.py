"""Operators that group, order or place whole documents, against plain Python."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickflow.llm.encoding import Encoder, default_tokenizer
from tickflow.llm.near_duplicates import drop_near_duplicates, fingerprint, near_duplicates
from tickflow.llm.packing import pack_documents, plan_places
from tickflow.llm.resharding import cheapest_flow, reshard, with_slots
from tickflow.llm.token_store import from_planes, read_token_store, to_planes, write_token_store

SCHEMA = "doc_id long, text string"
# Texts made up for the tests.
ODD = [(3, None), (1, ""), (2, "a  b\n\n c\t\td 's it's"), (2, "again"), (None, "no id"), (9, "word " * 5000), (1, "")]


def test_encoder_equals_the_tokenizer():
    encoder, plain = Encoder(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    texts = [t for _, t in ODD if t] + ["  x  ", "ab¼Ⅷ² āb é́ 日本 語　x", "a\x1cb\r\n c", "'street 12ab", "😀 !!?\n\n",
                                          "a <|endoftext|> b<|endoftext|><|endoftext|>\n", "<|endoftext|", "<|endoftext|>"]
    for text in texts * 2:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_planes_round_trip():
    for ids in (np.array([], "<u4"), np.array([0, 0, 0], "<u4"), np.random.default_rng(1).integers(0, 60_000, 1001)):
        assert from_planes(len(ids), to_planes(ids, bytes), bytes).tolist() == ids.tolist()


def test_token_store_round_trip(spark, tmp_path):
    docs, plain = spark.createDataFrame(ODD, SCHEMA), Tokenizer.from_file(default_tokenizer())
    write_token_store(docs, str(tmp_path / "s"), default_tokenizer(), 2)
    rows = read_token_store(spark, str(tmp_path / "s")).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 1, 1, 2, 2, 3, 9]
    want = Counter((d, tuple(plain.encode(t or "").ids + [2])) for d, t in ODD)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows) == want
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
    write_token_store(docs.limit(0), str(tmp_path / "e"), default_tokenizer(), 2)
    assert read_token_store(spark, str(tmp_path / "e")).count() == 0


@pytest.mark.parametrize("crowded", [0, 32])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr("tickflow.llm.near_duplicates.CROWDED", crowded)
    random = np.random.default_rng(2)
    words = [f"w{k}" for k in range(400)]
    docs = list(ODD)
    for k in range(40):
        text = list(random.choice(words, 300))
        for n in range(5):
            docs.append((100 + 10 * k + n, " ".join(text)))
            text[int(random.integers(300))] = "changed"
    prints = [fingerprint(t, 3) for _, t in docs]
    group = list(range(len(docs)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 2 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    first = defaultdict(list)
    for g, (doc_id, _) in zip(group, docs):
        first[g] += [doc_id] if doc_id is not None else []
    want = Counter((d, p, min(first[g], default=None)) for (d, _), p, g in zip(docs, prints, group))
    frame = spark.createDataFrame(docs, SCHEMA)
    found = near_duplicates(frame, 3).collect()
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in found) == want
    assert drop_near_duplicates(frame.selectExpr("*", "1 as copies"), 3).count() == len(set(group))


def test_packing_fills_and_keeps_all(spark):
    random = np.random.default_rng(4)
    lengths = Counter(random.integers(1, 101, 5000).tolist())
    places = plan_places(lengths, 100)
    assert sum(n for _, _, n, *_ in places) == 5000
    least = -(-sum(k * n for k, n in lengths.items()) // 100)
    assert max(s + n // each for _, _, n, s, each, _ in places) <= 1.03 * least

    rows = pack_documents(spark.createDataFrame(ODD, SCHEMA), default_tokenizer(), 0, 64, keep_ids=True).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
    for placed in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(placed)]).tolist()
        assert [o for o, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 64
    assert all(r.length == 64 for r in rows if r.piece)


def test_cheapest_flow_takes_back_a_poor_choice():
    cost = np.array([[0, 1], [0, 9]])
    assert cheapest_flow([5, 5], [5, 5], cost).tolist() == [[0, 5], [5, 0]]


def test_resharding_moves_only_the_surplus(spark):
    docs = [(k, "x" * (k % 50), 0 if k < 1500 else k % 3) for k in range(3000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, old int")
    rows = with_slots(reshard(frame, "old", 4).drop("text")).collect()
    size, slots = Counter(), defaultdict(list)
    for r in rows:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert max(size.values()) - min(size.values()) < 100 and len(rows) == 3000
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    before = Counter()
    for k, text, old in docs:
        before[old] += len(text) + 1
    surplus = sum(max(0, n - sum(size.values()) // 4) for n in before.values())
    assert sum(r.size for r in rows if r.shard != r.old_shard) < surplus + 200
