"""Token ids of a corpus on disk, as compressed bit planes.

Ids are laid out in blocks of a fixed number of ids.  A block is turned on its
side: plane *k* holds bit *k* of every id, eight ids to a byte, and each plane
is compressed on its own with zstandard.  The high planes of a vocabulary are
almost constant and shrink to little.

The store is a Parquet table, so that Spark's committer guards the files on any
storage.  A row is a segment: whole documents in ``doc_id`` order, about
``SEGMENT_IDS`` ids.  The narrow columns are the index of the chunks (``part``,
``segment``, ``first_id``, ``n_ids``) and of the documents in them; reading
them leaves the planes alone.
"""

from __future__ import annotations

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tickflow.llm.encoding import encoder
from tickflow.llm.rows import map_rows

BLOCK_IDS = 65_536
SEGMENT_IDS = 1_000_000
STORE = """part int, segment int, first_id long, n_ids long, doc_ids array<long>, doc_lengths array<long>,
           blocks array<struct<n_ids: int, planes: array<binary>>>"""


def to_planes(ids: np.ndarray, compress) -> list[bytes]:
    """The bit planes of ``ids``, lowest bit first, up to the highest bit set."""
    bits = int(ids.max()).bit_length() if len(ids) else 0
    return [compress(np.packbits((ids >> k & 1).astype(np.uint8)).tobytes()) for k in range(bits)]


def from_planes(n: int, planes: list[bytes], decompress) -> np.ndarray:
    """The ``n`` ids that ``to_planes`` took apart."""
    ids = np.zeros(n, "<u4")
    for k, plane in enumerate(planes):
        ids |= np.unpackbits(np.frombuffer(decompress(plane), np.uint8), count=n).astype("<u4") << np.uint32(k)
    return ids


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every text of ``docs`` (``doc_id``, ``text``), end each document
    with ``end_id``, and write the ids in ascending ``doc_id`` order to ``path``.

    A null text counts as empty and holds the end id only; documents with a
    null id come first; repeated ids stay, side by side.
    """
    end = end_id.to_bytes(4, "little")

    def segments(rows):
        from zstandard import ZstdCompressor

        encode, compress = encoder(tokenizer_file).encode, ZstdCompressor(level=3).compress
        part, number, first = TaskContext.get().partitionId(), 0, 0
        held: list[tuple] = []
        size = 0

        def segment():
            ids = np.frombuffer(b"".join(x for _, x in held), "<u4")
            blocks = [ids[i:i + BLOCK_IDS] for i in range(0, len(ids), BLOCK_IDS)]
            return (part, number, first, len(ids), [d for d, _ in held], [len(x) // 4 for _, x in held],
                    [{"n_ids": len(b), "planes": to_planes(b, compress)} for b in blocks])

        for doc_id, text in rows:
            held.append((doc_id, encode(text) + end))
            size += len(held[-1][1]) // 4
            if size >= SEGMENT_IDS:
                yield segment()
                number, first, held, size = number + 1, first + size, [], 0
        if held:
            yield segment()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_rows(ordered, segments, STORE, batch=1).write.option("compression", "none").parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the store: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (four bytes each, little-endian)."""

    def documents(rows):
        from zstandard import ZstdDecompressor

        decompress = ZstdDecompressor().decompress
        for part, first, doc_ids, lengths, blocks in rows:
            ids = b"".join(from_planes(b["n_ids"], b["planes"], decompress).tobytes() for b in blocks)
            at = 0
            for doc_id, n in zip(doc_ids, lengths):
                yield part, doc_id, first + at, n, ids[4 * at:4 * (at + n)]
                at += n

    store = spark.read.parquet(path)
    parts = store.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    found = map_rows(store.select("part", "first_id", "doc_ids", "doc_lengths", "blocks"), documents,
                     "part int, doc_id long, at long, n_tokens long, ids binary", batch=500)
    # One row per partition of the write, so small whatever the corpus; the ids needn't move to meet it.
    return found.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids")
