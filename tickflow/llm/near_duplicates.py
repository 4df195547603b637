"""Near-duplicate documents by SimHash fingerprints.

Fingerprints link when at most ``DISTANCE`` of their 64 bits differ.  The
search works on counts instead of bits: a fingerprint has 32 segments of two
bits, and the number of ones in each segment is its place in a 32-dimensional
grid.  One flipped bit moves one count by one, so the Manhattan distance of two
places never exceeds the number of differing bits.

Counts are kept in unary form (0, 1 and 2 as 00, 01 and 11), which makes the
place a 64-bit number again and the Manhattan distance a count of bits.  Over
four bands of the grid, two differing bits leave at least two bands as they
are: every linked pair shares a cell made of two bands.  Pairs within a cell
are filtered by Manhattan distance and then checked bit by bit.

A cell with many fingerprints would hold the square of them in pairs.  Its
members link through centres instead: two fingerprints that differ in one or
two bits have a neighbour in common, one flip away from both (or are it), and
all around one centre are within two bits of each other.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from tickflow.llm.components import components
from tickflow.llm.rows import WorkTables, map_rows

DISTANCE = 2
#: Cells with more fingerprints than this link through centres.
CROWDED = 32
#: Shingles whose bits are counted at a time.
CHUNK = 65_536


def fingerprint(text: str | None, width: int, seed: int = 42) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit number.

    A-Z are lower-cased; words end at ASCII white space; a shingle's XXH64 votes
    for each bit, as often as the shingle occurs.  A text of fewer words than
    ``width`` is one shingle; a text without words has fingerprint zero.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(width))) if len(words) >= width else [words]
    hashes = np.fromiter((xxh64_intdigest(b" ".join(s), seed) for s in shingles), "<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        some = hashes[at:at + CHUNK].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` of every row of ``docs``."""

    def rows(found):
        for doc_id, text_hash, text in found:
            yield doc_id, text_hash, fingerprint(text, width)

    return map_rows(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text"), rows,
                    "doc_id long, text_hash long, fingerprint long")


def _signed(bits: int) -> Column:
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("long")


def segment_counts(x: Column) -> Column:
    """The ones in each two-bit segment of ``x``, in unary form."""
    low, next_bit = _signed(0x5555555555555555), F.shiftrightunsigned(x, 1)
    either = x.bitwiseOR(next_bit).bitwiseAND(low)
    both = x.bitwiseAND(next_bit).bitwiseAND(low)
    return F.shiftleft(both, 1).bitwiseOR(either)


def _apart(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def near_links(prints: DataFrame, work: WorkTables) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct ``fingerprint`` values within
    ``DISTANCE`` bits of each other, directly or through others so close."""
    size = 64 // (DISTANCE + 2)
    bands = [((1 << size) - 1) << size * k for k in range(DISTANCE + 2)]
    pairs = [x | y for i, x in enumerate(bands) for y in bands[:i]]
    placed = prints.select("fingerprint", segment_counts(F.col("fingerprint")).alias("counts"))
    cells = placed.select("fingerprint", "counts", F.posexplode(
        F.array(*(F.col("counts").bitwiseAND(_signed(p)) for p in pairs))).alias("pair", "cell"))
    shared = cells.groupBy("pair", "cell").agg(F.count("*").alias("n")).where("n > 1")
    members = work.save(cells.join(shared, ["pair", "cell"]))

    few = members.where(F.col("n") <= CROWDED)
    direct = (few.select("pair", "cell", F.col("fingerprint").alias("a"), F.col("counts").alias("a_counts"))
              .join(few.select("pair", "cell", F.col("fingerprint").alias("b"), F.col("counts").alias("b_counts")),
                    ["pair", "cell"])
              .where((F.col("a") < F.col("b")) & (_apart("a_counts", "b_counts") <= DISTANCE)
                     & (_apart("a", "b") <= DISTANCE)).select("a", "b"))

    crowd = members.where(F.col("n") > CROWDED).select("fingerprint").distinct()
    flips = F.array(F.col("fingerprint"), *(F.col("fingerprint").bitwiseXOR(_signed(1 << k)) for k in range(64)))
    around = crowd.select("fingerprint", F.explode(flips).alias("centre"))
    first = around.groupBy("centre").agg(F.min("fingerprint").alias("first"), F.count("*").alias("n")).where("n > 1")
    through = around.join(first, "centre").where("fingerprint > first").select("fingerprint", "first")
    return direct.union(through).distinct()


def near_duplicates(docs: DataFrame, width: int) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) with its ``fingerprint`` and
    ``component_id``, the smallest ``doc_id`` reachable over links.

    ``width`` is the number of words in a shingle.  Equal fingerprints always
    link, those of texts without words too.  Null texts count as empty.  A row
    with a null ``doc_id`` links like any other but never names a component, so
    only a component without any ``doc_id`` has a null ``component_id``.
    Columns: ``doc_id``, ``text_hash``, ``fingerprint``, ``root`` (equal within
    a component), ``component_id``.
    """
    work = WorkTables(docs.sparkSession, "near-duplicates")
    prints = work.save(fingerprints(docs, width))
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(near_links(classes, work), work)
    rooted = classes.join(roots, classes.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(named, "root").drop("first_id"), "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "root", "component_id")


def drop_near_duplicates(docs: DataFrame, width: int) -> DataFrame:
    """``docs`` with one document left of each group of near-duplicates.

    The one with the smallest ``doc_id`` stays (rows with a null one only where
    a group has no other); of rows repeated under one ``doc_id``, one stays.
    """
    found = near_duplicates(docs, width)
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    best = found.groupBy("root").agg(F.min(key).alias("kept"))
    kept = (found.groupBy("root", "doc_id", "text_hash").agg(F.count("*").alias("copies"))
            .join(best, "root").where(key.eqNullSafe(F.col("kept")))
            .select(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash"), "copies"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    left = rows.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id"))
                     & (F.xxhash64("text") == F.col("kept_hash"))).select("copies", "doc_id", "text", "row")
    repeated = left.where("copies > 1").dropDuplicates(["doc_id", "text"])
    return left.where("copies = 1").select("row.*").union(repeated.select("row.*"))
