"""Word tokens and word counts over texts.

Words are maximal runs of non-white-space characters, exactly as Python's
``str.split()`` finds them: case-sensitive, punctuation attached.  Counting
is a hash aggregate with map-side partial counts, so a very frequent word
is pre-summed in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickflow.functions.text import words


def tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per word occurrence: id, 0-based position and the word."""
    return docs.select(id_col, F.posexplode(words(F.col(text_col))).alias("position", "token"))


def word_counts(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per distinct word with its number of occurrences."""
    return (
        texts.select(F.explode(words(F.col(text_col))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def count_lines(counts: DataFrame) -> DataFrame:
    """Counts as text lines ``(word,count)``."""
    return counts.select(F.format_string("(%s,%d)", F.col("word"), F.col("count")).alias("line"))
