"""Word splitting that matches Python's ``str.split()`` with no argument."""

from pyspark.sql import Column, functions as F

# A word is a maximal run of characters that are not white space.  Java's
# Unicode \s (White_Space) plus the information separators U+001C..U+001F is
# exactly the set Python's str.split() splits on.
WORD_PATTERN = r"(?U)[^\s\x1c-\x1f]+"


def words(text) -> Column:
    """The words of ``text`` in reading order; a null text gives an empty array."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), F.array().cast("array<string>"))
