"""Routing keys of the tick lake and the bar exports."""

from pyspark.sql import Column, functions as F


def symbol_key(symbol) -> Column:
    """The symbol with every ':' removed, used as a folder name."""
    symbol = F.col(symbol) if isinstance(symbol, str) else symbol
    return F.translate(symbol, ":", "")
