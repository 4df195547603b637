"""Column expressions used across the jobs; all run inside the JVM."""

from tickflow.functions.evaluate import with_evaluated
from tickflow.functions.keys import symbol_key
from tickflow.functions.text import WORD_PATTERN, words
from tickflow.functions.time import (
    epoch_ms_to_second, floor_to_second, utc_day_key, utc_epoch_day, utc_instant, window_start,
)

__all__ = [
    "epoch_ms_to_second", "floor_to_second", "window_start", "utc_day_key", "utc_epoch_day", "utc_instant",
    "WORD_PATTERN", "words", "symbol_key", "with_evaluated",
]
