"""tickflow: market ticks, one-minute bars and live visa wages on Spark.

The package turns trade feeds into a symbol/day tick lake, rolls ticks up
into deterministic OHLCV bars, loads those bars incrementally into serving
tables, and averages wage bounds over a stream of visa applications.  Every
job is a DataFrame plan; the same transforms run in batch and in Structured
Streaming.
"""

__version__ = "0.1.0"
