"""Run a DuckDB statement over the landed tables and compare rows with Spark."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["tick_lake", "tick_topic", "trade_frames", "visa_responses", "visa_topic", "bar_store",
          "watchlist", "documents"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and s.map(lambda v: isinstance(v, dt.date) and not isinstance(v, dt.datetime)).any():
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def _key(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, float):
        return (1, f"{v:.9g}")
    return (1, str(v))


def rows(df: pd.DataFrame) -> list[tuple]:
    return sorted(tuple(_key(v) for v in r) for r in _norm(df).itertuples(index=False, name=None))


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    got = spark_df.toPandas()
    want = con.execute(sql).fetchdf()
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    assert rows(got) == rows(want)
