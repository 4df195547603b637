"""DuckDB SQL stating what the deterministic queries return.

Each constant is a query over views named after the landed tables
(``tick_lake``, ``bar_store``, ``documents``); tests run it next to the Spark
job and compare the rows.  Times are computed from epoch microseconds so
the results do not depend on DuckDB's time zone.
"""

from __future__ import annotations

MINUTE_US = 60_000_000
DAY_US = 86_400_000_000
AS_OF = "TIMESTAMPTZ '2026-03-03 01:30:00+00'"
COUNT_SINCE = "TIMESTAMPTZ '2026-03-02 23:00:00+00'"
DAY = "'20260303'"
DAY_TICKERS = "('NOVEXZRKOUSDT', 'KAPRAZRKO-USD', 'ORBEXVNTRUSDT', 'TALIXPLXE-EUR')"
SCAN_TICKERS = "('NOVEXZRKOUSDT', 'KAPRAZRKO-USD', 'TALIXPLXE-EUR')"
# Python's str.split() white space, in RE2 syntax.
WORD_RE = r"[^\s\x0b\x1c-\x1f\x{85}\p{Z}]+"


def _bars(source: str, width_us: int = MINUTE_US, order: tuple = ('epoch_us("timestamp")', '"offset"')) -> str:
    key = "struct_pack(" + ", ".join(f"k{i} := {e}" for i, e in enumerate(order)) + ", px := last_px)"
    return f"""
    SELECT "timestamp" - to_microseconds(epoch_us("timestamp") % {width_us}) AS ts,
           symbol,
           round(sum(volume::DECIMAL(38,18)), 8)::DOUBLE AS volume,
           min({key}).px AS open_px,
           max(last_px) AS high_px,
           min(last_px) AS low_px,
           max({key}).px AS close_px
    FROM ({source}) src
    WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL AND last_px IS NOT NULL AND volume IS NOT NULL
    GROUP BY 1, 2"""


def _day_key(col: str) -> str:
    return f"strftime(DATE '1970-01-01' + CAST(epoch_us({col}) // {DAY_US} AS INTEGER), '%Y%m%d')"


BARS = _bars("SELECT * FROM tick_lake")
BAR_COLS = "ts, symbol, volume, open_px, high_px, low_px, close_px"

OHLCV_1M = f"SELECT {BAR_COLS} FROM ({BARS}) ORDER BY ts, symbol"

OHLCV_1M_ARRIVAL_ORDER = (
    f"SELECT {BAR_COLS} FROM ({_bars('SELECT * FROM tick_lake', order=('"offset"',))}) "
    "ORDER BY ts, symbol"
)

OHLCV_1M_DAY_TICKERS = (
    f"SELECT {BAR_COLS} FROM ("
    f"{_bars(f'SELECT * FROM tick_lake WHERE trade_date = {DAY} AND symbol_key IN {DAY_TICKERS}')}"
    ") ORDER BY ts, symbol"
)

OHLCV_5M = f"SELECT {BAR_COLS} FROM ({_bars('SELECT * FROM tick_lake', 5 * MINUTE_US)}) ORDER BY ts, symbol"

BARS_LATEST = f"""
SELECT symbol, trade_date, ts, volume, open_px, high_px, low_px, close_px
FROM (SELECT *, {_day_key('ts')} AS trade_date FROM ({BARS}))
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ts DESC) = 1"""

BARS_TSV_EXPORT = f"""
SELECT {BAR_COLS}, replace(symbol, ':', '') AS symbol_key, {_day_key('ts')} AS trade_date
FROM ({BARS})"""

BARS_TSV_SCAN = f"SELECT {BAR_COLS} FROM bar_store"

SERVING_HIGH_WATER = "SELECT symbol, max(ts) AS max_ts, count(*) AS bar_rows FROM bar_store GROUP BY symbol"

SERVING_COUNTS = (
    f"SELECT count(*) AS total_rows, count(*) FILTER (WHERE ts >= {COUNT_SINCE}) AS rows_since FROM bar_store"
)

BARS_NEWER_THAN_STORE = f"""
SELECT {BAR_COLS} FROM ({BARS})
WHERE (SELECT max(ts) FROM bar_store) IS NULL OR ts > (SELECT max(ts) FROM bar_store)"""

LOAD_INITIAL = f"SELECT {BAR_COLS} FROM ({BARS})"

_CATCH_UP = f"""
SELECT b.ts, b.symbol, b.volume, b.open_px, b.high_px, b.low_px, b.close_px
FROM ({{bars}}) b
LEFT JOIN (SELECT symbol, max(ts) AS max_ts FROM bar_store GROUP BY symbol) h ON b.symbol = h.symbol
WHERE b.ts + INTERVAL 1 MINUTE <= {AS_OF} AND (h.max_ts IS NULL OR b.ts > h.max_ts)"""

LOAD_CATCH_UP = _CATCH_UP.format(bars=BARS)

LOAD_LATEST = f"""
SELECT {BAR_COLS} FROM ({BARS_LATEST})
WHERE ts > (SELECT max(ts) FROM bar_store)
UNION ALL
SELECT {BAR_COLS} FROM ({BARS}) WHERE NOT EXISTS (SELECT 1 FROM bar_store)"""

SERVING_REPAIR = f"""
SELECT {BAR_COLS} FROM ({BARS}) b
WHERE b.ts + INTERVAL 1 MINUTE <= {AS_OF}
  AND NOT EXISTS (SELECT 1 FROM bar_store s WHERE s.symbol = b.symbol AND s.ts = b.ts)"""

DAILY_BARS_LOAD = f"""
SELECT {BAR_COLS} FROM bar_store
UNION ALL
{_CATCH_UP.format(bars=_bars(f'SELECT * FROM tick_lake WHERE trade_date = {DAY}'))}"""

BARS_BACKFILL = f"""
SELECT {BAR_COLS} FROM bar_store
UNION ALL
{LOAD_CATCH_UP}"""

_DAY_BARS = _bars(f"SELECT * FROM tick_lake WHERE trade_date = {DAY}")
SERVING_BY_DAY = f"""
WITH new_bars AS (
  SELECT {BAR_COLS}, {_day_key('ts')} AS trade_date, replace(symbol, ':', '') AS symbol_key FROM ({_DAY_BARS})
), old AS (
  SELECT {BAR_COLS}, {_day_key('ts')} AS trade_date, replace(symbol, ':', '') AS symbol_key FROM bar_store
)
SELECT * FROM old
WHERE (trade_date, symbol_key) NOT IN (SELECT DISTINCT (trade_date, symbol_key) FROM new_bars)
UNION ALL
SELECT * FROM new_bars"""

SERVING_JDBC = BARS_BACKFILL

_LAKE_COLS = (
    'symbol, last_px, "timestamp", volume, coalesce(condition, \'\') AS condition, message_type, '
    'sys_timestamp, "offset", symbol_key, trade_date'
)
LAKE_WRITE = f"SELECT {_LAKE_COLS} FROM tick_lake"
LAKE_SCAN_TICKER_DAY = f"SELECT {_LAKE_COLS} FROM tick_lake WHERE trade_date = {DAY} AND symbol_key IN {SCAN_TICKERS}"

LAKE_LATE_ARRIVALS = f"""
SELECT trade_date, symbol, count(*) AS late_ticks,
       max((epoch_us(sys_timestamp) - epoch_us("timestamp")) // 1000000) AS max_delay_s
FROM tick_lake
WHERE epoch_us(sys_timestamp) // {DAY_US} > epoch_us("timestamp") // {DAY_US}
GROUP BY trade_date, symbol"""

TOPIC_ROUND_TRIP = """
SELECT symbol AS key, symbol, last_px, "timestamp", volume, coalesce(condition, '') AS condition, message_type
FROM tick_lake WHERE last_px IS NOT NULL AND volume IS NOT NULL"""

WORD_COUNT = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(text, '{WORD_RE}')) AS word FROM documents)
GROUP BY word"""

TEXT_TOKENS = f"""
SELECT doc_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position, unnest(toks) AS token
FROM (SELECT doc_id, regexp_extract_all(text, '{WORD_RE}') AS toks FROM documents)"""

WORD_COUNT_JOB = f"SELECT '(' || word || ',' || CAST(count AS VARCHAR) || ')' AS line FROM ({WORD_COUNT})"

# ---------------------------------------------------------------- JSON inputs
# Trade frames and API responses are strict JSON, so DuckDB's JSON functions
# can state their decoding.  A value of the wrong JSON type reads as null.
_NUMBER = "('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')"
_INTEGER = "('BIGINT', 'UBIGINT')"


def _is_object(col: str) -> str:
    return f"(CASE WHEN json_valid({col}) THEN json_type({col}::JSON) = 'OBJECT' ELSE false END)"


TRADES_NORMALIZE = f"""
WITH f AS (
  SELECT frame_seq, frame::JSON AS j FROM trade_frames WHERE {_is_object('frame')}
), e AS (
  SELECT frame_seq, j, unnest(range(CAST(json_array_length(j, '$.data') AS BIGINT))) AS pos
  FROM f WHERE json_type(j, '$.data') = 'ARRAY'
), el AS (
  SELECT frame_seq, CAST(pos AS INTEGER) AS position, json_extract(j, '$.data[' || pos || ']') AS x,
         json_extract_string(j, '$.type') AS message_type
  FROM e
)
SELECT frame_seq, position,
  CASE WHEN json_type(x, '$.s') = 'VARCHAR' THEN json_extract_string(x, '$.s') END AS symbol,
  CASE WHEN json_type(x, '$.p') IN {_NUMBER} THEN CAST(json_extract(x, '$.p') AS DOUBLE) END AS last_px,
  CASE WHEN json_type(x, '$.t') IN {_INTEGER} THEN CAST(json_extract(x, '$.t') AS BIGINT) END AS "timestamp",
  CASE WHEN json_type(x, '$.v') IN {_NUMBER} THEN CAST(json_extract(x, '$.v') AS DOUBLE) END AS volume,
  CASE WHEN json_type(x, '$.c') = 'VARCHAR' THEN json_extract_string(x, '$.c')
       WHEN json_type(x, '$.c') IS NULL OR json_type(x, '$.c') = 'NULL' THEN ''
       ELSE CAST(json_extract(x, '$.c') AS VARCHAR) END AS condition,
  message_type
FROM el"""

FRAMES_REJECTED = f"SELECT frame_seq, 'malformed' AS reason, frame FROM trade_frames WHERE NOT {_is_object('frame')}"

FRAME_BARS_1M = f"""
SELECT make_timestamp(("timestamp" - "timestamp" % 60000) * 1000) AS ts, symbol,
       round(sum(volume::DECIMAL(38,18)), 8)::DOUBLE AS volume,
       min(struct_pack(k0 := "timestamp", k1 := frame_seq, k2 := position, px := last_px)).px AS open_px,
       max(last_px) AS high_px, min(last_px) AS low_px,
       max(struct_pack(k0 := "timestamp", k1 := frame_seq, k2 := position, px := last_px)).px AS close_px
FROM ({TRADES_NORMALIZE})
WHERE symbol IS NOT NULL AND last_px IS NOT NULL AND "timestamp" IS NOT NULL AND volume IS NOT NULL
GROUP BY 1, 2
ORDER BY ts, symbol"""

_VISA_STRING = [
    "year", "quarter", "symbol", "caseNumber", "caseStatus", "visaClass", "jobTitle", "socCode",
    "fullTimePosition", "employerName", "worksiteAddress", "worksiteCity", "worksiteCounty", "worksiteState",
    "worksitePostalCode", "wageUnitOfPay", "wageLevel", "h1bDependent",
]
_VISA_ORDER = [
    "year", "quarter", "symbol", "caseNumber", "caseStatus", "receivedDate", "visaClass", "jobTitle", "socCode",
    "fullTimePosition", "beginDate", "endDate", "employerName", "worksiteAddress", "worksiteCity",
    "worksiteCounty", "worksiteState", "worksitePostalCode", "wageRangeFrom", "wageRangeTo", "wageUnitOfPay",
    "wageLevel", "h1bDependent",
]


def _visa_field(name: str) -> str:
    path = f"'$.\"{name}\"'"
    if name in ("receivedDate", "beginDate", "endDate"):
        value = f"json_extract_string(x, {path})"
        return (f"CASE WHEN json_type(x, {path}) = 'VARCHAR' AND regexp_full_match({value}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"THEN TRY_CAST({value} AS DATE) END AS \"{name}\"")
    if name in ("wageRangeFrom", "wageRangeTo"):
        return f"CASE WHEN json_type(x, {path}) IN {_NUMBER} THEN CAST(json_extract(x, {path}) AS DOUBLE) END AS \"{name}\""
    return f"json_extract_string(x, {path}) AS \"{name}\""


_RESPONSES = f"""
  SELECT response_id, fetched_at, body::JSON AS j FROM visa_responses WHERE {_is_object('body')}"""

VISA_FLATTEN = f"""
WITH r AS ({_RESPONSES}
), e AS (
  SELECT response_id, j, unnest(range(CAST(json_array_length(j, '$.data') AS BIGINT))) AS pos
  FROM r WHERE json_type(j, '$.data') = 'ARRAY'
), el AS (
  SELECT response_id, CAST(pos AS INTEGER) AS position, json_extract(j, '$.data[' || pos || ']') AS x,
         json_extract_string(j, '$.symbol') AS envelope_symbol
  FROM e
)
SELECT response_id, position, coalesce(json_extract_string(x, '$.company'), envelope_symbol) AS company,
  {", ".join(_visa_field(n) for n in _VISA_ORDER)}
FROM el WHERE json_type(x) = 'OBJECT'"""

VISA_EMPTY_RESPONSES = f"""
WITH r AS ({_RESPONSES})
SELECT response_id, json_extract_string(j, '$.symbol') AS company, fetched_at FROM r
WHERE json_type(j, '$.data') IS NULL OR json_type(j, '$.data') = 'NULL'
   OR (json_type(j, '$.data') = 'ARRAY' AND json_array_length(j, '$.data') = 0)"""

RESPONSES_REJECTED = f"SELECT response_id, 'malformed' AS reason, body FROM visa_responses WHERE NOT {_is_object('body')}"

VISA_SELECT = f"""
SELECT * FROM ({VISA_FLATTEN})
WHERE company IN ('QRTX', 'NXAL') AND "receivedDate" BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'"""

TICK_PUBLISH = f"""
SELECT symbol AS key, symbol, last_px, "timestamp", volume, condition, message_type
FROM ({TRADES_NORMALIZE})
WHERE symbol IN (SELECT symbol FROM watchlist WHERE subscribed)"""

VISA_PUBLISH = f"SELECT * EXCLUDE (response_id, position) FROM ({VISA_FLATTEN})"

ORACLE_SQL = {
    "ohlcv_1m": OHLCV_1M,
    "ohlcv_1m_arrival_order": OHLCV_1M_ARRIVAL_ORDER,
    "ohlcv_1m_day_tickers": OHLCV_1M_DAY_TICKERS,
    "ohlcv_5m": OHLCV_5M,
    "bars_latest": BARS_LATEST,
    "lake_write_csv": LAKE_WRITE,
    "lake_write_json": LAKE_WRITE,
    "lake_write_parquet": LAKE_WRITE,
    "lake_scan_ticker_day": LAKE_SCAN_TICKER_DAY,
    "lake_late_arrivals": LAKE_LATE_ARRIVALS,
    "word_count": WORD_COUNT,
    "stream_word_count": WORD_COUNT,
    "text_tokens": TEXT_TOKENS,
    "word_count_job": WORD_COUNT_JOB,
    "trades_normalize": TRADES_NORMALIZE,
    "frames_rejected": FRAMES_REJECTED,
    "frame_bars_1m": FRAME_BARS_1M,
}
