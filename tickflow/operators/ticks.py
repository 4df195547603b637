"""Decoding tick messages and normalising trade frames.

Messages arrive as JSON or as Python-literal text with single quotes; Spark's
JSON reader takes both quote styles, so one ``from_json`` decodes either.  A
decode never throws: every message ends up either as a good row or as a
rejected row with a reason, and the two together account for the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F, types as T

from tickflow.functions import with_evaluated
from tickflow.functions.keys import symbol_key
from tickflow.functions.time import epoch_ms_to_second, floor_to_second, is_epoch_ms, utc_day_key
from tickflow.schemas import CORRUPT, FRAME_TRADE, TICK_MESSAGE

# Reasons a message or frame is rejected.
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"

JSON_OPTIONS = {
    "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}
MESSAGE_OPTIONS = JSON_OPTIONS | {"allowSingleQuotes": "true"}
REQUIRED_TICK_FIELDS = ("symbol", "timestamp", "last_px", "volume")


def one_object(text: Column, schema: T.StructType, options: dict) -> Column:
    """``text`` parsed as a single JSON object of ``schema``.

    A struct of ``one`` (null unless the text is one object) and the corrupt
    column, which is set if the text is anything else or a value has the wrong
    type.  The JSON reader stops at the end of the first value, so the text is
    read as the only element of a list with a field after it: whatever follows
    the object then breaks the list, adds to it or hides that field.  Text that may
    end the list itself, to go on with fields of its own, is told by its keys.
    """
    wrapped = T.StructType([
        T.StructField("list", T.ArrayType(schema)), T.StructField("end", T.IntegerType()),
        T.StructField(CORRUPT, T.StringType())])
    whole = F.concat(F.lit('{"list":['), text, F.lit('],"end":1}'))
    found = F.from_json(F.when(~text.rlike(r"\}\s*\]\s*,") | F.json_object_keys(whole).eqNullSafe(
        F.array(F.lit("list"), F.lit("end"))), whole).otherwise("{}"), wrapped, options)
    return F.transform(F.array(found), lambda p: F.struct(
        F.when((F.size(p["list"]) == 1) & (p["end"] == 1), F.get(p["list"], F.lit(0))).alias("one"),
        F.when(p[CORRUPT].isNotNull() | p["end"].isNull() | (F.size(p["list"]) != 1) | F.get(p["list"], F.lit(0)).isNull(),
               text).alias(CORRUPT)))[0]


def has_other_than_string(text: Column, fields: Sequence[str]) -> Column:
    """Whether one of the top-level ``fields`` of an object holds a value that isn't a string.

    The JSON reader turns a number or object into its text when the schema asks
    for a string.  A quick pattern finds the few payloads where that may have
    happened, and only those are read again with the values' own types.
    """
    maybe = r"""["'](?:""" + "|".join(fields) + r""")["']\s*:\s*+(?!["']|null\b)"""
    typed = F.from_json(text, T.StructType([T.StructField(f, T.VariantType()) for f in fields]),
                        {"mode": "PERMISSIVE", "allowSingleQuotes": "true"})
    kinds = F.transform(F.array(typed), lambda v: F.array(*(F.schema_of_variant(v[f]) for f in fields)))[0]
    return F.when(text.rlike(maybe), F.exists(kinds, lambda k: ~F.coalesce(k, F.lit("VOID")).isin("STRING", "VOID"))
                  ).otherwise(False)


def value_text(col: str = "value") -> Column:
    """A topic record's payload as UTF-8 text (null stays null)."""
    return F.col(col).cast("string")


# A \xhh escape that is not itself escaped (preceded by an even run of backslashes).
_HEX_ESCAPE = r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})"
_LONG_ESCAPE = r"\\U([0-9a-fA-F]{8})"


def _long_escapes_read(text: Column) -> Column:
    r"""``\U`` escapes as their characters, where no backslash stands before them."""
    def read(part: Column) -> Column:
        codes = F.array_distinct(F.regexp_extract_all(part, F.lit(_LONG_ESCAPE), 1))
        return F.aggregate(codes, part, lambda t, code: F.replace(
            t, F.concat(F.lit("\\U"), code), F.decode(F.unhex(code), "UTF-32")))

    return F.array_join(F.transform(F.split(text, r"\\\\"), read), "\\\\")


def json_ready(text: Column) -> Column:
    r"""Payload text with Python's ``\xhh`` string escapes rewritten as JSON's ``\u00hh``.

    Producers that send Python literal text write characters such as U+00A0
    as ``\xa0``; JSON has no such escape, so without this the whole message
    would fail to parse; the same goes for ``\Uhhhhhhhh``.  Only texts with a
    backslash pay for the rewrite.
    """
    long_read = F.when(text.contains("\\U"), _long_escapes_read(text)).otherwise(text)
    return F.when(text.contains("\\"), F.regexp_replace(long_read, _HEX_ESCAPE, "$1\\\\u00$2")).otherwise(text)


def is_blank(text: Column) -> Column:
    """Null, empty or only white space."""
    return text.isNull() | text.rlike(r"^\s*$")


def parse_ticks(records: DataFrame) -> DataFrame:
    """Topic records with the decoded message in ``m`` and its ``reason``.

    ``reason`` is null for a good tick, ``malformed`` when the payload is not
    one object, a required field has the wrong type or the trade time lies
    outside the years 1 to 9999, and ``missing_field``
    when the payload is empty or a required field is absent or null.
    """
    parsed = with_evaluated(records.withColumn("_text", value_text()), "_json", json_ready(F.col("_text")))
    text = F.col("_json")
    parsed = with_evaluated(parsed, "_parsed", one_object(text, TICK_MESSAGE, MESSAGE_OPTIONS))
    parsed = parsed.withColumn("m", F.col("_parsed.one"))
    missing = F.lit(False)
    for f in REQUIRED_TICK_FIELDS:
        missing = missing | F.col("m." + f).isNull()
    reason = (
        F.when(is_blank(F.col("_text")), F.lit(MISSING_FIELD))
        .when(F.col("_parsed." + CORRUPT).isNotNull() | has_other_than_string(text, ["symbol"]), F.lit(MALFORMED))
        .when(F.col("m.timestamp").isNotNull() & ~is_epoch_ms(F.col("m.timestamp")), F.lit(MALFORMED))
        .when(missing, F.lit(MISSING_FIELD))
    )
    return parsed.withColumn("reason", reason).drop("_json", "_parsed")


def condition_text(c: Column) -> Column:
    """A condition as stored: list as compact JSON text, '' for none."""
    return F.coalesce(c, F.lit(""))


def stored_ticks(parsed: DataFrame) -> DataFrame:
    """Good ticks of ``parse_ticks`` as stored ticks with broker metadata."""
    def m(field: str) -> Column:
        return F.col("m." + field)

    ts = epoch_ms_to_second(m("timestamp"))
    return parsed.where(F.col("reason").isNull()).select(
        m("symbol").alias("symbol"),
        m("last_px").alias("last_px"),
        ts.alias("timestamp"),
        m("volume").alias("volume"),
        condition_text(m("condition")).alias("condition"),
        m("message_type").alias("message_type"),
        floor_to_second(F.col("timestamp")).alias("sys_timestamp"),
        F.col("partition"),
        F.col("offset"),
        symbol_key(m("symbol")).alias("symbol_key"),
        utc_day_key(ts).alias("trade_date"),
    )


def decode_ticks(records: DataFrame) -> DataFrame:
    """Topic records to typed stored ticks, keeping only valid ticks."""
    return stored_ticks(parse_ticks(records))


def rejected_ticks(records: DataFrame) -> DataFrame:
    """The topic records that ``decode_ticks`` does not accept, with the reason."""
    return rejected(parse_ticks(records))


def rejected(parsed: DataFrame) -> DataFrame:
    """The bad messages of ``parse_ticks``, with the reason."""
    return parsed.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", F.col("_text").alias("value"))


# ---------------------------------------------------------------- trade frames

_FRAME = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("data", T.ArrayType(FRAME_TRADE)),
])
# Tolerant form: ``data`` kept as raw JSON text, so only text that is not one
# object at all counts as corrupt.
_FRAME_TOLERANT = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("data", T.StringType()),
])


def parse_frames(frames: DataFrame, col: str = "frame") -> DataFrame:
    """Frames with ``ok`` (the text is one JSON object), ``type`` and ``trades``.

    Most frames parse in one typed pass.  Only frames that pass fails for
    (bad text, or a trade with a wrongly typed field) are parsed again
    tolerantly, element by element, so a bad field nulls only itself.
    """
    text = F.col(col)
    out = with_evaluated(frames, "_fast", one_object(text, _FRAME, JSON_OPTIONS))
    clean = F.col("_fast.one").isNotNull() & F.col("_fast." + CORRUPT).isNull() & ~text.rlike(r'"s"\s*:\s*+(?!"|null\b)')
    out = with_evaluated(out, "_tol", F.when(~clean, one_object(text, _FRAME_TOLERANT, JSON_OPTIONS)))
    tol_ok = F.col("_tol.one").isNotNull() & F.col("_tol." + CORRUPT).isNull()
    slow_trades = F.transform(
        F.from_json(F.col("_tol.one.data"), T.ArrayType(T.StringType())),
        lambda e: F.when(
            F.ltrim(e).startswith("{"),
            F.from_json(e, FRAME_TRADE, {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"}).withField(
                "s", F.when(~has_other_than_string(e, ["s"]), F.get_json_object(e, "$.s")))),
    )
    out = with_evaluated(out, "trades", F.when(clean, F.col("_fast.one.data")).when(tol_ok, slow_trades))
    return out.select(
        "*",
        (clean | tol_ok).alias("ok"),
        F.when(clean, F.col("_fast.one.type")).otherwise(F.col("_tol.one.type")).alias("type"),
    ).drop("_fast", "_tol")


def normalize_trades(frames: DataFrame) -> DataFrame:
    """One tick row per element of each frame's ``data`` list.

    Renames the feed's short fields; ``condition`` is the list's compact JSON
    text, a string as is, or '' when absent; ``message_type`` is the frame's
    type.  Frames without a list ``data`` give no rows.
    """
    return trades(parse_frames(frames))


def trades(parsed: DataFrame) -> DataFrame:
    """The ticks of ``parse_frames``."""
    return parsed.where(F.col("ok")).select("frame_seq", "type", F.posexplode("trades").alias("position", "e")).select(
        "frame_seq",
        "position",
        F.col("e.s").alias("symbol"),
        F.col("e.p").alias("last_px"),
        F.col("e.t").alias("timestamp"),
        F.col("e.v").alias("volume"),
        condition_text(F.col("e.c")).alias("condition"),
        F.col("type").alias("message_type"),
    )


def rejected_frames(frames: DataFrame) -> DataFrame:
    """Frames whose text is not one JSON object, kept for inspection."""
    return unreadable(parse_frames(frames))


def unreadable(parsed: DataFrame) -> DataFrame:
    """The bad frames of ``parse_frames``."""
    return parsed.where(~F.col("ok")).select("frame_seq", F.lit(MALFORMED).alias("reason"), "frame")
