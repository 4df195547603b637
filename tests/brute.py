"""Plain-Python statements of the decoding rules, used to check the Spark jobs
row by row on small tables."""

from __future__ import annotations

import ast
import datetime as dt
import json
import math

UTC = dt.timezone.utc


def load_object(text):
    """The object a payload holds, or raise ValueError.

    JSON, or the same with single-quoted strings.  Python's None, True and
    False are not JSON and make the text malformed.
    """
    if text is None:
        raise ValueError("null")
    try:
        value = json.loads(text)
    except ValueError:
        try:
            value = ast.literal_eval(text)
        except (ValueError, SyntaxError, MemoryError, RecursionError):
            raise ValueError("not json") from None
        if _has_python_only(value):
            raise ValueError("python literal")
    if not isinstance(value, dict):
        raise ValueError("not an object")
    return value


def _has_python_only(v) -> bool:
    if v is None or isinstance(v, bool):
        return True
    if isinstance(v, dict):
        return any(_has_python_only(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return isinstance(v, tuple) or any(_has_python_only(x) for x in v)
    return False


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def condition_text(c) -> str:
    if c is None:
        return ""
    if isinstance(c, str):
        return c
    return json.dumps(c, separators=(",", ":"))


def tick_reason(text):
    """None for a good tick, else 'malformed' or 'missing_field'."""
    if text is None or text.strip() == "":
        return "missing_field"
    try:
        m = load_object(text)
    except ValueError:
        return "malformed"
    checks = {"symbol": lambda v: isinstance(v, str), "timestamp": lambda v: isinstance(v, int) and not isinstance(v, bool),
              "last_px": _is_number, "volume": _is_number}
    missing = False
    for f, ok in checks.items():
        v = m.get(f)
        if v is None:
            missing = True
        elif not ok(v):
            return "malformed"
    return "missing_field" if missing else None


def floor_second(ms: int) -> dt.datetime:
    return dt.datetime.fromtimestamp((ms - ms % 1000) / 1000, UTC).replace(tzinfo=None)


def decode_tick(text, broker_ts: dt.datetime, partition: int, offset: int) -> tuple:
    m = load_object(text)
    ts = floor_second(m["timestamp"])
    return (m["symbol"], float(m["last_px"]), ts, float(m["volume"]), condition_text(m.get("condition")),
            m.get("message_type"), broker_ts.replace(microsecond=0), partition, offset,
            m["symbol"].replace(":", ""), ts.strftime("%Y%m%d"))


def frame_trades(text):
    """(ok, type, trades) of a trade frame; trades are dicts or None."""
    try:
        f = load_object(text)
    except ValueError:
        return False, None, None
    data = f.get("data")
    return True, f.get("type"), data if isinstance(data, list) else None


def trade_row(e) -> tuple:
    e = e if isinstance(e, dict) else {}
    s = e.get("s") if isinstance(e.get("s"), str) else None
    p = float(e["p"]) if _is_number(e.get("p")) else None
    t = e["t"] if isinstance(e.get("t"), int) and not isinstance(e.get("t"), bool) else None
    v = float(e["v"]) if _is_number(e.get("v")) else None
    return s, p, t, v, condition_text(e.get("c"))


def exact_volume(values) -> float:
    from decimal import Decimal
    return float(round(sum(Decimal(repr(v)) for v in values), 8))


def bars(rows, order):
    """Bars of (symbol, minute) from dicts with symbol, ts (datetime), last_px, volume and the order keys."""
    groups = {}
    for r in rows:
        if None in (r["symbol"], r["ts"], r["last_px"], r["volume"]):
            continue
        minute = r["ts"].replace(second=0, microsecond=0)
        groups.setdefault((minute, r["symbol"]), []).append(r)
    out = []
    for (minute, sym), g in groups.items():
        keyed = sorted(g, key=lambda r: tuple(r[k] for k in order) + (r["last_px"],))
        prices = [r["last_px"] for r in g]
        out.append((minute, sym, exact_volume([r["volume"] for r in g]), keyed[0]["last_px"], max(prices),
                    min(prices), keyed[-1]["last_px"]))
    return sorted(out)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12) or (math.isnan(a) and math.isnan(b))
    return a == b


VISA_DATES = {"receivedDate", "beginDate", "endDate"}
VISA_WAGES = {"wageRangeFrom", "wageRangeTo"}
VISA_STRINGS = {"company", "year", "quarter", "symbol", "caseNumber", "caseStatus", "visaClass", "jobTitle",
                "socCode", "fullTimePosition", "employerName", "worksiteAddress", "worksiteCity",
                "worksiteCounty", "worksiteState", "worksitePostalCode", "wageUnitOfPay", "wageLevel",
                "h1bDependent"}


def visa_reason(text):
    """None for a well-formed visa message, else 'empty' or 'malformed'."""
    if text is None or text.strip() == "":
        return "empty"
    try:
        m = load_object(text)
    except ValueError:
        return "malformed"
    for k, v in m.items():
        if v is None:
            continue
        if k in VISA_DATES:
            try:
                if not (isinstance(v, str) and len(v) == 10):
                    raise ValueError
                dt.date.fromisoformat(v)
            except ValueError:
                return "malformed"
        elif k in VISA_WAGES and not _is_number(v):
            return "malformed"
        elif k in VISA_STRINGS and not isinstance(v, str):
            return "malformed"
    return None
