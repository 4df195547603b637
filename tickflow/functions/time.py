"""Time expressions computed on epoch values, so they give UTC results
whatever the session time zone is."""

import datetime as _dt

from pyspark.sql import Column, functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_epoch_ms(ms) -> Column:
    """Whether epoch milliseconds lie in the years 1 to 9999."""
    return _col(ms).between(-62_135_596_800_000, 253_402_300_799_999)


def epoch_ms_to_timestamp(ms) -> Column:
    """Epoch milliseconds to a timestamp; null outside the years 1 to 9999."""
    return F.when(is_epoch_ms(ms), F.timestamp_millis(_col(ms)))


def epoch_ms_to_second(ms) -> Column:
    """Epoch milliseconds to a timestamp floored to the whole second; null outside the years 1 to 9999."""
    ms = _col(ms)
    return epoch_ms_to_timestamp(ms - F.pmod(ms, F.lit(1000)))


def floor_to_second(ts) -> Column:
    """A timestamp floored to the whole second."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_SECOND)))


def window_start(ts, width_minutes: int = 1) -> Column:
    """Start of the epoch-aligned window of ``width_minutes`` holding ``ts``.

    Windows start at multiples of the width since 1970-01-01 00:00 UTC, so for
    widths dividing a day they are aligned to UTC midnight.
    """
    if int(width_minutes) != width_minutes or width_minutes < 1:
        raise ValueError("width_minutes must be a positive whole number")
    width_us = int(width_minutes) * 60 * MICROS_PER_SECOND
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_us)))


def utc_epoch_day(ts) -> Column:
    """Days since the epoch of the UTC date of ``ts``."""
    us = F.unix_micros(_col(ts))
    return ((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_day_key(ts) -> Column:
    """The ``yyyyMMdd`` text of the UTC date of ``ts``."""
    return F.date_format(F.date_from_unix_date(utc_epoch_day(ts)), "yyyyMMdd")


def utc_instant(value) -> Column:
    """A timestamp literal for ``value``, read as UTC when it carries no zone.

    Accepts a Column (returned as is), a ``datetime`` or ISO text such as
    ``'2026-03-03 01:30:00'``, ``'2026-03-03T01:30:00Z'`` or with a trailing
    ``' UTC'``.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        text = value.strip()
        if text.endswith(" UTC"):
            text = text[:-4]
        if text.endswith("Z"):
            text = text[:-1] + "+00:00"
        value = _dt.datetime.fromisoformat(text)
    if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return F.lit(value).cast("timestamp")
