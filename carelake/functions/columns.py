"""Scalar column builders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_text(c: str | Column) -> Column:
    """Upper-case (Unicode case mapping) and strip leading/trailing spaces (U+0020 only).

    Tabs and inner spaces are kept, so ``'ONCOLOGY\\t'`` stays distinct from ``'ONCOLOGY'``.
    """
    return F.trim(F.upper(_col(c)))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_text(ts: str | Column, pattern: str = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS") -> Column:
    """A timestamp rendered as UTC wall-clock text, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), pattern)


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """Fractional hours from ``earlier`` to ``later``."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(_MICROS_PER_HOUR))


def sha256_hex(c: str | Column, salt: str | None = None) -> Column:
    """SHA-256 of the UTF-8 text of a value as 64 lower-case hex digits; NULL stays NULL."""
    text = _col(c).cast("string")
    if salt:
        text = F.concat(F.lit(salt), text)
    return F.sha2(text, 256)


def age_band(c: str | Column, width: int = 5) -> Column:
    """Band ``'lo-hi'`` with ``lo = floor(age / width) * width`` and ``hi = lo + width - 1``.

    ``concat`` (not ``concat_ws``) so that a NULL age gives a NULL band.
    """
    lo = (F.floor(_col(c) / F.lit(width)) * F.lit(width)).cast("bigint")
    return F.concat(lo.cast("string"), F.lit("-"), (lo + F.lit(width - 1)).cast("string"))


def file_extension(c: str | Column) -> Column:
    """Lower-case extension of a file name (text after the last dot), '' when there is none."""
    return F.lower(F.regexp_extract(_col(c), r"\.([^./\\]*)$", 1))


def hash_bucket(key: str | Column, seed: int, buckets: int = 100) -> Column:
    """Repeatable bucket of a key: the first 8 hex digits of MD5(seed ':' key), unsigned, mod ``buckets``."""
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))), 1, 8), 16, 10)
    return (h.cast("bigint") % F.lit(buckets)).cast("int")


def is_number(c: str | Column) -> Column:
    """True for a non-NULL value that is not NaN."""
    col = _col(c)
    return col.isNotNull() & ~F.isnan(col)


def clock_literal(clock: dt.datetime | Column | None = None) -> Column:
    """The run's clock as a timestamp; ``None`` means now (UTC), fixed once per call.

    A Column (for example a scalar subquery over the data) is passed through as a timestamp.
    """
    if isinstance(clock, Column):
        return clock.cast("timestamp")
    if clock is None:
        clock = dt.datetime.now(dt.timezone.utc)
    elif clock.tzinfo is None:
        clock = clock.replace(tzinfo=dt.timezone.utc)
    return F.lit(clock).cast("timestamp")
