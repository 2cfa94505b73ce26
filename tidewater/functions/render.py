"""Rendering of readings into the text, byte and time forms jobs print.

All time rendering is done in UTC with integer arithmetic on epoch values, so
results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_PER_DAY = 86_400_000_000
_US_PER_HOUR = 3_600_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def text_or_null(col: Column | str) -> Column:
    """Plain decimal/text form of a value, with null written ``null``."""
    return F.coalesce(_c(col).cast("string"), F.lit("null"))


def record_line(*cols: Column | str, sep: str = ",") -> Column:
    """Fields joined by ``sep``, each rendered by :func:`text_or_null`."""
    return F.concat_ws(sep, *[text_or_null(c) for c in cols])


def _utc_parts(epoch_us: Column):
    days = F.floor(epoch_us / F.lit(_US_PER_DAY)).cast("int")
    of_day = epoch_us - days.cast("long") * F.lit(_US_PER_DAY)
    date_text = F.date_from_unix_date(days).cast("string")
    return date_text, of_day


def utc_millis_text(epoch_us: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` of an epoch in microseconds, in UTC."""
    date_text, of_day = _utc_parts(epoch_us)
    ms = F.floor(of_day / F.lit(1000)).cast("long")
    return F.format_string(
        "%s %02d:%02d:%02d.%03d", date_text,
        (ms / 3_600_000).cast("long"), ((ms / 60_000).cast("long") % 60),
        ((ms / 1000).cast("long") % 60), ms % 1000)


def utc_hour_bucket(epoch_us: Column) -> Column:
    """``yyyy-MM-dd--HH`` hour bucket of an epoch in microseconds, in UTC."""
    date_text, of_day = _utc_parts(epoch_us)
    return F.format_string("%s--%02d", date_text,
                           F.floor(of_day / F.lit(_US_PER_HOUR)).cast("long"))


def hour_start(ts: Column | str) -> Column:
    """A timestamp truncated to its UTC hour (time zone independent)."""
    us = F.unix_micros(_c(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(_US_PER_HOUR)))


def floor_to(seconds: Column | str, size: int) -> Column:
    """Largest multiple of ``size`` at or below ``seconds`` (negatives too)."""
    s = _c(seconds)
    return s - F.pmod(s, F.lit(size))
