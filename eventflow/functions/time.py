"""Event-time conversions over epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(ms: Column | str) -> Column:
    """Epoch milliseconds as a TIMESTAMP instant, exact to the millisecond."""
    return F.timestamp_millis(_col(ms))


def event_time_seconds(ms: Column | str) -> Column:
    """Epoch milliseconds cut down to whole seconds, as a TIMESTAMP."""
    return F.timestamp_seconds(F.floor(_col(ms) / 1000))


def bucket_start(ms: Column | str, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the epoch-aligned bucket of ``size_ms`` holding ``ms``.

    Uses the non-negative remainder, so negative times fall in the bucket
    below them, as half-open ``[start, start + size)`` requires.
    """
    ms = _col(ms)
    return ms - F.pmod(ms - F.lit(offset_ms), F.lit(size_ms))


def instant(ms: Column | str) -> Column:
    """Epoch milliseconds as a timestamp; null outside the years 1 to 9999."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.when(ms.between(-62_135_596_800_000, 253_402_300_799_999), F.timestamp_millis(ms))
