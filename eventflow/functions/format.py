"""Rendering events as text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MS = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_timestamp_ms(ms: Column | str) -> Column:
    """Epoch milliseconds as UTC ``yyyy-MM-dd HH:mm:ss.f``.

    ``f`` holds the millisecond digits without trailing zeros but keeps at
    least one digit (``.0``, ``.25``, ``.123``).  The date and clock parts are
    computed arithmetically, so the result never depends on the session time
    zone.  Times beyond the range of dates give null.
    """
    ms = _col(ms).cast("bigint")
    day = F.floor(ms / _DAY_MS).try_cast("int")
    in_day = F.pmod(ms, F.lit(_DAY_MS))
    clock = F.format_string(
        "%02d:%02d:%02d",
        (in_day / 3_600_000).cast("int"),
        (F.pmod(in_day, F.lit(3_600_000)) / 60_000).cast("int"),
        (F.pmod(in_day, F.lit(60_000)) / 1000).cast("int"),
    )
    millis = F.lpad(F.pmod(in_day, F.lit(1000)).cast("string"), 3, "0")
    fraction = F.regexp_replace(millis, r"(?<=\d)0+$", "")
    return F.concat(F.date_format(F.date_from_unix_date(day), "yyyy-MM-dd"), F.lit(" "), clock, F.lit("."), fraction)


def format_event(user: Column | str, url: Column | str, ts_ms: Column | str) -> Column:
    """``Event{user='U', url='R', timestamp=T}``; a null field prints as ``null``."""
    return F.concat(
        F.lit("Event{user='"),
        F.coalesce(_col(user), F.lit("null")),
        F.lit("', url='"),
        F.coalesce(_col(url), F.lit("null")),
        F.lit("', timestamp="),
        F.coalesce(format_timestamp_ms(ts_ms), F.lit("null")),
        F.lit("}"),
    )
