"""Text helpers with the splitting and trimming rules of Java strings.

Clicks arrive as text written by Java services, so splitting follows
``String.split``: every separator splits, empty tokens between separators
are kept, trailing empty tokens are dropped, an empty string gives one empty
token and a string of separators only gives none.  Trimming follows
``String.trim``: every character at or below U+0020 goes, nothing else.
"""

from __future__ import annotations

import re
import string

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(s: Column | str, separator: str) -> Column:
    """Split ``s`` at each occurrence of the literal ``separator``.

    Returns ``array<string>`` with trailing empty tokens removed; null stays
    null.
    """
    s = _col(s)
    parts = F.split(s, re.escape(separator), -1)
    # Position, counted from the end, of the last non-empty token (0: none).
    last_filled = F.array_position(F.reverse(F.transform(parts, lambda t: t != F.lit(""))), True)
    keep = (
        F.when(s == F.lit(""), F.lit(1))
        .when(last_filled == 0, F.lit(0))
        .otherwise(F.size(parts) - last_filled + 1)
    )
    return F.slice(parts, 1, keep)


_CONTROL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def java_trim(s: Column | str) -> Column:
    """Remove leading and trailing characters at or below U+0020."""
    return F.regexp_replace(_col(s), _CONTROL_EDGES, "")


def ascii_lower(s: Column | str) -> Column:
    """``s`` with A-Z in lower case and all other characters kept."""
    return F.translate(_col(s), string.ascii_uppercase, string.ascii_lowercase)


def utf16_length(s: Column | str) -> Column:
    """Length in UTF-16 code units: characters beyond the BMP count two."""
    return (F.octet_length(F.encode(_col(s), "UTF-16BE")) / 2).cast("int")


_TWO_POW_32 = 4294967296
_TWO_POW_31 = 2147483648


def string_hash32(s: Column | str) -> Column:
    """The 32-bit polynomial string hash ``h = 31 * h + c`` over UTF-16 units.

    Computed modulo 2^32 with exact 64-bit arithmetic, then read as a signed
    32-bit integer; the empty string gives 0 and null gives null.
    """
    s = _col(s)
    # Four hex digits per UTF-16 code unit, split once into an array.
    units = F.filter(F.split(F.hex(F.encode(s, "UTF-16BE")), r"(?<=\G.{4})"), lambda c: c != F.lit(""))
    folded = F.aggregate(
        units,
        F.lit(0).cast("bigint"),
        lambda acc, c: F.pmod(acc * 31 + F.conv(c, 16, 10).cast("bigint"), F.lit(_TWO_POW_32)),
    )
    unsigned = F.when(s == F.lit(""), F.lit(0).cast("bigint")).otherwise(folded)
    signed = F.when(unsigned >= _TWO_POW_31, unsigned - _TWO_POW_32).otherwise(unsigned)
    return F.when(s.isNull(), F.lit(None)).otherwise(signed).cast("int")


def string_hash32_values(values: pd.Series) -> pd.Series:
    """``string_hash32`` for a pandas Series of strings, vectorized with numpy.

    All strings of the batch are encoded to UTF-16 code units at once; each
    unit is multiplied by the power of 31 for its distance from the end of
    its string (all modulo 2^32), and the products are summed per string.
    """
    import numpy as np

    mask = np.uint64(0xFFFFFFFF)
    valid = values.notna().to_numpy()
    out = np.zeros(len(values), dtype=np.int64)
    encoded = [v.encode("utf-16-be") for v in values[valid].tolist()]
    if encoded:
        lens = np.fromiter((len(e) // 2 for e in encoded), dtype=np.int64, count=len(encoded))
        units = np.frombuffer(b"".join(encoded), dtype=">u2").astype(np.uint64)
        starts = np.concatenate(([0], np.cumsum(lens)[:-1]))
        exponent = np.repeat(starts + lens, lens) - 1 - np.arange(int(lens.sum()))
        powers = np.ones(int(lens.max()) + 1, dtype=np.uint64)
        for k in range(1, len(powers)):
            powers[k] = (powers[k - 1] * np.uint64(31)) & mask
        terms = (units * powers[exponent]) & mask
        sums = np.zeros(len(encoded), dtype=np.uint64)
        filled = lens > 0
        if filled.any():
            sums[filled] = np.add.reduceat(terms, starts[filled]) & mask
        signed = sums.astype(np.int64)
        out[valid] = np.where(signed >= 2**31, signed - 2**32, signed)
    return pd.Series(out, index=values.index).astype("Int32").where(valid, None)
