"""Integer arithmetic with the rules of the systems that produce the feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def div_trunc(num: Column, den: Column) -> Column:
    """``num / den`` truncated toward zero, as a BIGINT; null for a zero divisor.

    Pass exact (DECIMAL(38, 0)) sums of epoch milliseconds, so the result
    carries no overflow or floating-point loss.
    """
    return F.when(den != 0, F.call_function("div", num, den))
