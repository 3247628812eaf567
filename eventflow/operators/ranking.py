"""Top-n rankings, globally and per group.

Ties on the ranked value are broken by the key ascending, in code point
order (Spark compares strings by their UTF-8 bytes, which is code point
order), so rankings are repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n(counts: DataFrame, key_col: str, value_col: str, n: int) -> DataFrame:
    """The ``n`` rows with the largest ``value_col``, with ``rank`` 1..n.

    ``orderBy().limit()`` plans as a distributed take-ordered: each task keeps
    its own top n and only those reach the final merge.
    """
    head = counts.orderBy(F.col(value_col).desc(), F.col(key_col).asc()).limit(n)
    w = Window.orderBy(F.col(value_col).desc(), F.col(key_col).asc())
    return head.withColumn("rank", F.row_number().over(w).cast("int"))


def group_top_n(counts: DataFrame, group_cols: list[str], key_col: str | None, value_col: str, n: int) -> DataFrame:
    """Per group, the ``n`` rows with the largest ``value_col``, with ``rank``.

    A filter on ``row_number`` lets Spark insert a partial group limit before
    the shuffle, so each task forwards at most ``n`` rows per group.
    """
    order = [F.col(value_col).desc()] + ([F.col(key_col).asc()] if key_col else [])
    w = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n)
