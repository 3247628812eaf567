"""Row-level operators: projection, filtering, unpivoting, conditional
emission, routing, unions and the labelled merge of differently typed feeds.

All are narrow transformations: no shuffle, and they work unchanged on
streams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_equals(df: DataFrame, col: str, value: str) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly; null never matches.

    A plain equality Column, so the filter reaches the Parquet scan.
    """
    return df.where(F.col(col) == F.lit(value))


def unpivot(df: DataFrame, id_cols: list[str], value_cols: list[str]) -> DataFrame:
    """One row per value column: ``pos`` from 1 and ``value`` as a string."""
    arr = F.array(*[F.col(c).cast("string") for c in value_cols])
    return df.select(*id_cols, F.posexplode(arr).alias("pos", "value")).withColumn(
        "pos", F.col("pos").cast("int") + 1
    )


def conditional_emit(df: DataFrame, id_cols: list[str], branches: Sequence[tuple[Column, list[Column]]]) -> DataFrame:
    """Emit, per row, the values of the first branch whose condition holds.

    Each branch is ``(condition, [value columns])``; a row matching no
    branch emits nothing.  Output: ``id_cols``, ``pos`` from 1, ``value``.
    """
    chosen = None
    for cond, values in branches:
        arr = F.array(*[v.cast("string") for v in values])
        chosen = F.when(cond, arr) if chosen is None else chosen.when(cond, arr)
    return df.select(*id_cols, F.posexplode(chosen).alias("pos", "value")).withColumn(
        "pos", F.col("pos").cast("int") + 1
    )


def route(df: DataFrame, branches: Sequence[tuple[str, Column]], default: str = "main") -> DataFrame:
    """Add ``route``: the name of the first branch whose condition holds."""
    expr = None
    for name, cond in branches:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn("route", expr)


def write_routes(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write every route to its own folder ``route=<name>`` in one pass."""
    df.write.mode("overwrite").partitionBy("route").format(fmt).save(path)


def union_all(frames: Sequence[DataFrame], columns: list[str]) -> DataFrame:
    """Bag union of the frames projected to ``columns``; repeats kept."""
    out = None
    for f in frames:
        p = f.select(*columns)
        out = p if out is None else out.unionByName(p)
    return out


def label_feeds(feeds: Sequence[tuple[DataFrame, str, dict[str, Column]]]) -> DataFrame:
    """Map differently typed feeds into one labelled feed.

    Each entry is ``(frame, kind, {output column: expression})``; every
    frame must give the same output columns.
    """
    out = None
    for frame, kind, mapping in feeds:
        p = frame.select(F.lit(kind).alias("kind"), *[e.alias(n) for n, e in mapping.items()])
        out = p if out is None else out.unionByName(p)
    return out
