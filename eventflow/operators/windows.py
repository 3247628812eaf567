"""Event-time windows over epoch-millisecond columns.

Windows are half-open ``[start, end)`` and aligned to the epoch.  Sliding
and cumulating windows are computed from *panes*: rows are counted once per
(key, pane) before any row is copied into the windows it belongs to, so the
data that crosses the shuffle grows with the number of keys and panes, not
with the number of rows times windows per row.

Keys and panes are nearly as many as the rows when panes are short, so rows are
dealt out by them before they are counted: a task then counts one shuffle
partition, and its memory does not depend on how large the files are.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions.time import bucket_start
from eventflow.operators.prefix import BUSY_ROWS, DEALT, Agg, in_buckets, running_in_buckets, time_bucket


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_tumbling_window(df: DataFrame, ts_col: str, size_ms: int) -> DataFrame:
    """Add ``window_start_ms`` and ``window_end_ms`` of the tumbling window."""
    start = bucket_start(ts_col, size_ms)
    return df.withColumn("window_start_ms", start).withColumn("window_end_ms", F.col("window_start_ms") + size_ms)


def tumbling_aggregate(
    df: DataFrame, keys: list[str], ts_col: str, size_ms: int, aggs: list[Column]
) -> DataFrame:
    """Group rows by ``keys`` and tumbling window; apply caller aggregates.

    ``aggs`` are ordinary aggregate Columns (``F.count``, ``F.sum``, or any
    caller-built expression), so Spark runs them as partial and final
    aggregates on both sides of the shuffle.
    """
    windowed = with_tumbling_window(df, ts_col, size_ms)
    return windowed.groupBy(*keys, "window_start_ms", "window_end_ms").agg(*aggs)


def window_starts(ts: Column, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of every sliding window holding ``ts``."""
    last = bucket_start(ts, slide_ms)
    first = last - F.lit(((size_ms - 1) // slide_ms) * slide_ms)
    starts = F.sequence(first, last, F.lit(slide_ms).cast("bigint"))
    return F.filter(starts, lambda s: s + F.lit(size_ms) > ts)


def _counted(df: DataFrame, keys: list[str], *buckets: Column, value: Column | None = None) -> DataFrame:
    """``__cnt`` rows (or non-null ``value``s) per key and buckets, dealt out by the keys and the first bucket."""
    one = F.lit(1) if value is None else F.when(value.isNotNull(), 1)
    rows = df.select(*keys, *buckets, one.alias("__one"))
    groups = rows.columns[:-1]
    return rows.repartition(*groups[: len(keys) + 1]).groupBy(*groups).agg(F.count("__one").alias("__cnt"))


def sliding_count(
    df: DataFrame, keys: list[str], ts_col: str, size_ms: int, slide_ms: int, value: Column | None = None
) -> DataFrame:
    """Rows (or non-null ``value``s) per key and sliding window.

    Rows are first counted per key and pane (the greatest common divisor of
    size and slide), then each pane count is added to the windows that cover
    the pane.
    """
    panes = _counted(df, keys, bucket_start(ts_col, gcd(size_ms, slide_ms)).alias("__pane"), value=value)
    exploded = panes.withColumn("window_start_ms", F.explode(window_starts(F.col("__pane"), size_ms, slide_ms)))
    return (
        exploded.groupBy(*keys, "window_start_ms")
        .agg(F.sum("__cnt").cast("bigint").alias("cnt"))
        .withColumn("window_end_ms", F.col("window_start_ms") + size_ms)
    )


def sliding_distinct(
    df: DataFrame, keys: list[str], ts_col: str, distinct_col: str, size_ms: int, slide_ms: int
) -> DataFrame:
    """Row count and exact distinct ``distinct_col`` per key and sliding window.

    Rows are reduced to (key, pane, value) with their row count.  A value is
    new in the windows that reach its pane but not its pane before, so each
    window adds up rows and new values, and keeps no list of its values.
    A value has one row per pane, however many rows the input has.
    """
    panes = _counted(df, [*keys, distinct_col], bucket_start(ts_col, gcd(size_ms, slide_ms)).alias("__pane"))
    earlier = F.lag("__pane").over(Window.partitionBy(*keys, distinct_col).orderBy("__pane"))
    starts = F.explode(window_starts(F.col("__pane"), size_ms, slide_ms)).alias("window_start_ms")
    placed = panes.withColumn("__earlier", earlier).select(*keys, starts, "__cnt", "__earlier")
    new = F.col("__earlier").isNull() | (F.col("__earlier") < F.col("window_start_ms"))
    return (
        placed.groupBy(*keys, "window_start_ms")
        .agg(F.sum("__cnt").cast("bigint").alias("pv"), F.count(F.when(new, 1)).alias("uv"))
        .withColumn("window_end_ms", F.col("window_start_ms") + size_ms)
    )


def cumulate_count(
    df: DataFrame, keys: list[str], ts_col: str, period_ms: int, step_ms: int, value: Column | None = None
) -> DataFrame:
    """Counts from a fixed period start to each step end within the period.

    For each key, period ``[P, P + period)`` and step end
    ``E = P + k * step``, counts rows (or non-null ``value``) with
    ``P <= ts < E``.  A row counts toward every later step end of its
    period.  One row per key, P and E for which at least one row of the key
    has ``P <= ts < E``.
    """
    steps = _counted(df, keys, bucket_start(ts_col, period_ms).alias("window_start_ms"), bucket_start(ts_col, step_ms).alias("__step"), value=value)
    # A count holds from the end of its step to the end of the next step that has rows.
    period = Window.partitionBy(*keys, "window_start_ms").orderBy("__step")
    last = F.coalesce(F.lead("__step").over(period), F.col("window_start_ms") + period_ms)
    so_far = steps.withColumn("__last", last).withColumn("cnt", F.sum("__cnt").over(period))
    ends = F.sequence(F.col("__step") + step_ms, F.col("__last"), F.lit(step_ms).cast("bigint"))
    return so_far.select(*keys, "window_start_ms", F.explode(ends).alias("window_end_ms"), "cnt")


def session_windows(
    df: DataFrame,
    keys: list[str],
    ts_col: str,
    gap_ms: int,
    tiebreak: list[str],
    bucket_ms: int = 60_000,
    busy_rows: int = BUSY_ROWS,
) -> DataFrame:
    """Label each row with the start of its session, ``session_start_ms``.

    Sorted by time, a key's session ends where the next row is more than
    ``gap_ms`` later; rows exactly ``gap_ms`` apart stay together.  The
    previous time and the session start are running maxima over rows that are
    dealt out once, and a hot key is spread over time buckets rather than held by one task.
    """
    dealt = in_buckets(df, keys, time_bucket(ts_col, bucket_ms), busy_rows)
    return label_sessions(dealt, ts_col, gap_ms, tiebreak).drop(*DEALT)


def label_sessions(dealt: DataFrame, ts_col: str, gap_ms: int, tiebreak: list[str], before: Sequence[Agg] = ()) -> DataFrame:
    """``session_windows`` for rows from ``in_buckets``.

    Also adds the values of ``before`` over the key's rows that precede each
    row, in this session or an earlier one.
    """
    order = [F.col(ts_col).asc()] + [F.col(c).asc() for c in tiebreak]
    with_prev = running_in_buckets(dealt, order, [Agg("__prev_ts", "max", F.col(ts_col)), *before], exclusive=True)
    opens = F.col("__prev_ts").isNull() | (F.col(ts_col) - F.col("__prev_ts") > gap_ms)
    starts = with_prev.withColumn("__start", F.when(opens, F.col(ts_col)))
    labelled = running_in_buckets(starts, order, [Agg("session_start_ms", "max", F.col("__start"))])
    return labelled.drop("__prev_ts", "__start")
