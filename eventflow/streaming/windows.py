"""Windowed aggregates on streams with Spark's own watermark.

These are the standard streaming forms of the windowed counts: Spark keeps
partial aggregates per window in its state store, moves the watermark once
per micro-batch and, in append mode, writes each window once after the
watermark has passed its end.  Rows older than the watermark when their
batch starts are dropped.  (For a per-row lateness rule, see
``eventflow.streaming.exact_watermark``.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _event_time(df: DataFrame, ts_col: str, delay: str) -> DataFrame:
    return df.withColumn("event_time", F.timestamp_millis(ts_col)).withWatermark("event_time", delay)


def window_counts(
    stream: DataFrame,
    keys: list[str],
    ts_col: str,
    size: str,
    slide: str | None = None,
    delay: str = "2 seconds",
    aggs: list[Column] | None = None,
) -> DataFrame:
    """Counts (or caller aggregates) per key and tumbling or sliding event-time window.

    Output columns: ``keys``, ``window_start_ms``, ``window_end_ms`` and the
    aggregates (default ``cnt``).
    """
    timed = _event_time(stream, ts_col, delay)
    win = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    out = timed.groupBy(win.alias("w"), *keys).agg(*(aggs or [F.count(F.lit(1)).alias("cnt")]))
    return out.select(
        *keys,
        F.unix_millis(F.col("w.start")).alias("window_start_ms"),
        F.unix_millis(F.col("w.end")).alias("window_end_ms"),
        *[c for c in out.columns if c not in keys and c != "w"],
    )


def session_counts(stream: DataFrame, keys: list[str], ts_col: str, gap: str, delay: str = "2 seconds") -> DataFrame:
    """Rows per key and session (a gap longer than ``gap`` ends a session)."""
    timed = _event_time(stream, ts_col, delay)
    out = timed.groupBy(F.session_window("event_time", gap).alias("s"), *keys).agg(F.count(F.lit(1)).alias("cnt"))
    return out.select(
        *keys,
        F.unix_millis(F.col("s.start")).alias("session_start_ms"),
        F.unix_millis(F.col("s.end")).alias("session_end_ms"),
        "cnt",
    )


def distinct_visitors(stream: DataFrame, ts_col: str, user_col: str, size: str, delay: str = "2 seconds") -> DataFrame:
    """Exact distinct users per tumbling window, as two chained aggregates
    (streams reject a distinct count in one step)."""
    timed = _event_time(stream, ts_col, delay)
    per_user = timed.groupBy(F.window("event_time", size).alias("w"), user_col).agg(F.count(F.lit(1)).alias("n"))
    per_window = per_user.groupBy("w").agg(F.count(F.lit(1)).alias("uv"))
    return per_window.select(
        F.unix_millis(F.col("w.start")).alias("window_start_ms"), F.unix_millis(F.col("w.end")).alias("window_end_ms"), "uv"
    )
