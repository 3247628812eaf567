"""Watermarks and late data, replayed exactly from an arrival order.

A stream's event-time watermark after some rows have arrived is the largest
event time seen so far, less the allowed disorder ``d``, less one
millisecond.  Given an explicit arrival order, the watermark each row met on
arrival is a running maximum over all rows before it: a global two-level
running aggregate, bucketed by arrival time so no task holds the whole feed.

From that per-row watermark follow the lateness audits, the window late
classes of allowed lateness and the late-row side output, all repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions.time import bucket_start
from eventflow.operators.prefix import Agg, running, time_bucket


def with_watermark_ms(
    df: DataFrame,
    ts_col: str = "ts_ms",
    delay_ms: int = 2000,
    arrival_cols: tuple[str, ...] = ("arrival_ms", "seq"),
    bucket_ms: int = 60_000,
    out_col: str = "watermark_ms",
) -> DataFrame:
    """Add the watermark each row met on arrival.

    ``max(ts of rows arriving strictly before) - delay - 1``; null when no
    earlier row has a time.  The first arrival column must be epoch
    milliseconds (it defines the buckets).
    """
    order = [F.col(c).asc() for c in arrival_cols]
    bucket = time_bucket(arrival_cols[0], bucket_ms)
    seen = running(df, [], order, bucket, [Agg("__max_before", "max", F.col(ts_col))], exclusive=True)
    return seen.withColumn(out_col, F.col("__max_before") - (delay_ms + 1)).drop("__max_before")


def flag_late(df: DataFrame, ts_col: str = "ts_ms", watermark_col: str = "watermark_ms") -> DataFrame:
    """``is_late``: ts at or behind the watermark; false with no watermark; null with no ts."""
    late = (
        F.when(F.col(ts_col).isNull(), F.lit(None).cast("boolean"))
        .when(F.col(watermark_col).isNull(), F.lit(False))
        .otherwise(F.col(ts_col) <= F.col(watermark_col))
    )
    return df.withColumn("is_late", late)


def classify_window_lateness(
    df: DataFrame, ts_col: str, size_ms: int, lateness_ms: int, watermark_col: str = "watermark_ms"
) -> DataFrame:
    """Add the tumbling window and ``late_class`` of each row.

    ``on_time`` when the watermark is below ``end - 1``, ``accepted`` when
    it is below ``end - 1 + lateness``, else ``too_late``.  A null
    watermark counts as minus infinity.
    """
    start = bucket_start(ts_col, size_ms)
    end = start + size_ms
    wm = F.col(watermark_col)
    cls = (
        F.when(wm.isNull() | (wm < end - 1), F.lit("on_time"))
        .when(wm < end - 1 + lateness_ms, F.lit("accepted"))
        .otherwise(F.lit("too_late"))
    )
    return df.withColumn("window_start_ms", start).withColumn("window_end_ms", end).withColumn("late_class", cls)


def late_window_counts(
    classified: DataFrame, key: str, arrival_cols: tuple[str, ...] = ("arrival_ms", "seq")
) -> DataFrame:
    """Emissions of a window count with allowed lateness.

    Per key and window: emission 1 is ``on_time`` with the number of on-time
    rows, when there are any; then every accepted late row, in arrival
    order, adds a ``late_update`` with the count so far.  The watermark
    never decreases along arrival, so all on-time rows of a window arrive
    before its accepted late rows.
    """
    grp = [key, "window_start_ms", "window_end_ms"]
    counts = classified.where("late_class != 'too_late'").groupBy(*grp).agg(
        F.count_if(F.col("late_class") == "on_time").alias("__on"),
        F.count_if(F.col("late_class") == "accepted").alias("__late"),
    )
    # The count after k late rows is the on-time count plus k; k = 0 is the first result.
    first = F.when(F.col("__on") > 0, 0).otherwise(1).cast("bigint")
    late = counts.withColumn("__first", first).where("__first <= __late").withColumn(
        "__k", F.explode(F.sequence("__first", "__late"))
    )
    return late.select(
        *grp,
        (F.col("__k") - F.col("__first") + 1).cast("int").alias("emission"),
        F.when(F.col("__k") == 0, "on_time").otherwise("late_update").alias("kind"),
        (F.col("__on") + F.col("__k")).alias("cnt"),
    )
