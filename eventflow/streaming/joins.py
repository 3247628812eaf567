"""Stream-stream joins with Spark's watermarks.

Both sides carry an event-time column with a watermark, and the join
condition bounds how far apart matching rows can be in event time.  From
that bound Spark derives when a buffered row can no longer find a partner
and drops it from the join state, so state stays proportional to the rows
of the last few seconds rather than to the whole history.

Spark's first watermark is the epoch, so rows with event times before 1970
count as late and are not joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.functions.time import bucket_start


def _timed(df: DataFrame, ts_col: str, name: str, delay: str) -> DataFrame:
    return df.withColumn(name, F.timestamp_millis(ts_col)).withWatermark(name, delay)


def interval_join(
    left: DataFrame, right: DataFrame, key: str, ts_left: str, ts_right: str, lower_ms: int, upper_ms: int,
    delay: str = "10 seconds",
) -> DataFrame:
    """Rows with equal ``key`` and ``ts_left + lower <= ts_right <= ts_left + upper``."""
    l = _timed(left, ts_left, "__lt", delay).alias("l")
    r = _timed(right, ts_right, "__rt", delay).withColumnRenamed(key, "__rkey").alias("r")
    cond = (
        (F.col(f"l.{key}") == F.col("r.__rkey"))
        & (F.col("r.__rt") >= F.col("l.__lt") + F.expr(f"INTERVAL {lower_ms} MILLISECONDS"))
        & (F.col("r.__rt") <= F.col("l.__lt") + F.expr(f"INTERVAL {upper_ms} MILLISECONDS"))
    )
    return l.join(r, cond, "inner").drop("__lt", "__rt", "__rkey")


def window_join(
    left: DataFrame, right: DataFrame, key: str, ts_left: str, ts_right: str, size_ms: int, delay: str = "10 seconds"
) -> DataFrame:
    """Rows with equal ``key`` in the same tumbling window of ``size_ms``.

    Equal windows imply the two times are less than one window apart, which
    is the time bound the join state is evicted by.
    """
    l = _timed(left.withColumn("window_start_ms", bucket_start(ts_left, size_ms)), ts_left, "__lt", delay).alias("l")
    r = _timed(right.withColumn("__rws", bucket_start(ts_right, size_ms)), ts_right, "__rt", delay)
    r = r.withColumnRenamed(key, "__rkey").alias("r")
    cond = (
        (F.col(f"l.{key}") == F.col("r.__rkey"))
        & (F.col("l.window_start_ms") == F.col("r.__rws"))
        & (F.col("r.__rt") > F.col("l.__lt") - F.expr(f"INTERVAL {size_ms} MILLISECONDS"))
        & (F.col("r.__rt") < F.col("l.__lt") + F.expr(f"INTERVAL {size_ms} MILLISECONDS"))
    )
    return l.join(r, cond, "inner").drop("__lt", "__rt", "__rkey", "__rws")
