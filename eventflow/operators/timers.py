"""Timers and keyed counters replayed on bounded input.

With a bounded input every timer eventually fires, so a timer's output is
a function of the rows that armed it; counters that fire on every n-th row
are running counts.  Only the periodic report, where each timer depends on
when the previous one fired, needs sequential per-key logic.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.operators.prefix import Agg, running


def follow_up_timers(df: DataFrame, key: str, time_col: str, delay_ms: int) -> DataFrame:
    """One timer per key and fire time ``time + delay``, with how many rows armed it."""
    return (
        df.groupBy(key, (F.col(time_col) + delay_ms).alias("fire_ms"))
        .agg(F.count(F.lit(1)).alias("armed"))
    )


def every_nth(
    df: DataFrame, key: str, order: list[Column], bucket: Column, n: int, extra: list[Agg] | None = None
) -> DataFrame:
    """Rows whose running position ``n`` within the key is a multiple of ``n``."""
    aggs = [Agg("n", "count", F.lit(1))] + (extra or [])
    numbered = running(df, [key], order, bucket, aggs)
    return numbered.where(F.col("n") % n == 0)


def _scan_timers(delay_ms: int):
    # Rows arrive sorted by (key, run, ts), one row per distinct time with
    # its row count and the key's rows before the run ("base").  Within a
    # run the first row arms a timer at ts + delay; the first row after the
    # timer reports the count so far and arms the next one.  Each batch is
    # cut into (key, run) segments with numpy, and each segment is walked
    # from timer to timer with a binary search, so the work per batch grows
    # with the number of timers, not of rows.  One pending timer and one
    # count are carried across batches.
    def run(batches):
        cur = None  # (key, run) of the segment still open
        timer = None
        cum = 0
        for pdf in batches:
            if not len(pdf):
                continue
            keys = pdf["key"].to_numpy(dtype=object)
            runs = pdf["run"].to_numpy(dtype=np.int64)
            ts = pdf["ts"].to_numpy(dtype=np.int64)
            totals = np.cumsum(pdf["rows"].to_numpy(dtype=np.int64))
            bases = pdf["base"].to_numpy(dtype=np.int64)
            change = np.ones(len(pdf), dtype=bool)
            change[1:] = (keys[1:] != keys[:-1]) | (runs[1:] != runs[:-1])
            starts = np.flatnonzero(change)
            ends = np.append(starts[1:], len(pdf))
            out_k, out_t, out_p = [], [], []
            for a, b in zip(starts, ends):
                seg = (keys[a], int(runs[a]))
                before = totals[a - 1] if a > 0 else 0
                if seg != cur:
                    if cur is not None and timer is not None:
                        out_k.append(cur[0]); out_t.append(timer); out_p.append(cum)
                    cur, timer, cum = seg, None, int(bases[a])
                offset = cum - int(before)  # count before the segment, less the batch prefix
                pos = a
                while pos < b:
                    if timer is None:
                        timer = int(ts[pos]) + delay_ms
                    nxt = a + int(np.searchsorted(ts[a:b], timer, side="right"))
                    if nxt < b:
                        out_k.append(seg[0]); out_t.append(timer)
                        out_p.append(offset + int(totals[nxt - 1]) if nxt > 0 else offset)
                        timer = None
                        pos = nxt
                    else:
                        pos = b
                cum = offset + int(totals[b - 1])
            if out_k:
                yield pd.DataFrame({"key": out_k, "timer_ms": out_t, "pv": out_p})
        if cur is not None and timer is not None:
            yield pd.DataFrame({"key": [cur[0]], "timer_ms": [timer], "pv": [cum]})

    return run


def periodic_counts(df: DataFrame, key: str, ts_col: str, delay_ms: int, bucket_ms: int = 600_000) -> DataFrame:
    """Timers armed ``delay_ms`` after a row that finds no timer pending, with
    the key's lifetime row count at each timer.

    A gap longer than the delay between consecutive rows always ends the
    chain of timers, so the chain restarts in each run of rows separated by
    such gaps.  Rows are first reduced to counts per (key, time); each run is
    then walked once in time order by a per-partition scan that keeps one
    timer and one count (``mapInPandas`` over rows hash-partitioned by
    ``(key, run)`` and sorted), and the count starts from the key's rows
    before the run, a two-level running sum.
    """
    per_ts = df.groupBy(key, F.col(ts_col).alias("ts")).agg(F.count(F.lit(1)).alias("rows"))
    order = [F.col("ts").asc()]
    bucket = F.floor(F.col("ts") / bucket_ms)
    with_prev = running(per_ts, [key], order, bucket, [Agg("__prev", "max", F.col("ts")), Agg("__before", "sum", F.col("rows"))], exclusive=True, busy_rows=0)
    starts = with_prev.withColumn(
        "__run_start",
        F.when(F.col("__prev").isNull() | (F.col("ts") - F.col("__prev") > delay_ms), F.col("ts")),
    ).withColumn(
        "__base", F.when(F.col("__run_start").isNotNull(), F.coalesce(F.col("__before"), F.lit(0)))
    )
    runs = running(
        starts, [key], order, bucket,
        [Agg("run", "max", F.col("__run_start")), Agg("__run_base", "max", F.struct(F.col("__run_start"), F.col("__base")))],
        read_once=True,
    ).select(F.col(key).alias("key"), "run", "ts", "rows", F.col("__run_base.__base").alias("base"))
    ordered = runs.repartition("key", "run").sortWithinPartitions("key", "run", "ts")
    out = ordered.mapInPandas(_scan_timers(delay_ms), schema="key string, timer_ms bigint, pv bigint")
    return out.withColumnRenamed("key", key)
