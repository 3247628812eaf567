"""Per-row event-time watermarks on a live stream.

Spark moves a stream's watermark once per micro-batch.  The jobs here need
the watermark each *row* met on arrival: the largest event time of all
earlier rows, less the allowed disorder, less 1 ms.  Inside
``foreachBatch`` that is the larger of two values: the high-water mark of
earlier batches (a one-row-per-batch table) and the running maximum over
earlier rows of the same batch (a two-level running aggregate in arrival
order).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.operators.prefix import Agg, running
from eventflow.streaming.batches import high_water_mark, write_for_batch


@dataclass(frozen=True)
class BatchWatermarks:
    rows: DataFrame  # the batch with ``watermark_ms`` per row
    before: int | None  # watermark when the batch started
    after: int | None  # watermark when the batch ended


def annotate(
    batch: DataFrame,
    batch_id: int,
    state_path: str,
    ts_col: str,
    order: list[Column],
    bucket: Column,
    delay_ms: int,
) -> BatchWatermarks:
    """Add ``watermark_ms`` to every row of a micro-batch and record its high-water mark."""
    spark = batch.sparkSession
    prior = high_water_mark(spark, state_path, batch_id)
    seen = running(batch, [], order, bucket, [Agg("__before", "max", F.col(ts_col))], exclusive=True)
    best = F.greatest(F.lit(prior).cast("bigint"), F.col("__before")) if prior is not None else F.col("__before")
    rows = seen.withColumn("watermark_ms", best - (delay_ms + 1)).drop("__before")
    batch_max = batch.agg(F.max(ts_col).alias("max_ts"))
    write_for_batch(batch_max, state_path, batch_id)
    new_max = batch_max.first()["max_ts"]
    after_hwm = max(v for v in (prior, new_max) if v is not None) if (prior is not None or new_max is not None) else None
    before = None if prior is None else prior - delay_ms - 1
    after = None if after_hwm is None else after_hwm - delay_ms - 1
    return BatchWatermarks(rows, before, after)
