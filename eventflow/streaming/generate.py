"""A repeatable stream of generated clicks.

The ``rate-micro-batch`` source numbers rows without gaps, a fixed number per
micro-batch; each number draws its user and url from the click log's own
domains by hashing, exactly as the batch generator does, so a replay of the
same batches yields the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.plans.generate import dense_index


def generated_click_stream(
    spark: SparkSession,
    log: DataFrame,
    rows_per_batch: int = 1000,
    start_ms: int = 1_772_409_600_000,
    step_ms: int = 1000,
    seed: int = 17,
) -> DataFrame:
    """Stream of ``event_id, user_id, url, ts_ms`` drawn from ``log``'s users and urls."""
    users = dense_index(log, "user_id")
    urls = dense_index(log, "url")
    n_users, n_urls = max(users.count(), 1), max(urls.count(), 1)
    ids = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", rows_per_batch)
        .load()
        .select(F.col("value").alias("event_id"))
    )
    drawn = ids.select(
        "event_id",
        F.pmod(F.xxhash64(F.col("event_id"), F.lit(seed)), F.lit(n_users)).alias("u_idx"),
        F.pmod(F.xxhash64(F.col("event_id"), F.lit(seed + 1)), F.lit(n_urls)).alias("r_idx"),
        (F.lit(start_ms) + F.col("event_id") * step_ms).alias("ts_ms"),
    )
    joined = drawn.join(users.withColumnRenamed("idx", "u_idx"), "u_idx").join(urls.withColumnRenamed("idx", "r_idx"), "r_idx")
    return joined.select("event_id", "user_id", "url", "ts_ms")
