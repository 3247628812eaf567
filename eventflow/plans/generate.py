"""Repeatable synthetic clicks drawn from the click log's own domains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.prefix import Agg, running
from eventflow.plans._common import clicks


def dense_index(values: DataFrame, col: str, buckets: int = 1024) -> DataFrame:
    """Number the distinct values 0..k-1, by hash bucket and then in string order, without a global sort task."""
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    bucket = F.pmod(F.xxhash64(col), F.lit(buckets))
    numbered = running(distinct, [], [F.col(col).asc()], bucket, [Agg("idx", "count", F.lit(1))])
    return numbered.withColumn("idx", F.col("idx") - 1)


def generate_clicks(
    spark: SparkSession,
    base_dir: str,
    n: int | None = None,
    start_ms: int = 1_772_409_600_000,
    step_ms: int = 1000,
    seed: int = 17,
) -> DataFrame:
    """``n`` clicks (default: as many as the log holds) with users and urls
    drawn uniformly from the log's distinct values.

    Row ``event_id`` draws its user and url from hashes of its own id, so
    the same parameters give the same rows however many tasks run.
    """
    log = clicks(spark, base_dir)
    users = dense_index(log, "user_id")
    urls = dense_index(log, "url")
    n_users, n_urls = users.count(), urls.count()
    rows = n if n is not None else log.count()
    ids = spark.range(rows).withColumnRenamed("id", "event_id")
    drawn = ids.select(
        "event_id",
        F.pmod(F.xxhash64(F.col("event_id"), F.lit(seed)), F.lit(max(n_users, 1))).alias("u_idx"),
        F.pmod(F.xxhash64(F.col("event_id"), F.lit(seed + 1)), F.lit(max(n_urls, 1))).alias("r_idx"),
        (F.lit(start_ms) + F.col("event_id") * step_ms).alias("ts_ms"),
    )
    joined = drawn.join(users.withColumnRenamed("idx", "u_idx"), "u_idx").join(urls.withColumnRenamed("idx", "r_idx"), "r_idx")
    return joined.select("event_id", "user_id", "url", "ts_ms")
