"""Per-micro-batch storage helpers for ``foreachBatch`` jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_for_batch(df: DataFrame, path: str, batch_id: int, partition_cols: tuple[str, ...] = ()) -> None:
    """Write ``df`` as micro-batch ``batch_id``'s output under ``path``.

    The rows go straight into this batch's folder (``batch_id=N``): as a
    partition column, the number would have Spark sort them by it first.  A
    replayed batch overwrites its own earlier attempt and nothing else.
    """
    writer = df.write.mode("overwrite")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str | None = None, before: int | None = None) -> DataFrame | None:
    """Read what earlier micro-batches wrote (``batch_id < before``); None if nothing yet."""
    try:
        reader = spark.read.schema(schema + ", batch_id bigint") if schema else spark.read
        df = reader.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    return df.where(F.col("batch_id") < before) if before is not None else df


def high_water_mark(spark: SparkSession, path: str, batch_id: int) -> int | None:
    """Largest event time of all micro-batches before ``batch_id`` (one scalar)."""
    prior = read_batches(spark, path, "max_ts bigint", before=batch_id)
    if prior is None:
        return None
    return prior.agg(F.max("max_ts")).first()[0]
