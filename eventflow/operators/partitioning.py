"""Explicit placement of rows: by key, evenly, or by a caller's number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def partition_by_key(df: DataFrame, n: int, key: str) -> DataFrame:
    """Hash-partition into ``n`` partitions so equal keys (and all nulls) share one.

    Adds ``part``, the partition each row lives in.  Tasks sort their rows by key
    before they hand them over: equal keys side by side compress well, and
    ``n`` partitions may each hold much of a large table.
    """
    return df.sortWithinPartitions(key).repartition(n, F.col(key)).withColumn("part", F.spark_partition_id())


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Spread rows round-robin over ``n`` partitions regardless of key.

    Each source task deals its rows out in turn, so partition sizes differ
    by at most one row per source task and a hot key cannot fill one
    partition.  Spark sorts a task's rows before dealing them
    (``spark.sql.execution.sortBeforeRepartition``), so a retried task
    places every row where its first attempt did.
    """
    return df.repartition(n).withColumn("part", F.spark_partition_id())


def partition_custom(df: DataFrame, n: int, part_expr: Column) -> DataFrame:
    """Place each row in the partition ``part_expr`` names (0 <= value < n).

    ``repartitionById`` uses the value as the partition number itself,
    without rehashing it.
    """
    placed = df.withColumn("__part", part_expr.cast("int"))
    if hasattr(placed, "repartitionById"):
        out = placed.repartitionById(n, F.col("__part"))
    else:
        out = placed.repartition(n, F.col("__part"))
    return out.withColumn("part", F.spark_partition_id()).drop("__part")
