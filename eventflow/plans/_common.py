"""Shared table access and orders for the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.prefix import time_bucket
from eventflow.sources.tables import read_table

# Arrival order of the click log, and the bucket width used to split
# running aggregates along it.
ARRIVAL = ("arrival_ms", "seq")
ARRIVAL_BUCKET_MS = 60_000
EVENT_BUCKET_MS = 60_000


def clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "click_log")


def arrival_order() -> list[Column]:
    return [F.col(c).asc() for c in ARRIVAL]


def arrival_bucket() -> Column:
    return time_bucket("arrival_ms", ARRIVAL_BUCKET_MS)
