"""Loading the feeds as DataFrames.

Each feed is one Parquet table under a base folder.  Reading through
``spark.read.parquet`` keeps projection and filter pushdown: operators that
use two columns only read two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


CLICK_SCHEMA = "seq BIGINT, user_id STRING, url STRING, ts_ms BIGINT, arrival_ms BIGINT"
LINE_SCHEMA = "line_id BIGINT, source STRING, line STRING"
ORDER_EVENT_SCHEMA = "user_id STRING, order_id STRING, event_type STRING, ts_ms BIGINT"
APP_PAYMENT_SCHEMA = "order_id STRING, channel STRING, ts_ms BIGINT"
PROVIDER_PAYMENT_SCHEMA = "order_id STRING, channel STRING, status STRING, ts_ms BIGINT"
LOGIN_SCHEMA = "seq BIGINT, user_id STRING, ip STRING, event_type STRING, ts_ms BIGINT"
ACTION_SCHEMA = "seq BIGINT, user_id STRING, action STRING, ts_ms BIGINT"
