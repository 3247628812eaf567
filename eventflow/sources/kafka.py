"""Topics of string messages (Kafka), batch and streaming.

Needs the Spark Kafka connector on the classpath; without it Spark raises a
clear "data source not found" error at ``load``/``save`` time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(
    spark: SparkSession, servers: str, topic: str, streaming: bool = True, starting_offsets: str = "latest"
) -> DataFrame:
    """Message values of ``topic`` as strings, with partition and offset."""
    reader = spark.readStream if streaming else spark.read
    raw = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(F.col("value").cast("string").alias("value"), "partition", "offset")


def write_topic(df: DataFrame, servers: str, topic: str, value_col: str = "value") -> None:
    """Publish ``value_col`` as message values with no key (batch)."""
    (
        df.select(F.col(value_col).cast("string").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def stream_to_topic(df: DataFrame, servers: str, topic: str, checkpoint: str, value_col: str = "value"):
    """Publish a stream's ``value_col`` with no key; at-least-once across restarts."""
    return (
        df.select(F.col(value_col).cast("string").alias("value"))
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )
