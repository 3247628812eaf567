"""Splitting a corpus into shards of nearly equal size by sampled splitters.

Documents are ordered by a hash of their text and then by id, so equal texts
lie together.  A sample drawn in proportion to document size gives quantile
boundaries that cut this order into many ranges of similar size.  A range
that is still overfull is subdivided: by id where copies of one text fill it, and by
text otherwise, so that smaller groups of equal texts stay together.  Exact range sizes, summed along the order, then place every document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.shared import uniform, written
from eventflow.sources.tables import read_table


def _range_of(key: str, steps: list[int]) -> Column:
    """How many of the sorted ``splitters`` are at most ``key``, by binary search."""
    return F.aggregate(
        F.array(*[F.lit(s) for s in steps]), F.lit(0),
        lambda at, step: at + F.when(F.get("splitters", at + step - 1) <= F.col(key), step).otherwise(0),
    )


def shard_by_size(
    docs: DataFrame, n_shards: int = 16, ranges_per_shard: int = 64, sample_rows: int = 200_000, group_share: float = 0.01
) -> DataFrame:
    """Place documents into ``n_shards`` shards whose sizes in bytes are nearly equal.

    Returns ``doc_id, size, text_crc32, shard, slot``, one row per row of
    ``docs``; ``slot`` counts from 0 without gaps within a shard.  ``size`` is
    the UTF-8 length plus 1, a null text being empty.  Equal texts share a
    shard as long as together they hold at most ``group_share`` of it; larger
    groups are split.  Rows without an id are placed like any other.
    An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = written(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"),
    ), "sized")
    total = F.broadcast(rows.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("total")))

    depth = (n_shards * ranges_per_shard).bit_length()
    n_splitters = (1 << depth) - 1
    picked = rows.crossJoin(total).where(uniform(F.col("text_key"), F.col("doc_id")) * F.col("total") < F.col("size") * sample_rows)
    quantiles = [i / (n_splitters + 1) for i in range(1, n_splitters + 1)]
    splitters = picked.agg(F.percentile_approx("text_key", quantiles, 20_000).alias("splitters"))
    ranged = rows.crossJoin(F.broadcast(splitters)).withColumn(
        "range", _range_of("text_key", [1 << i for i in range(depth - 1, -1, -1)])
    ).drop("splitters")

    fill = F.col("total") / (n_shards * ranges_per_shard)
    sizes = ranged.groupBy("range").agg(F.sum("size").alias("range_size")).crossJoin(total)
    parts = sizes.select("range", F.ceil(F.col("range_size") / (2 * fill)).cast("int").alias("parts"))
    # Fewer than n_shards / group_share texts can be this large.
    large = ranged.groupBy("text_key").agg(F.sum("size").alias("group_size")).crossJoin(total).where(
        F.col("group_size") * n_shards > F.col("total") * group_share
    ).select("text_key", F.lit(True).alias("large"))
    dealt_by = F.when(F.col("large"), F.xxhash64("doc_id", "size")).otherwise(F.xxhash64("text_key"))
    pieces = written(ranged.join(F.broadcast(parts), "range").join(F.broadcast(large), "text_key", "left").withColumn(
        "part", F.when(F.col("parts") > 1, F.pmod(dealt_by, F.col("parts"))).otherwise(0)
    ).drop("parts", "large"), "ranged")

    piece = ["range", "part"]
    held = pieces.groupBy(*piece).agg(F.sum("size").alias("piece_size"))
    offsets = held.select(*piece, (F.sum("piece_size").over(Window.orderBy(*piece)) - F.col("piece_size")).alias("before"))
    order = Window.partitionBy(*piece).orderBy("text_key", "doc_id", "size")
    group = Window.partitionBy(*piece, "text_key")
    running = pieces.withColumn("until", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "group_size", F.sum("size").over(group)
    ).withColumn("group_until", F.max("until").over(group))
    middle = F.when(
        F.col("group_size") * n_shards <= F.col("total") * group_share, F.col("group_until") - F.col("group_size") / 2
    ).otherwise(F.col("until") - F.col("size") / 2)
    placed = running.join(F.broadcast(offsets), piece).crossJoin(total).withColumn(
        "shard", F.least(F.lit(n_shards - 1), F.floor((F.col("before") + middle) * n_shards / F.col("total")).cast("int"))
    ).withColumn("nth", F.row_number().over(Window.partitionBy(*piece, "shard").orderBy("text_key", "doc_id", "size")))
    placed = written(placed.select("doc_id", "size", "text_crc32", *piece, "shard", "nth"), "placed")
    counts = placed.groupBy("shard", *piece).agg(F.count("*").alias("n"))
    starts = counts.select(
        "shard", *piece, (F.sum("n").over(Window.partitionBy("shard").orderBy(*piece)) - F.col("n")).alias("start")
    )
    return placed.join(F.broadcast(starts), ["shard", *piece]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("nth") - 1).alias("slot")
    )


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    placed = shard_by_size(read_table(spark, base_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
