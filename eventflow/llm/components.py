"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.shared import written


def connected(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """The smallest node that each linked node reaches: ``node, root``.

    ``links`` has two long columns ``a`` and ``b``.  Each round points every
    node's neighbours at the smallest node among them, first for the larger
    neighbours and then for the smaller ones, which leaves stars around the
    roots after a number of rounds that grows with the logarithm of the
    longest path.  A node's neighbours are never gathered in one place.
    """
    edges = written(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    state = None
    for _ in range(max_rounds):
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.where("root > node").join(low, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        large = large.where("node != root").distinct()
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(low, "node").select(F.col("root").alias("node"), F.col("low").alias("root")).unionByName(
            low.select("node", F.col("low").alias("root"))
        )
        edges = written(small.where("node != root").distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == state:
            return edges
        state = now
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
