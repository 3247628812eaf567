"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a target number of words.  Whole passes over a source come
first; the fraction that remains is drawn by Efraimidis-Spirakis sampling:
every document gets an exponential key divided by its quality weight, and
documents are taken in key order until their words fill the budget.

Keys are sorted in two levels.  Word totals of a few thousand key ranges per
source show in which range the budget ends; documents of lower ranges are all
taken, and only that one range is sorted.  Each range has its own row in the plan,
so no task sorts or joins a whole source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.shared import uniform, written
from eventflow.sources.tables import read_table

#: Weights of the sources in code point order, repeated as needed.
SOURCE_WEIGHTS = (3, 1, 2)


def source_targets(sized: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target words per source: ``source, source_size, target``.

    Together the sources get ``share`` times all words, dealt by weight.  No
    source gets over ``most`` times its size; what it can't take goes to the
    others by weight.  All uncapped sources end with one rate per unit of
    weight, so ordering sources by the rate at which each is full gives that
    rate from running sums.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_rate = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))))
    ).withColumn("room", F.col("source_size") * F.lit(most)).withColumn("full_at", F.col("room") / F.col("weight"))
    before = by_rate.rowsBetween(Window.unboundedPreceding, -1)
    rated = sources.withColumn(
        "rate",
        (F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("room").over(before), F.lit(0.0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))),
    )
    rated = rated.withColumn("nth", F.when(F.col("rate") <= F.col("full_at"), F.row_number().over(by_rate)))
    level = F.min_by("rate", "nth").over(everything)
    return rated.select(
        "source", "source_size", F.coalesce(F.least("room", level * F.col("weight")), F.col("room")).alias("target")
    )


def mix(docs: DataFrame, quality: DataFrame | None = None, key_ranges: int = 4096, seed: int = 17, **targets) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, copies``.

    ``size`` counts words, 0 for a null text.  ``quality`` may give a positive
    ``weight`` per ``doc_id``; others weigh 1.  Documents without an id, without
    a source or without words take part like any other; a null source is a
    source of its own, and a source without any words is not taken.  Results depend on the rows alone, so reruns agree.
    An empty table gives an empty result.
    """
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"))
    if quality is None:
        sized = sized.withColumn("weight", F.lit(1.0))
    else:
        one_each = quality.groupBy("doc_id").agg(F.max("weight").cast("double").alias("weight"))
        sized = sized.join(one_each, "doc_id", "left").withColumn("weight", F.coalesce("weight", F.lit(1.0)))
    key = -F.log(uniform(F.lit(seed), F.col("doc_id"), F.col("source"), F.col("size"))) / F.col("weight")
    sized = written(sized.withColumn("key", key).withColumn(
        "range", F.floor((1 - F.exp(-F.col("key"))) * key_ranges).cast("int")
    ), "mix-sizes")

    targets_of = written(source_targets(sized, **targets).withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    ).withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size")), "mix-targets")
    same_source = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    totals = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size")).withColumn(
        "before", F.sum("range_size").over(Window.partitionBy("source").orderBy("range")) - F.col("range_size")
    )
    needed = F.col("before") < F.col("budget")
    whole_source = Window.partitionBy("source")
    plan = totals.alias("r").join(targets_of.alias("t"), same_source("r", "t")).select("t.*", "range", "before").select(
        "*", F.coalesce(F.max(F.when(needed, F.col("range"))).over(whole_source), F.lit(-1)).alias("last_range"),
        F.coalesce(F.max(F.when(needed, F.col("before"))).over(whole_source), F.lit(0)).alias("filled"),
    )
    dealt = sized.alias("d").join(plan.alias("p"), same_source("d", "p") & (F.col("d.range") == F.col("p.range"))).select(
        "d.*", "p.source_size", "p.target", "p.epochs", "p.budget", "p.last_range", "p.filled"
    )
    result = ["doc_id", "source", "size", "source_size", "target"]
    clear = dealt.where("range != last_range").select(
        *result, (F.col("epochs") + (F.col("range") < F.col("last_range")).cast("int")).alias("copies")
    )
    in_order = Window.partitionBy("source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    edge = dealt.where("range = last_range").withColumn("until", F.col("filled") + F.sum("size").over(in_order)).select(
        *result, (F.col("epochs") + (F.col("until") - F.col("size") / 2 < F.col("budget")).cast("int")).alias("copies")
    )
    return clear.unionByName(edge)


def quality_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents labelled good weigh four times as much as those labelled bad; unlabelled ones lie between."""
    return read_table(spark, base_dir, "labels").select(
        "doc_id", F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5).otherwise(1.0).alias("weight")
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix takes from each document, with its source's size and target."""
    mixed = mix(read_table(spark, base_dir, "documents"), quality_weights(spark, base_dir))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")
