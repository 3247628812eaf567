"""From raw documents to training tokens: classify, deduplicate, mix and encode.

Each stage takes the documents that the stage before it kept.  ``run`` writes
every stage's result to the shared folder before the next one reads it.

Documents without an id are judged like all others.  While a stage runs, they
carry a key made from their columns, which lies above all ids, so a copy that
has an id stays in preference.  Rows equal in every column are one document:
a stage keeps or drops them together.  Null texts count as empty ones, and an
empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm import exact_dedup, mixing, pieces, quality, simhash
from eventflow.llm.shared import written
from eventflow.sources.tables import read_table


#: Keys of documents without an id start here; ids lie below.
NO_ID = 1 << 62


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key in ``doc_id`` where that is null."""
    own = F.xxhash64(*[F.col(c) for c in docs.columns]).bitwiseAND(F.lit(NO_ID - 1)) + F.lit(NO_ID)
    return docs.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), own))


def _unkeyed(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``docs``, and no id where there was none."""
    given = F.when(F.col("doc_id") < NO_ID, F.col("doc_id")).cast(docs.schema["doc_id"].dataType)
    return rows.withColumn("doc_id", given).select(*docs.columns)


def _only(docs: DataFrame, rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose key in ``rows`` is in ``kept``."""
    return _unkeyed(rows.join(kept.select("doc_id").distinct(), "doc_id", "left_semi"), docs)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below its threshold."""
    weights = quality.train(docs, read_table(spark, sf_dir, "labels"))
    rows = _keyed(docs)
    return _only(docs, rows, quality.score(rows, weights).where(F.col("score") >= quality.THRESHOLD))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    rows = _keyed(docs)
    return _only(docs, rows, exact_dedup.find_copies(rows).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar fingerprints."""
    rows = _keyed(docs)
    return _only(docs, rows, simhash.near_duplicates(rows).where("doc_id = component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources meet their target weights."""
    rows = _keyed(docs)
    mixed = mixing.mix(rows, mixing.quality_weights(spark, sf_dir)).where("copies > 0")
    taken = mixed.groupBy("doc_id").agg(F.max("copies").alias("__copies"))
    return _unkeyed(rows.join(taken, "doc_id").withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))), docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, with the text they decode to."""
    return pieces.encode_and_decode(docs, pieces.read_model())


STAGES = [
    ("quality classifier", keep_good),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
