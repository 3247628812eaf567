"""A quality classifier: logistic regression on hashed word n-grams.

Tokens are runs of letters, of digits and of other signs; single tokens and
neighbouring pairs are hashed into a table of fixed size.  The weights are
learnt with follow-the-regularised-leader updates from a bounded sample of
labelled documents and then scored against every document as a sparse dot
product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.shared import in_fold
from eventflow.sources.tables import read_table

TABLE_BITS = 18
#: Labelled documents that training reads at most.
SAMPLE_ROWS = 12_000
#: Scores from here on count as good quality.
THRESHOLD = 0.3
_TOKENS = re.compile(rb"[A-Za-z\x80-\xff]+|[0-9]+|[^A-Za-z0-9\x80-\xff\x20\x09-\x0d]+")


def features(text: bytes | None) -> np.ndarray:
    """Table positions of the n-grams that occur in a text, each once."""
    tokens = np.fromiter(map(xxhash.xxh3_64_intdigest, _TOKENS.findall(text or b"")), np.uint64)
    pairs = tokens[:-1] * np.uint64(0x9E3779B97F4A7C15) + tokens[1:]
    seen = np.zeros(1 << TABLE_BITS, bool)
    for grams in (tokens, pairs):
        seen[(grams >> np.uint64(64 - TABLE_BITS)).astype(np.int64)] = True
    return np.flatnonzero(seen).astype(np.int32)


def logit(weights: np.ndarray, bias: float, positions: np.ndarray) -> float:
    return float(weights[positions].sum()) / max(1, len(positions)) ** 0.5 + bias


def fit(texts: list[bytes | None], labels: list[int], passes: int = 3, alpha: float = 4.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights of the table, followed by the bias."""
    rows = [features(t) for t in texts]
    z, n = np.zeros((1 << TABLE_BITS) + 1), np.zeros((1 << TABLE_BITS) + 1)

    def weight(at: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0.0, (np.sign(z[at]) * l1 - z[at]) / ((1 + np.sqrt(n[at])) / alpha + l2))

    for turn in range(passes):
        for i in np.random.default_rng(turn).permutation(len(rows)):
            at = np.append(rows[i], 1 << TABLE_BITS)
            value = np.full(len(at), 1 / max(1, len(rows[i])) ** 0.5)
            value[-1] = 1.0
            held = weight(at)
            chance = 1 / (1 + np.exp(-np.clip(held @ value, -30, 30)))
            slope = (chance - labels[i]) * value
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / alpha * held
            n[at] += slope * slope
    return weight(np.arange(len(z))).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Learn from at most ``sample_rows`` labelled documents outside fold 0, drawn by a hash of their ids.

    Without any labelled document all weights are 0 and every score is 0.5.
    """
    marked = labels.where("quality IN (0, 1)").where(~in_fold("doc_id", 0)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    picked = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "text", "quality")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [r for b in batches for r in zip(b.column("doc_id").to_pylist(), b.column("text").cast(pa.binary()).to_pylist(), b.column("quality").to_pylist())]
        held.sort(key=lambda r: (r[0], r[1] or b""))
        found = fit([r[1] for r in held], [r[2] for r in held])
        yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()])], ["weights"])

    learnt = rows.repartition(1).mapInArrow(run, "weights binary").first()
    return np.frombuffer(learnt.weights, np.float32) if learnt else np.zeros((1 << TABLE_BITS) + 1, np.float32)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, score``, one row per row of ``docs``; texts without tokens get the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, bias = shared.value[:-1].astype(np.float64), float(shared.value[-1])
        for batch in batches:
            found = np.array([logit(table, bias, features(t)) for t in batch.column("text").cast(pa.binary()).to_pylist()], np.float64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-found)))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score of every document, whether training could not see its label, and the decision."""
    docs = read_table(spark, base_dir, "documents")
    scored = score(docs, train(docs, read_table(spark, base_dir, "labels")))
    return scored.select(
        "doc_id", in_fold("doc_id", 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
