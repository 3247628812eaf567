"""Importance resampling: draw documents that resemble a target set of texts.

Hashed n-gram counts of the whole corpus and of the target texts give every
bucket a gain, the logarithm of how much likelier its n-grams are in the target.
A document's weight is the sum of the gains of its n-grams.  Adding Gumbel noise
to the weights and taking the highest scores samples documents without
replacement, in proportion to the exponential of their weights.

Texts are handled as UTF-8 bytes: one translation table puts A-Z in lower case
and blanks every ASCII sign that is neither a letter nor a digit, so that
``bytes.split`` yields the words.  The CRC-32 of an n-gram continues that of the
n-gram one word shorter.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.shared import written
from eventflow.sources.tables import read_table

#: Lower case for A-Z; blanks for all ASCII signs but letters and digits.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: Gains and noise are whole thousandths.
UNIT = 1000


def hashed_runs(text: bytes | None, longest: int = 1, step: int = 1 << 20) -> Iterator[tuple[int, list[int]]]:
    """The number of words in each stretch of a text, and the CRC-32 of every run of up to ``longest`` words that ends there.

    Stretches have about ``step`` bytes, so a text of any length needs little memory.
    """
    clean, at, before = (text or b"").translate(WORD_BYTES), 0, []
    while at < len(clean):
        end = clean.find(b" ", at + step)
        end = end if end >= 0 else len(clean)
        words = clean[at:end].split()
        after = [b" " + w for w in before + words]
        runs = list(map(crc32, before + words))
        found = runs[len(before):]
        for n in range(2, longest + 1):
            runs = list(map(crc32, after[n - 1:], runs))
            found += runs[max(0, len(before) - n + 1):]
        yield len(words), found
        before = (before + words)[-(longest - 1):] if longest > 1 else []
        at = end


def bucket_counts(texts: DataFrame, buckets: int, longest: int = 1) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket.

    Every task reduces its texts to one row per bucket before anything is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column("text").cast(pa.binary()):
                for _, found in hashed_runs(text.as_py(), longest):
                    for run_hash, n in Counter(found).items():
                        total[run_hash % buckets] += n
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int32()), pa.array(total.values(), pa.int64())], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Whole thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus."""
    s_all, t_all = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array(
        [math.floor(UNIT * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64
    )


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """``doc_id, n_words, n_features, weight``, one row per row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        for batch in batches:
            rows = np.zeros((batch.num_rows, 3), np.int64)
            for row, text in zip(rows, batch.column("text").cast(pa.binary())):
                for n_words, found in hashed_runs(text.as_py(), longest):
                    row += n_words, len(found), gain[np.array(found, np.int64) % len(gain)].sum()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, rows.T.copy())], ["doc_id", "n_words", "n_features", "weight"]
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long"
    )


def ranked(scored: DataFrame) -> DataFrame:
    """``scored`` with ``place``: 1, 2, 3... by falling ``score``, then rising ``doc_id``.

    A sorted table keeps each row's partition and its position there in one
    number; the sizes of the partitions before it complete the rank.
    """
    in_order = written(
        scored.orderBy(F.desc("score"), F.asc_nulls_last("doc_id")).withColumn("position", F.monotonically_increasing_id()), "ranked"
    ).withColumn("part", F.shiftright("position", 33))
    parts = in_order.groupBy("part").agg(F.count("*").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    place = F.col("before") + F.col("position").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return in_order.join(before, "part").select(*scored.columns, place.alias("place"))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1, buckets: int = 10_000, seed: int = 2024
) -> DataFrame:
    """Weight, score and rank of each document: ``doc_id, n_features, weight, score, rank``.

    Of the documents with at least ``min_words`` words, ``percent`` of a hundred
    are drawn, highest scores first; the others have a null ``rank``.  One row per
    row of ``docs``.  Null texts have no words and weigh 0.  The noise depends on
    ``seed`` and the id alone, so repeated ids get the same noise and reruns agree;
    rows without an id share one value and come last among equals.  Without target texts all
    weights still follow from the smoothed counts.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    drawn_by = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-float(UNIT) * F.log(-F.log((drawn_by.cast("long") + 0.5) / float(1 << 32))))
    scored = written(weigh(docs, gains, longest).withColumn("score", F.col("weight") + noise), "importance")
    long_enough = scored.where(F.col("n_words") >= min_words)
    n_drawn = long_enough.count() * percent // 100
    places = ranked(long_enough).withColumn("rank", F.when(F.col("place") <= n_drawn, F.col("place")))
    result = ["doc_id", "n_features", "weight", "score"]
    return places.select(*result, "rank").unionByName(
        scored.where(F.col("n_words") < min_words).select(*result, F.lit(None).cast("long").alias("rank"))
    )


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, the tenth drawn for its likeness to the benchmark texts being ranked."""
    return resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
