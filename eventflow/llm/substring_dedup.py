"""Removing passages that earlier documents already hold, by level-wise doubling.

The first level looks at short grams, one or a few for each window.  Grams that
occur in one document only are gone, and with them all windows around them; the
others are extended to twice their length and looked at again, until they are as
long as the window or none survives.  Survivors come in runs that share a gram.
A run whose whole passage starts in an earlier document is settled at once; what
is left is extended window by window and compared.

All comparisons go through grouped counts and joins on 64-bit hashes.  A passage
found in a third of all documents is summed up before the shuffle, and its rows
are not sent to one task to learn the outcome.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.rolling import Hasher, anchors, merged
from eventflow.llm.shared import id_and_text, in_bulk, join_groups, written
from eventflow.sources.tables import read_table

WINDOW_WORDS = 50
#: Grams of the first level have at least this many words, if the window allows.
SHORTEST_GRAM = 12


def _words(text: bytes | None) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, (text or b"").split()), np.uint64)


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def levels(window: int, shortest: int = SHORTEST_GRAM) -> list[int]:
    """Gram lengths that double, the last time to ``window``, which is left out: 13 and 25 for 50."""
    lengths = [(window + 1) // 2]
    while lengths[0] // 2 >= shortest:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def gram_runs(docs: DataFrame, window: int, lengths: list[int]) -> DataFrame:
    """``gram0, gram1, ..., passage, doc_id, first, last`` for each run of windows that share grams of all ``lengths``."""
    grams = [f"gram{i}" for i in range(len(lengths))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for a in anchors(map(_words, _texts(batch)), window, lengths[0], lengths[1:]):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (a.gram, *a.longer, a.passage, ids[a.doc], a.first.astype(np.int32), a.last.astype(np.int32))],
                    [*grams, "passage", "doc_id", "first", "last"],
                )

    return docs.mapInArrow(run, "".join(f"{g} long, " for g in grams) + "passage long, doc_id long, first int, last int")


def full_windows(docs: DataFrame, window: int) -> DataFrame:
    """Last level: ``window_hash, doc_id, start`` for each window in the ``runs`` of a document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, runs in zip(batch.column("doc_id").to_pylist(), _texts(batch), batch.column("runs")):
                words = _words(text)
                first, last = (runs.values.field(i).to_numpy() for i in (0, 1))
                for base in range(0, len(words), 1 << 19):
                    hasher = Hasher(words[base : base + (1 << 19) + window - 1])
                    inside = [np.arange(max(a, base), min(b + 1, base + (1 << 19))) for a, b in zip(first, last)]
                    starts = np.concatenate(inside) - base
                    yield pa.RecordBatch.from_arrays(
                        [hasher.ranges(starts, starts + window).view(np.int64), np.full(len(starts), doc_id),
                         (starts + base).astype(np.int32)],
                        ["window_hash", "doc_id", "start"],
                    )

    return docs.mapInArrow(in_bulk(run), "window_hash long, doc_id long, start int")


def cut(docs: DataFrame, window: int, with_text: bool) -> DataFrame:
    """Texts without the words that the ``runs`` of repeated windows cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, digests, kept_texts = [], [], [], []
            for text, runs in zip(_texts(batch), batch.column("runs")):
                words = (text or b"").split()
                n_words.append(len(words))
                kept = words
                if runs.is_valid:
                    first, last = (runs.values.field(i).to_numpy() for i in (0, 1))
                    kept, at = [], 0
                    for start, end in zip(*merged(first, last + window)):
                        kept += words[at:start]
                        at = end
                    kept += words[at:]
                joined = b" ".join(kept)
                n_removed.append(len(words) - len(kept))
                digests.append(hashlib.sha256(joined).hexdigest())
                kept_texts.append(joined.decode() if with_text else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(digests, pa.string()), pa.array(kept_texts, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
            )

    out = docs.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")
    return out if with_text else out.drop("kept_text")


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, with_text: bool = True) -> DataFrame:
    """Remove every word covered by ``window`` words that also start in a document with a smaller id.

    Returns ``doc_id, n_words, n_removed, kept_sha256`` and, if asked for,
    ``kept_text`` (kept words joined by single spaces), one row per row of
    ``docs``.  Windows are judged on the input.  Null, empty and short texts
    lose nothing.  Rows without an id lose nothing and take nothing from
    others; rows that repeat an id count as one document.
    """
    texts = id_and_text(docs)
    named = texts.where("doc_id IS NOT NULL")
    lengths = levels(window)
    runs = written(gram_runs(named, window, lengths), "gram-runs")
    for gram in (f"gram{i}" for i in range(len(lengths))):
        repeated = runs.groupBy(gram).agg(
            F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
            (F.min("passage") != F.max("passage")).alias("varied"),
        ).where("low < high").select(gram, "n", "varied")
        runs = written(join_groups(runs.drop("varied"), written(repeated, "repeated-grams"), gram).drop(gram), "repeated-runs")
    holders = runs.groupBy("passage").agg(F.count("*").alias("n"), F.min("doc_id").alias("holder"))
    judged = join_groups(runs, written(holders, "passages"), "passage")
    settled = judged.where("holder < doc_id").select("doc_id", "first", "last")
    open_runs = judged.where("holder = doc_id AND varied").groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    windows = written(full_windows(named.join(open_runs, "doc_id"), window), "windows")
    earliest = windows.groupBy("window_hash").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("holder"), F.max("doc_id").alias("high")
    ).where("holder < high").drop("high")
    found = join_groups(windows, written(earliest, "repeated-windows"), "window_hash").where("holder < doc_id").select(
        "doc_id", F.col("start").alias("first"), F.col("start").alias("last")
    )
    removed = settled.unionByName(found).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    unnamed = texts.where("doc_id IS NULL").withColumn("runs", F.lit(None).cast(removed.schema["runs"].dataType))
    return cut(named.join(removed, "doc_id", "left").unionByName(unnamed), window, with_text)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that repeat 50-word passages of earlier documents, and a digest of the rest."""
    return remove_repeats(read_table(spark, base_dir, "documents"), with_text=False)
