"""Near-duplicate documents by SimHash fingerprints, found through a Golay code.

The binary Golay code maps every 23-bit word to its one nearest codeword.  If two
64-bit fingerprints differ in at most three bits, one of four segments of 16
bits is equal in both, and of the two halves of the other 48 bits one differs in
one bit or none.  So each fingerprint is filed under every segment, joined with the
codewords nearest to a half and to all its one-bit neighbours, which are one
codeword or six; two similar fingerprints then share a key, and one of them is
filed there by its own nearest codeword.  Fingerprints that share keys are
compared in full.

Equal fingerprints are one row from the start.  A key shared by many is dealt
into blocks that are compared two at a time, and each block pair reports a
spanning forest of its links, never all pairs.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.components import connected
from eventflow.llm.shared import written
from eventflow.sources.tables import read_table

#: Generator polynomial of the binary Golay code of length 23.
GOLAY = 0b110001110101
#: Bits of a codeword and of the segments that must be equal.
WORD, SEGMENT = 23, 16


def fingerprint(text: bytes | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash over ``shingle``-word sequences of the text with A-Z in lower case; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    n = max(1, len(words) - shingle + 1)
    hash_of = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (hash_of(joined[a : b - 1], seed) for a, b in zip([0, *ends], ends[shingle - 1 :] or ends[-1:])), "<u8", n
    )
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, fp`` for each row; ``fp`` is the fingerprint's 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in batch.column("text").cast(pa.binary()).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, fp long")


@functools.cache
def _leaders() -> np.ndarray:
    """For each syndrome, the pattern of at most three errors that causes it."""
    bits = [1 << i for i in range(23)]
    patterns = np.array([0, *bits, *(a | b for a in bits for b in bits if a < b),
                         *(a | b | c for a in bits for b in bits if a < b for c in bits if b < c)])
    leaders = np.zeros(1 << 11, np.int64)
    leaders[_syndromes(patterns)] = patterns
    return leaders


def _syndromes(words: np.ndarray) -> np.ndarray:
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GOLAY << (bit - 11), 0)
    return rest


def codeword(words: np.ndarray) -> np.ndarray:
    """The 12-bit index of the nearest codeword to each 23-bit word."""
    return (words ^ _leaders()[_syndromes(words)]) >> 11


@functools.cache
def _changes() -> np.ndarray:
    """For each syndrome, how the codeword's index changes if one bit of the word flips: 0 and up to five others, -1 filling up."""
    leaders, syndromes = _leaders(), np.arange(1 << 11)
    changes, held = np.full((1 << 11, 6), -1), np.ones(1 << 11, np.int64)
    changes[:, 0] = 0
    for bit in 1 << np.arange(WORD):
        other = (leaders ^ bit ^ leaders[syndromes ^ _syndromes(bit)]) >> 11
        new = np.flatnonzero((changes != other[:, None]).all(1))
        changes[new, held[new]] = other[new]
        held[new] += 1
    return changes


def keys_of(fps: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys of unsigned fingerprints, the position of the fingerprint for each, and whether its own nearest codeword made it."""
    for segment in range(0, 64, SEGMENT):
        at = np.uint64(segment)
        below = fps & np.uint64((1 << segment) - 1)
        rest = (fps >> at >> np.uint64(SEGMENT) << at | below).astype(np.int64)
        equal = (fps >> at).astype(np.int64) & ((1 << SEGMENT) - 1)
        for half in (0, 1):
            words = rest >> 24 * half & ((1 << WORD) - 1)
            changes = _changes()[_syndromes(words)]
            row, nth = np.nonzero(changes >= 0)
            place = (segment // SEGMENT * 2 + half << SEGMENT) + equal[row]
            yield (place << 12) + (codeword(words)[row] ^ changes[row, nth]), row, nth == 0


def filed(unique: DataFrame) -> DataFrame:
    """``key, fp, own``: the keys of each fingerprint; ``own`` marks keys made of its own nearest codeword."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column("fp").to_numpy()
            for keys, row, own in keys_of(fps.view(np.uint64)):
                yield pa.RecordBatch.from_arrays([keys, fps[row], own.astype(np.int32)], ["key", "fp", "own"])

    return unique.mapInArrow(run, "key long, fp long, own int")


def _forest(fps: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all fingerprints of one key which differ in at most ``bits`` bits."""
    left = np.unique(fps)
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            here = queue.pop()
            near = np.bitwise_count(left ^ here) <= bits
            if near.any():
                found = left[near]
                yield np.full(len(found), here), found
                queue.extend(found)
                left = left[~near]


def links_within(keyed: DataFrame, bits: int) -> DataFrame:
    """``a, b``: linked fingerprints among those that share a key and a block pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        held = pa.Table.from_batches(parts)
        bucket, fp = held.column("bucket").to_numpy(), held.column("fp").to_numpy().view(np.uint64)
        order = np.lexsort((fp, bucket))
        bucket, fp = bucket[order], fp[order]
        starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        sizes = np.diff(starts, append=len(bucket))
        found = []
        two = starts[sizes == 2]
        near = two[np.bitwise_count(fp[two] ^ fp[two + 1]) <= bits]
        found.append((fp[near], fp[near + 1]))
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            found.extend(_forest(fp[start : start + size], bits))
        a, b = (np.concatenate([f[i] for f in found]).view(np.int64) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([a, b], ["a", "b"])

    return keyed.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 3, block_rows: int = 20_000) -> DataFrame:
    """Fingerprint and group of each document: ``doc_id, fingerprint, component_id``.

    Documents are linked when their fingerprints differ in at most ``bits``
    (up to 3) bits; ``component_id`` is the smallest ``doc_id`` reachable over
    links.  One row per row of ``docs``.  Texts without words, null ones
    included, have fingerprint zero and are linked like any other.  Rows
    without an id join groups but never name them.
    """
    if not 0 <= bits <= 3:
        raise ValueError("the code finds fingerprints that differ in at most 3 bits")
    prints = written(fingerprints(docs, shingle), "fingerprints")
    keys = written(filed(prints.select("fp").distinct()), "fingerprint-keys")
    shared = keys.groupBy("key").agg(F.count("*").alias("n"), F.sum("own").alias("own")).where("n > 1 AND own > 0")
    blocks = F.ceil(F.col("n") / block_rows).cast("int")
    mine = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    dealt = keys.join(shared.select("key", blocks.alias("blocks")), "key").select(
        "key", "fp", mine.alias("mine"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    )
    bucket = F.xxhash64("key", F.least("mine", "other"), F.greatest("mine", "other"))
    links = links_within(dealt.select(bucket.alias("bucket"), "fp").repartition("bucket"), bits)
    roots = connected(links)
    of_print = prints.groupBy("fp").agg(F.min("doc_id").alias("doc_id")).join(
        roots.withColumnRenamed("node", "fp"), "fp", "left"
    ).withColumn("root", F.coalesce("root", "fp"))
    named = of_print.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = of_print.join(named, "root").select("fp", "component_id")
    return prints.join(groups, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with their fingerprints and near-duplicate groups."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
