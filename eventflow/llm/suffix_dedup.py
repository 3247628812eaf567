"""Removing byte strings that already occurred, with a suffix array spread over buckets.

A suffix array of every position would be many times the corpus.  The array
here holds only the suffixes at anchors (see ``rolling``) whose leading gram
occurs more than once; every repeated string is anchored at one of them.

The anchored suffixes are ordered by the code of their leading gram and then by
document.  The anchors of sampled documents give splitters that deal this order
into buckets of similar size, so a gram found in a third of all documents spans
several buckets.  A first pass over the buckets drops grams that occur once.
Each bucket sorts its suffixes by multikey quicksort, eight bytes at a time,
and its prefixes (the bytes before each anchor, read backwards) likewise.  Strings
are equal when both neighbours in these two orders agree far enough.  The
first occurrence in each bucket of a string whose gram touches a bucket's edge
is then compared across buckets.
"""

from __future__ import annotations

import bisect
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.rolling import Hasher, anchors, merged
from eventflow.llm.shared import id_and_text, in_bulk, uniform
from eventflow.sources.tables import read_table

STRING_BYTES = 100
GRAM_BYTES = 20
_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]


def _bucket(bounds: list[tuple[int, int]], gram: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """How many of the sorted ``(gram, doc_id)`` bounds are at most each suffix's key."""
    grams = np.array([g for g, _ in bounds], np.int64)
    low, high = np.searchsorted(grams, gram, "left"), np.searchsorted(grams, gram, "right")
    for i in np.flatnonzero(low != high):
        low[i] = bisect.bisect_right(bounds, (int(gram[i]), int(doc_id[i])))
    return low.astype(np.int32)


def anchored(docs: DataFrame, length: int, gram: int, bounds: list[tuple[int, int]]) -> DataFrame:
    """``bucket, gram, doc_id, place`` for each anchor.

    ``place`` packs the anchor's position and how far before it the first and
    the last string start that it anchors.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            codes = (_CODES[np.frombuffer(t, np.uint8)] for t in _texts(batch))
            for a in anchors(codes, length, gram):
                place = a.at << 32 | (a.at - a.first) << 16 | (a.at - a.last)
                yield pa.RecordBatch.from_arrays(
                    [_bucket(bounds, a.gram, ids[a.doc]), a.gram, ids[a.doc], place], ["bucket", "gram", "doc_id", "place"]
                )

    return docs.mapInArrow(run, "bucket int, gram long, doc_id long, place long")


def splitters(docs: DataFrame, length: int, gram: int, bucket_rows: int) -> list[tuple[int, int]]:
    """Keys that part all anchors into buckets of about ``bucket_rows``, from sampled documents.

    The sample aims at 2,000 documents and holds at most 200,000 anchors.
    """
    n_docs, n_bytes = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    buckets = -(-(2 * n_bytes // (length - gram)) // bucket_rows)
    if buckets < 2:
        return []
    picked = docs.where(uniform(F.lit(3), F.col("doc_id")) * n_docs < 2000)
    keys = sorted(map(tuple, anchored(picked, length, gram, []).select("gram", "doc_id").limit(200_000).collect()))
    return sorted({keys[i * len(keys) // buckets] for i in range(1, buckets)}) if keys else []


def repeated_anchors(found: DataFrame) -> DataFrame:
    """``doc_id, place`` of anchors whose gram occurs again, or may do so in the next bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        held = pa.Table.from_batches(parts)
        buckets, grams = held.column("bucket").to_numpy(), held.column("gram").to_numpy()
        order = np.lexsort((grams, buckets))
        buckets, grams = buckets[order], grams[order]
        new_bucket = np.append(True, buckets[1:] != buckets[:-1])
        same = np.append(False, (grams[1:] == grams[:-1]) & ~new_bucket[1:])
        keep = same | np.append(same[1:], False) | new_bucket | np.append(new_bucket[1:], True)
        for batch in held.select(["doc_id", "place"]).take(np.sort(order[keep])).to_batches(100_000):
            yield batch

    return found.mapInArrow(run, "doc_id long, place long")


def around_anchors(docs: DataFrame, length: int, gram_bytes: int, bounds: list[tuple[int, int]]) -> DataFrame:
    """``bucket, doc_id, place, around``: the bytes around each anchor in ``places``.

    ``around`` is null where equal bytes were met before in the same batch, at
    a smaller id or position: those strings are known to be repeated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[bytes] = set()
            last = None
            rows = zip(batch.column("doc_id").to_pylist(), _texts(batch), batch.column("places"))
            for doc_id, text, places in sorted(rows, key=lambda r: r[:2]):
                if (doc_id, text) == last:
                    continue
                last = doc_id, text
                place = np.unique(places.values.to_numpy())
                around, grams = [], []
                for p in place.tolist():
                    at = p >> 32
                    found = text[at - (p >> 16 & 0xFFFF) : at - (p & 0xFFFF) + length]
                    digest = xxhash.xxh3_128_digest(found, p & 0xFFFFFFFF)
                    grams.append(text[at : at + gram_bytes])
                    around.append(None if digest in seen else found)
                    seen.add(digest)
                ids = np.full(len(place), doc_id)
                yield pa.RecordBatch.from_arrays(
                    [_bucket(bounds, gram_codes(_matrix(grams, gram_bytes)), ids), ids, place, pa.array(around, pa.binary())],
                    ["bucket", "doc_id", "place", "around"],
                )

    return docs.mapInArrow(in_bulk(run), "bucket int, doc_id long, place long, around binary")


def multikey_order(rows: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of a byte matrix within groups, and how many leading bytes each shares with the one before.

    Multikey quicksort on eight-byte digits: rows are parted by one digit, and
    only runs that are still equal go on to the next.
    """
    n, width = rows.shape
    padded = np.zeros((n, -(-width // 8) * 8), np.uint8)
    padded[:, :width] = rows
    digits = padded.view(">u8").astype(np.uint64)
    order = np.argsort(group, kind="stable")
    run = np.cumsum(np.diff(group[order], prepend=group[order[:1]]) != 0)
    for digit in digits.T:
        same = run[1:] == run[:-1]
        open_rows = np.flatnonzero(np.append(same, False) | np.append(False, same))
        if not len(open_rows):
            break
        held = order[open_rows]
        order[open_rows] = held[np.lexsort((digit[held], run[open_rows]))]
        run = np.cumsum(np.append(False, ~same | (digit[order[1:]] != digit[order[:-1]])))
    shared = np.zeros(n, np.int32)
    for at in range(1, n, 1 << 16):
        here, there = rows[order[at : at + (1 << 16)]], rows[order[at - 1 : at - 1 + len(order[at : at + (1 << 16)])]]
        differs = here != there
        shared[at : at + len(here)] = np.where(differs.any(1), differs.argmax(1), width)
    shared[np.flatnonzero(np.diff(group[order], prepend=group[order[:1]]))] = -1
    return order, shared


def _matrix(strings: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(s.ljust(width, b"\0") for s in strings), np.uint8).reshape(-1, width)


def gram_codes(grams: np.ndarray) -> np.ndarray:
    """The hashes that anchors carry, for the rows of a byte matrix."""
    width = grams.shape[1]
    found = [Hasher(_CODES[grams[i : i + 4096].ravel()]).windows(width)[::width] for i in range(0, len(grams), 4096)]
    return np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)


def _ranges(doc_id: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(doc_id), 50_000):
        part = slice(i, i + 50_000)
        yield pa.RecordBatch.from_arrays(
            [doc_id[part], start[part].astype(np.int32), end[part].astype(np.int32), pa.nulls(len(doc_id[part]), pa.binary())],
            ["doc_id", "start", "end", "string"],
        )


def repeats_in_bucket(table: pa.Table, length: int, gram_bytes: int) -> Iterator[pa.RecordBatch]:
    """Ranges of repeated bytes in one bucket, and first occurrences that other buckets may precede."""
    known = table.filter(pa.compute.is_null(table.column("around")))
    ids, place = known.column("doc_id").to_numpy(), known.column("place").to_numpy()
    at = place >> 32
    yield from _ranges(ids, at - (place >> 16 & 0xFFFF), at - (place & 0xFFFF) + length)
    table = table.filter(pa.compute.is_valid(table.column("around"))).sort_by([("doc_id", "ascending"), ("place", "ascending")])
    if not table.num_rows:
        return
    doc_id, place = table.column("doc_id").to_numpy(), table.column("place").to_numpy()
    # A row that occurs again brings the same places; they are no repeats of themselves.
    same = np.flatnonzero((doc_id[1:] == doc_id[:-1]) & (place[1:] == place[:-1])) + 1
    if len(same):
        string = table.column("around")
        again = [i for i in same.tolist() if string[i].as_py() == string[i - 1].as_py()]
        table = table.take(np.delete(np.arange(len(place)), again))
        doc_id, place = table.column("doc_id").to_numpy(), table.column("place").to_numpy()
    at, before, after = place >> 32, place >> 16 & 0xFFFF, place & 0xFFFF
    around, n = table.column("around").to_pylist(), len(at)
    most = length - gram_bytes
    suffixes = _matrix([s[b:] for s, b in zip(around, before.tolist())], length)
    gram = gram_codes(suffixes[:, :gram_bytes])
    onward, shared_on = multikey_order(suffixes, gram)
    backward, shared_back = multikey_order(_matrix([s[:b][::-1] for s, b in zip(around, before.tolist())], max(most, 1)), gram)
    repeated = np.zeros((n, most + 3), np.int8)
    first_in_bucket = np.zeros((n, most + 1), bool)
    edge = (gram == gram.min()) | (gram == gram.max())
    on, back = np.empty(n, np.int64), np.empty(n, np.int64)
    for offset in range(most + 1):
        rows = np.flatnonzero((after <= offset) & (offset <= before))
        on[onward] = np.cumsum(shared_on < length - offset)
        back[backward] = np.cumsum(shared_back < offset)
        _, first = np.unique(on[rows] * (n + 1) + back[rows], return_index=True)
        repeated[rows, offset + 1] = 1
        repeated[rows[first], offset + 1] = 0
        first_in_bucket[rows[first], offset] = edge[rows[first]]
    # A run of repeated strings from offset a down to offset b covers the bytes [at - a, at - b + length).
    row, step = np.nonzero(np.diff(repeated, axis=1))
    low, high = step[0::2], step[1::2] - 1
    start, end = at[row[0::2]] - high, at[row[0::2]] - low + length
    yield from _ranges(doc_id[row[0::2]], start, end)
    row, offset = np.nonzero(first_in_bucket)
    for i in range(0, len(row), 50_000):
        r, o = row[i : i + 50_000], offset[i : i + 50_000]
        strings = [
            xxhash.xxh3_128_digest(around[j][b : b + length]) for j, b in zip(r.tolist(), (before[r] - o).tolist())
        ]
        start = (at[r] - o).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [doc_id[r], start, start + np.int32(length), pa.array(strings, pa.binary())], ["doc_id", "start", "end", "string"])


def sort_buckets(suffixes: DataFrame, length: int, gram_bytes: int) -> DataFrame:
    """``doc_id, start, end, string``: repeated ranges, or with ``string`` set, strings to compare across buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        held = pa.Table.from_batches(parts)
        for bucket in np.unique(held.column("bucket").to_numpy()):
            yield from repeats_in_bucket(held.filter(pa.compute.equal(held.column("bucket"), bucket)), length, gram_bytes)

    return suffixes.mapInArrow(run, "doc_id long, start int, end int, string binary")


def cut(docs: DataFrame, with_text: bool) -> DataFrame:
    """Texts without the bytes in their ``ranges``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(_texts(batch), batch.column("ranges")):
                kept, spans = [text], 0
                if ranges.is_valid:
                    starts, ends = merged(*(ranges.values.field(i).to_numpy() for i in (0, 1)))
                    spans, at, kept = len(starts), 0, []
                    for start, end in zip(starts.tolist(), ends.tolist()):
                        kept.append(text[at:start])
                        at = end
                    kept.append(text[at:])
                rest = b"".join(kept)
                rows.append((len(text), len(text) - len(rest), spans, hashlib.sha256(rest).hexdigest(), rest if with_text else None))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_bytes"],
            )

    out = docs.mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_bytes binary"
    )
    return out if with_text else out.drop("kept_bytes")


def remove_repeated_bytes(
    docs: DataFrame, length: int = STRING_BYTES, gram_bytes: int = GRAM_BYTES, bucket_rows: int = 200_000, with_text: bool = True
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one.
    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` and, if asked
    for, ``kept_bytes`` (a cut may split a character), one row per row of
    ``docs``.  Strings are judged on the input.  Null texts are empty; empty and
    short texts lose nothing.  Rows without an id lose nothing and take nothing
    from others; rows that repeat an id count as one document.
    """
    texts = id_and_text(docs)
    named = texts.where("doc_id IS NOT NULL")
    bounds = splitters(named, length, gram_bytes, bucket_rows)
    found = anchored(named, length, gram_bytes, bounds).repartitionById(len(bounds) + 1, F.col("bucket"))
    places = repeated_anchors(found).groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    around = around_anchors(named.join(places, "doc_id"), length, gram_bytes, bounds)
    buckets = around.repartitionById(len(bounds) + 1, F.col("bucket"))
    ranges = sort_buckets(buckets, length, gram_bytes)
    spread = F.when(F.col("string").isNull(), F.xxhash64("doc_id", "start"))
    ranked = ranges.withColumn("nth", F.rank().over(Window.partitionBy("string", spread).orderBy("doc_id", "start")))
    removed = ranked.where("string IS NULL OR nth > 1").groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    unnamed = texts.where("doc_id IS NULL").withColumn("ranges", F.lit(None).cast(removed.schema["ranges"].dataType))
    return cut(named.join(removed, "doc_id", "left").unionByName(unnamed), with_text)


def repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes of each document that repeat 100-byte strings found earlier, and a digest of the rest."""
    return remove_repeated_bytes(read_table(spark, base_dir, "documents"), with_text=False)
