"""Packing token ids of documents into training sequences of one length.

Every document is encoded and ends with a separator.  Full sequences are cut off
its front; the rest, shorter than a sequence, is packed with the rests of other
documents by first-fit decreasing, in groups drawn at random that each fit one
task.  A tournament tree of the room left in each bin finds the first one that
takes the next piece in logarithmic time.

Bins that would need much padding are emptied again: their pieces form one run
that is cut into full sequences, and what remains of it into sequences whose
lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.shared import written
from eventflow.sources.tables import read_table

SEQUENCE_TOKENS = 1024
#: The id that ends every document.
SEPARATOR = 0
#: How the vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Ids are stored as little-endian unsigned numbers of 32 bits.
ID = np.dtype("<u4")
_PIECE = "doc_id long, doc_tokens long, start long, ids binary"


def read_ranks(path: str | None = None) -> bytes:
    """A byte-level vocabulary as lines of token and rank; by default the 50k one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


@functools.lru_cache(maxsize=2)
def encoder(ranks: bytes) -> tiktoken.Encoding:
    """The encoder; strings of special tokens in a text are ordinary text to it."""
    tokens = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks={base64.b64decode(t): int(r) for t, r in tokens}, special_tokens={})


def encoded_pieces(docs: DataFrame, ranks: bytes, size: int) -> DataFrame:
    """Each document's ids and the separator, cut every ``size`` ids: ``doc_id, doc_tokens, start, ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks).encode_to_numpy
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                ids = [np.append(encode(t.as_py() or "", disallowed_special=()), SEPARATOR).astype(ID) for t in rows.column("text")]
                cuts = [(doc, len(i), start, i[start : start + size].tobytes()) for doc, i in enumerate(ids) for start in range(0, len(i), size)]
                doc, tokens, starts, held = zip(*cuts)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(doc)), *map(pa.array, (tokens, starts, held))], ["doc_id", "doc_tokens", "start", "ids"]
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, _PIECE)


def first_fit_decreasing(lengths: list[int], size: int) -> list[list[int]]:
    """Bins of positions in ``lengths``; each piece, longest first, went to the first bin with room for it."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [size] * (2 * leaves)
    bins: list[list[int]] = []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        length, node = lengths[piece], 1
        while node < leaves:
            node *= 2
            node += room[node] < length
        if node - leaves == len(bins):
            bins.append([])
        bins[node - leaves].append(piece)
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins


def lay_out(lengths: list[int], size: int, most_padding: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of ``(piece, first, last)``: the ids from ``first`` up to ``last`` of a piece."""
    loose: list[tuple[int, int]] = []
    for pieces in first_fit_decreasing(lengths, size):
        used = sum(lengths[p] for p in pieces)
        if size - used <= most_padding or used & (used - 1) == 0:
            yield [(p, 0, lengths[p]) for p in pieces]
        else:
            loose.extend((p, lengths[p]) for p in pieces)
    left, sequence, room = sum(n for _, n in loose), [], 0
    for piece, length in loose:
        at = 0
        while at < length:
            if not room:
                room = size if left >= size else 1 << (left.bit_length() - 1)
            take = min(room, length - at)
            sequence.append((piece, at, at + take))
            at, room, left = at + take, room - take, left - take
            if not room:
                yield sequence
                sequence = []


def pack(
    docs: DataFrame, ranks: bytes, size: int = SEQUENCE_TOKENS, most_padding: int | None = None, group_pieces: int = 8_192
) -> DataFrame:
    """Every piece with its ids and its place: ``doc_id, doc_tokens, start, ids, sequence_id, offset``.

    ``ids`` holds little-endian unsigned numbers of 32 bits, as ``numpy.frombuffer`` reads them.
    ``start`` counts the document's ids before the piece, ``doc_tokens`` all its ids
    with the separator.  A sequence is padded to ``size`` unless its length is a
    power of two, and needs at most ``most_padding`` ids for that (a sixteenth of
    ``size`` if not given).  Null and empty texts consist of the separator
    alone.  Repeated rows are packed like any others, and so are rows without an id.
    Groups hold about ``group_pieces`` pieces at any size of the corpus.
    """
    padding = size // 16 if most_padding is None else most_padding
    cut = written(encoded_pieces(docs, ranks, size).withColumn("piece", F.monotonically_increasing_id()), "pieces")
    rests = cut.where(F.length("ids") < size * ID.itemsize)
    groups = max(1, -(-rests.count() // group_pieces))

    def run(group: pa.Table) -> pa.Table:
        rows = group.sort_by("piece")
        ids = [np.frombuffer(i.as_py(), ID) for i in rows.column("ids")]
        number = rows.column("piece").to_numpy()
        places, held = [], []
        for sequence in lay_out([len(i) for i in ids], size, padding):
            sequence_id, offset = number[sequence[0][0]] * size + sequence[0][1], 0
            for piece, first, last in sequence:
                places.append((piece, first, sequence_id, offset))
                held.append(ids[piece][first:last].tobytes())
                offset += last - first
        piece, first, sequence_id, offset = np.array(places, np.int64).T
        kept = rows.select(["doc_id", "doc_tokens", "start"]).take(pa.array(piece))
        return pa.table({
            "doc_id": kept.column("doc_id"), "doc_tokens": kept.column("doc_tokens"), "start": pa.array(kept.column("start").to_numpy() + first),
            "ids": pa.array(held, pa.binary()), "sequence_id": sequence_id, "offset": offset,
        })

    packed = rests.groupBy(F.pmod(F.xxhash64("piece"), F.lit(groups)).alias("group")).applyInArrow(
        run, f"{_PIECE}, sequence_id long, offset long"
    )
    full = cut.where(F.length("ids") == size * ID.itemsize)
    return packed.unionByName(
        full.select("doc_id", "doc_tokens", "start", "ids", (F.col("piece") * size).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    )


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the ids of every document lie in the packed sequences, with their checksums."""
    return pack(read_table(spark, base_dir, "documents"), read_ranks()).select(
        "doc_id", "start", (F.length("ids") / ID.itemsize).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )
