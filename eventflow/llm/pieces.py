"""Encoding texts as SentencePiece ids, and decoding them.

An Aho-Corasick automaton over the vocabulary finds every piece that ends at
each position; a single Viterbi pass keeps the most likely way to reach it.
Vocabularies built from merges store ranks instead of log-probabilities; a
piece's likelihood then follows from its rank by Zipf's law.
No piece continues past a space or a line break, so texts are encoded
word by word and each worker remembers the words it has met.  Characters
without a piece become their UTF-8 bytes, and so does the sign that stands for
a space inside pieces, so decoding gives back every text exactly.
"""

from __future__ import annotations

import functools
import math
import os
import re
from array import array
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.sources.tables import read_table

SPACE = "▁"
_UNITS = re.compile(r" *[^ \n]+|\n| +")


class _Known(dict):
    """Units and their ids, as 32-bit numbers in bytes; unknown units are encoded when they are looked up."""

    def __init__(self, best_path: Callable[[str], array], remembered: int):
        super().__init__()
        self.best_path, self.remembered = best_path, remembered

    def __missing__(self, unit: str) -> bytes:
        ids = self.best_path(unit).tobytes()
        if len(unit) < 64:
            if len(self) >= self.remembered:
                self.clear()
            self[unit] = ids
        return ids


class PieceModel:
    """A vocabulary with scores, read from a serialized SentencePiece model with byte pieces."""

    def __init__(self, serialized: bytes, remembered: int = 500_000):
        model = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        self.automaton = ahocorasick.Automaton()
        self.bytes_of, self.byte_ids, lowest = [], [0] * 256, 0.0
        size = model.get_piece_size()
        scores = [model.get_score(i) for i in range(size)]
        if all(s == round(s) for s in scores):
            scores = [-math.log((min(-s, size) + 2.7) * math.log(size)) for s in scores]
        for i in range(size):
            piece = model.id_to_piece(i)
            self.bytes_of.append(b"" if model.is_control(i) or model.is_unknown(i) else piece.replace(SPACE, " ").encode())
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                self.bytes_of[i], self.byte_ids[value] = bytes([value]), i
            elif self.bytes_of[i]:
                if "\n" in piece or SPACE in piece.lstrip(SPACE):
                    raise ValueError(f"piece {i} continues past a word")
                lowest = min(lowest, scores[i])
                self.automaton.add_word(piece.replace(SPACE, " "), (i, len(piece), scores[i]))
        self.automaton.make_automaton()
        self.unknown = lowest - 10.0
        self.lengths = [len(b.decode(errors="replace")) for b in self.bytes_of] + [1]
        self.known = _Known(self.best_path, remembered)

    def best_path(self, unit: str) -> array:
        """Ids of the best-scoring pieces; of equal scores the longest last piece wins.

        At each position the automaton reports the longest piece that ends there
        first, then the shorter ones along its output links.
        """
        n, unknown = len(unit), self.unknown
        best = [0.0] * (n + 1) if n < 10_000 else array("d", bytes(8 * n + 8))
        last_piece = array("i", [-1]) * (n + 1)
        at = 0
        for last, (piece, length, score) in self.automaton.iter(unit):
            while at <= last:
                at += 1
                best[at] = best[at - 1] + unknown
            reached = best[at - length] + score
            if reached > best[at]:
                best[at], last_piece[at] = reached, piece
        ids, at = array("i"), n
        while at:
            piece = last_piece[at]
            if piece >= 0:
                ids.append(piece)
            else:
                ids.extend(self.byte_ids[b] for b in reversed(unit[at - 1].encode()))
            at -= self.lengths[piece]
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """Ids of a text as 32-bit numbers; like the vocabulary's own library, one space is put before it."""
        return b"".join(map(self.known.__getitem__, _UNITS.findall(" " + text))) if text else b""

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode(errors="replace")[1:]


@functools.lru_cache(maxsize=2)
def _model(serialized: bytes) -> PieceModel:
    return PieceModel(serialized)


def encode(docs: DataFrame, serialized: bytes) -> DataFrame:
    """``doc_id, piece_ids``, one row per row of ``docs``; null texts have null ids, empty ones no ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(serialized)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                found = [None if t is None else np.frombuffer(model.encode(t), np.int32) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.list_(pa.int32()))], ["doc_id", "piece_ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, piece_ids array<int>")


def decode(encoded: DataFrame, serialized: bytes) -> DataFrame:
    """``doc_id, piece_ids, text``: the texts that the ids stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(serialized)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                texts = [model.decode(ids.values.to_numpy().tolist()) if ids.is_valid else None for ids in part.column("piece_ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "piece_ids", "text"])

    return encoded.select("doc_id", "piece_ids").mapInArrow(run, "doc_id long, piece_ids array<int>, text string")


def read_model(path: str | None = None) -> bytes:
    """A serialized model; by default the 32,000-piece one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode_and_decode(docs: DataFrame, serialized: bytes) -> DataFrame:
    """``doc_id, n_pieces, piece_ids, text``, the text being decoded from the ids."""
    return decode(encode(docs, serialized), serialized).select(
        "doc_id", F.coalesce(F.size("piece_ids"), F.lit(0)).cast("long").alias("n_pieces"), "piece_ids", "text"
    )


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as piece ids, with the text decoded from them."""
    return encode_and_decode(read_table(spark, base_dir, "documents"), read_model())
