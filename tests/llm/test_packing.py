"""Packed sequences hold every id of every document once."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Row
from tokenizers import Tokenizer

from eventflow.llm import packing


@pytest.fixture(scope="module")
def ranks():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return packing.read_ranks()


def _ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [e.ids + [0] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("size, group_pieces", [(1024, 8192), (64, 10)])
def test_every_id_lies_in_one_piece(odd_docs, ranks, size, group_pieces):
    rows = odd_docs.select("doc_id", "text").collect()
    want = Counter((r.doc_id, tuple(ids)) for r, ids in zip(rows, _ids([r.text for r in rows])))
    got = [Row(**{**r.asDict(), "ids": np.frombuffer(r.ids, "<u4").tolist()})
           for r in packing.pack(odd_docs, ranks, size=size, group_pieces=group_pieces).collect()]
    sequences, docs = defaultdict(list), defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append(r)
        docs[r.doc_id].append(r)
    padding = 0
    for held in sequences.values():
        held.sort(key=lambda r: r.offset)
        ends = np.cumsum([len(r.ids) for r in held]).tolist()
        assert [r.offset for r in held] == [0, *ends[:-1]] and ends[-1] <= size
        padding += 0 if ends[-1] & (ends[-1] - 1) == 0 else size - ends[-1]
    assert padding <= 0.06 * sum(len(r.ids) for r in got)
    once = {i for i, n in Counter(r.doc_id for r in rows).items() if n == 1}
    for i in once:
        pieces = sorted(docs[i], key=lambda r: r.start)
        ids = [x for r in pieces for x in r.ids]
        assert want[i, tuple(ids)] == 1 and {r.doc_tokens for r in pieces} == {len(ids)}
        assert [r.start for r in pieces] == [0, *np.cumsum([len(r.ids) for r in pieces]).tolist()[:-1]]
    assert sum(len(r.ids) for r in got) == sum(len(ids) * n for (_, ids), n in want.items())


def test_folder_of_documents(odd_docs, no_docs, ranks, spark, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = odd_docs.collect()
    want = {r.doc_id: ids for r, ids in zip(rows, _ids([r.text for r in rows]))}
    got = packing.packed_documents(spark, str(tmp_path)).collect()
    for r in got:
        ids = np.array(want[r.doc_id][r.start : r.start + r.length], "<u4")
        assert r.doc_id is None or (len(ids), zlib.crc32(ids.tobytes()), len(want[r.doc_id])) == (r.length, r.ids_crc32, r.doc_tokens)
    assert packing.pack(no_docs, ranks).collect() == []


def test_first_fit_decreasing_equals_a_plain_search():
    rng = random.Random(3)
    for n in (0, 1, 2, 5, 64, 300):
        lengths = [rng.randrange(1, 101) for _ in range(n)]
        bins = []
        for i in sorted(range(n), key=lambda i: -lengths[i]):
            fits = next((b for b in bins if sum(lengths[j] for j in b) + lengths[i] <= 100), None)
            if fits is None:
                bins.append(fits := [])
            fits.append(i)
        assert packing.first_fit_decreasing(lengths, 100) == bins


def test_both_vocabulary_files_give_the_same_ids(ranks):
    rng = random.Random(8)
    signs = "ab Z'sre\n\t  09é漢😀 \u0085\x1c|<>."
    texts = ["".join(rng.choices(signs, k=rng.randrange(40))) for _ in range(3000)] + ["<|endoftext|>"]
    assert [[*packing.encoder(ranks).encode_ordinary(t), 0] for t in texts] == _ids(texts)
