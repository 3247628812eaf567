"""Sharding, mixing, scoring, encoding and embeddings on small tables."""

from __future__ import annotations

import itertools
import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventflow.llm import embedding_dedup, mixing, pieces, quality, sharding


def test_shards_are_even_and_gapless(odd_docs, no_docs):
    got = sharding.shard_by_size(odd_docs, n_shards=4).collect()
    assert len(got) == odd_docs.count()
    sizes, slots = Counter(), {}
    for r in got:
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in got)
    assert sharding.shard_by_size(no_docs).collect() == []


def test_pairs_beside_a_hot_text_share_a_shard(spark):
    rows = [(i, f"pair {i // 2} of some words") for i in range(4000)] + [(i, "one text with very many copies") for i in range(4000, 7000)]
    got = sharding.shard_by_size(spark.createDataFrame(rows, "doc_id long, text string"), n_shards=4, ranges_per_shard=16).collect()
    shard, sizes = {r.doc_id: r.shard for r in got}, Counter()
    for r in got:
        sizes[r.shard] += r.size
    assert len(shard) == 7000 and all(shard[i] == shard[i + 1] for i in range(0, 4000, 2))
    assert max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values()) / 4


def _targets(sizes, weights=(3, 1, 2)):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, free, left = {}, set(names), 1.5 * sum(sizes.values())
    while True:
        rate = left / sum(weight[s] for s in free)
        full = {s for s in free if rate * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: rate * weight[s] for s in free}
        for s in full:
            target[s] = 2 * sizes[s]
            left -= 2 * sizes[s]
        free -= full


def test_mix_meets_targets(odd_docs, no_docs):
    got = mixing.mix(odd_docs).collect()
    assert len(got) == odd_docs.count()
    sizes, taken = Counter(), Counter()
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        assert 0 <= r.copies <= 2
    for source, target in _targets(sizes).items():
        assert all(math.isclose(r.target, target) for r in got if r.source == source)
        assert abs(taken[source] - target) <= max(r["size"] for r in got if r.source == source)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(odd_docs.repartition(5)).collect()))
    assert mixing.mix(no_docs).collect() == []


def test_documents_without_words_keep_the_limit(spark):
    rows = [(i, "some words" if i % 2 else None, "ab"[i % 4 // 2]) for i in range(400)] + [(400, " ", "c")]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), share=2.0).collect()
    assert len(got) == 401 and {r.copies for r in got if r.source != "c"} == {2}
    assert [r.copies for r in got if r.source == "c"] == [0]


def test_quality_learns_from_visible_labels(spark, no_docs):
    rows = [(i, ("good plain words here " if i % 2 else "bad ### words $$$ ") * (i % 7 + 1), i % 2) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    weights = quality.train(labelled.drop("quality"), labelled.select("doc_id", "quality"))
    got = {r.doc_id: r.score for r in quality.score(labelled, weights).collect()}
    assert all((got[i] >= 0.5) == bool(label) for i, _, label in rows)
    flipped = labelled.select("doc_id", F.when(quality.in_fold("doc_id", 0), 1 - F.col("quality")).otherwise(F.col("quality")).alias("quality"))
    assert np.array_equal(weights, quality.train(labelled.drop("quality"), flipped))
    assert quality.score(no_docs, weights).collect() == []
    assert quality.train(no_docs, no_docs.select("doc_id", F.lit(1).alias("quality"))).any() == np.False_


@pytest.fixture(scope="module")
def vocabulary():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return pieces.read_model()


def test_pieces_round_trip(odd_docs, no_docs, vocabulary):
    want = Counter((r.doc_id, r.text) for r in odd_docs.collect())
    assert Counter((r.doc_id, r.text) for r in pieces.encode_and_decode(odd_docs, vocabulary).collect()) == want
    assert pieces.encode_and_decode(no_docs, vocabulary).collect() == []


def test_pieces_take_the_best_path(vocabulary):
    model = pieces.PieceModel(vocabulary)
    score = {p: s for p, (_, _, s) in model.automaton.items()}
    for word in (" the", " tokens", "antible", " qzx"):
        cuts = (c for n in range(len(word)) for c in itertools.combinations(range(1, len(word)), n))
        parts = ([word[a:b] for a, b in zip((0, *c), (*c, len(word)))] for c in cuts)
        best = max(sum(score[p] for p in ps) for ps in parts if all(p in score for p in ps))
        assert math.isclose(sum(score[model.bytes_of[i].decode()] for i in model.best_path(word)), best)


@pytest.mark.parametrize("block_rows", [4_000, 7])
def test_similar_vectors(spark, block_rows):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((6, 16))
    vectors = [(base[i % 6] + 0.12 * rng.standard_normal(16)).astype(np.float32).tolist() for i in range(90)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(90, vectors[0], 0), (91, vectors[0], None), (92, None, 0), (93, [0.0] * 16, 0),
            (94, [float("nan")] * 16, 0), (95, [None] * 16, 0), (96, [], 0), (97, [1.0], 0), (98, [1e30] * 16, 0), (None, vectors[0], 0)]
    got = embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), block_rows=block_rows).collect()
    assert len(got) == len(rows)
    links = {i: set() for i in range(99)}
    for (i, a, la), (j, b, lb) in itertools.permutations(rows[:91], 2):
        a, b = np.array(a, float), np.array(b, float)
        if la == lb and a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.98:
            links[i].add(j)
    root = {i: i for i in links}
    for _ in links:
        root = {i: min(root[j] for j in links[i] | {i}) for i in links}
    found = {r.vec_id: r for r in got if r.vec_id is not None}
    assert sum(found[i].n_links for i in links) >= 0.9 * sum(map(len, links.values())) > 0
    assert all(found[i].n_links <= len(links[i]) and found[i].component_id >= root[i] for i in links)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_chain_of_similar_vectors_is_one_group():
    zeros = np.zeros(5, np.int32)
    for turns in itertools.permutations(range(5)):
        vectors = pa.array([[math.cos(0.15 * t), math.sin(0.15 * t)] for t in turns], pa.list_(pa.float32()))
        same = {c: zeros for c in ("table", "mine", "low", "high")}
        block = pa.table({"embedding": vectors, "code": np.zeros(5, np.int64), "copies": np.ones(5, np.int64), **same})
        links, root = embedding_dedup._linked(block, 0.98)
        assert links.tolist() == [1 if t in (0, 4) else 2 for t in turns]
        assert root.tolist() == [0] * 5
