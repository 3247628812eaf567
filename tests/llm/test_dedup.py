"""Deduplication against brute force on whole texts."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from eventflow.llm import exact_dedup, simhash, substring_dedup, suffix_dedup
from eventflow.llm.shared import join_groups


def _bytes(text):
    return (text or "").encode()


def test_exact_copies(docs, corpus):
    groups = defaultdict(list)
    for row in corpus:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "")].append(row[0])
    want = {i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    for bucket_rows in (1_000_000, 2):
        got = exact_dedup.find_copies(docs, bucket_rows=bucket_rows, max_depth=6).collect()
        assert len(got) == len(corpus)
        assert {r.doc_id: tuple(r)[1:] for r in got} == want


@pytest.mark.parametrize("window", [50, 7, 120])
def test_repeated_words(docs, corpus, window):
    first = {}
    for i, text, *_ in corpus:
        words = _bytes(text).split()
        for k in range(len(words) - window + 1):
            passage = tuple(words[k : k + window])
            first[passage] = min(first.get(passage, i), i)
    got = {r.doc_id: r for r in substring_dedup.remove_repeats(docs, window).collect()}
    assert len(got) == len(corpus)
    for i, text, *_ in corpus:
        words = _bytes(text).split()
        gone = {k + j for k in range(len(words) - window + 1) if first[tuple(words[k : k + window])] < i for j in range(window)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_text) == (len(words), len(gone), kept.decode())
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_grams_double_up_to_the_window():
    assert substring_dedup.levels(50) == [13, 25]
    assert substring_dedup.levels(200) == [13, 25, 50, 100]
    assert substring_dedup.levels(3) == [2]


def test_hot_keys_join_like_others(spark):
    rows = spark.createDataFrame([(i % 7 if i % 3 else 0, i) for i in range(300)], "k long, v long")
    groups = rows.where("k != 5").groupBy("k").agg(F.count("*").alias("n"), F.min("v").alias("low"))
    want = sorted(map(tuple, rows.join(groups.drop("n"), "k").collect()))
    for most in (1, 5, 1000):
        assert sorted(map(tuple, join_groups(rows, groups, "k", most).collect())) == want


@pytest.mark.parametrize("bucket_rows", [200_000, 300])
def test_repeated_bytes(docs, corpus, bucket_rows):
    got = {r.doc_id: r for r in suffix_dedup.remove_repeated_bytes(docs, bucket_rows=bucket_rows).collect()}
    assert len(got) == len(corpus)
    seen = set()
    for i, text in sorted((r[0], _bytes(r[1])) for r in corpus):
        gone = bytearray(len(text))
        for k in range(len(text) - 99):
            if text[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(text[k : k + 100])
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(b and not a for a, b in zip(b"\0" + gone, gone))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept_bytes)) == (len(text), sum(gone), spans, kept)


@pytest.mark.parametrize("batch_rows", [10_000, 1])
def test_repeated_rows_lose_no_more_bytes(spark, docs, batch_rows):
    once = {r.doc_id: r.n_removed for r in suffix_dedup.remove_repeated_bytes(docs).collect()}
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        twice = suffix_dedup.remove_repeated_bytes(docs.unionByName(docs)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert len(twice) == 2 * len(once)
    assert all(r.n_removed == once[r.doc_id] for r in twice)


def _fingerprint(text):
    words = _bytes(text).lower().split()
    grams = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("block_rows", [20_000, 2])
def test_similar_fingerprints(docs, corpus, block_rows):
    prints = {r[0]: _fingerprint(r[1]) for r in corpus}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs, block_rows=block_rows).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


@pytest.mark.parametrize("find", [
    exact_dedup.find_copies, substring_dedup.remove_repeats, suffix_dedup.remove_repeated_bytes, simhash.near_duplicates,
])
def test_odd_and_empty_tables(odd_docs, no_docs, find):
    got = find(odd_docs).collect()
    assert len(got) == odd_docs.count()
    assert find(no_docs).collect() == []
    for r in got:
        if r.doc_id is None and "n_removed" in r:
            assert r.n_removed == 0


def test_fingerprints_three_bits_apart_share_a_key():
    rng = np.random.default_rng(0)
    some = rng.integers(0, 1 << 64, 3000, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (3000, 3), dtype=np.uint64), axis=1)
    filed, own = [set() for _ in some], [set() for _ in some]
    for keys, row, _ in simhash.keys_of(some):
        for key, i in zip(keys.tolist(), row.tolist()):
            filed[i].add(key)
    for keys, row, nearest in simhash.keys_of(some ^ flips):
        for key, i in zip(keys[nearest].tolist(), row[nearest].tolist()):
            own[i].add(key)
    assert all(a & b for a, b in zip(filed, own))
