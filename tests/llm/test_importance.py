"""Importance resampling against a plain version over whole texts."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from eventflow.llm import importance


def _runs(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def _noise(doc_id):
    h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_plain_version(spark, odd_docs, longest):
    target = spark.createDataFrame([(1, "kan loss MIDEL, tuVa"), (2, None), (3, "kan kan 12é x"), (3, "")], "item_id long, text string")
    rows = odd_docs.select("doc_id", "text").collect()
    bucket = lambda f: crc32(f.encode()) % 50
    of_corpus = Counter(bucket(f) for r in rows for f in _runs(r.text, longest)[1])
    of_target = Counter(bucket(f) for r in target.collect() for f in _runs(r.text, longest)[1])
    s, t = sum(of_corpus.values()) + 50, sum(of_target.values()) + 50
    gain = [math.floor(1000 * math.log((of_target[b] + 1) * s / ((of_corpus[b] + 1) * t))) for b in range(50)]
    want = []
    for r in rows:
        n_words, runs = _runs(r.text, longest)
        weight = sum(gain[bucket(f)] for f in runs)
        want.append([r.doc_id, len(runs), weight, weight + _noise(r.doc_id), None, n_words])
    long_enough = sorted((w for w in want if w[5] >= 20), key=lambda w: (-w[3], w[0] is None, w[0]))
    for rank, w in enumerate(long_enough[: len(long_enough) * 30 // 100], 1):
        w[4] = rank
    got = importance.resample(odd_docs, target, percent=30, longest=longest, buckets=50)
    assert Counter(map(tuple, got.collect())) == Counter(tuple(w[:5]) for w in want)
    assert dict(got.dtypes) == dict.fromkeys(["doc_id", "n_features", "weight", "score", "rank"], "bigint")


def test_long_texts_are_read_in_stretches():
    text = ("Some words, 42 of them; ça va? " * 30).encode()
    whole = [h for _, found in importance.hashed_runs(text, 3) for h in found]
    parts = list(importance.hashed_runs(text, 3, step=10))
    assert len(parts) > 20 and Counter(whole) == Counter(h for _, found in parts for h in found)
    assert Counter(whole) == Counter(crc32(f.encode()) for f in _runs(text.decode(), 3)[1])


def test_empty_tables(no_docs, docs):
    assert importance.resample(no_docs, no_docs).collect() == []
    assert importance.resample(docs, no_docs).count() == docs.count()
