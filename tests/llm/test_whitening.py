"""Whitening against a dense eigendecomposition of all vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventflow.llm import whitening


def test_rank_one_updates_keep_the_eigendecomposition():
    rng = np.random.default_rng(1)
    rows = np.vstack([rng.standard_normal((30, 12)) * 10.0 ** rng.integers(-5, 5, 12), np.eye(12)[[0, 0, 3]], np.zeros((1, 12)), np.ones((3, 12))])
    values, vectors, matrix = np.zeros(12), np.eye(12), np.zeros((12, 12))
    for row in rows:
        values, vectors = whitening.rank_one_update(values, vectors, row)
        matrix += np.outer(row, row)
        assert np.allclose(vectors.T @ vectors, np.eye(12), atol=1e-12)
        assert np.allclose(vectors * values @ vectors.T, matrix, rtol=0, atol=1e-12 * matrix.trace())
    assert np.allclose(values, np.linalg.eigvalsh(matrix), atol=1e-12 * matrix.trace())


def _rows():
    rng = np.random.default_rng(7)
    vectors = (rng.standard_normal((300, 10)) @ rng.standard_normal((10, 10)) / 4 + 3).astype(np.float32).tolist()
    odd = [None, [], [1.0], [None, *vectors[0][1:]], [math.nan] * 10, [math.inf] * 10, [1e30] * 10, vectors[5]]
    return [(i, v, 1, "x") for i, v in enumerate(vectors + odd)] + [(None, vectors[6], 2, "y"), (3, vectors[3], 2, "y")]


@pytest.mark.parametrize("partitions", [1, 7])
def test_whitening_equals_a_dense_solution(spark, partitions):
    rows = _rows()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int, component string").repartition(partitions)
    used = [(r[0], r[1]) for r in rows if r[1] and len(r[1]) == 10 and all(c is not None and abs(c) < 1e9 for c in r[1])]
    x = np.floor(1024 * np.array([v for _, v in used], float)).astype(int) + 100_000
    n, centred = len(x), x - x.mean(0)
    e, v = np.linalg.eigh(centred.T @ centred / n)
    e, v = e[::-1], v[:, ::-1]
    want = centred @ v[:, :8] / np.sqrt(e[:8])
    deviation = ((n * x - x.sum(0)) ** 2).sum(1)
    got = whitening.whiten(table)
    assert len(got.columns) == 7
    got = got.orderBy("vec_id", "component", "whitened").collect()
    assert len(got) == 8 * n and {r.n for r in got} == {n} and len({r.identity_error for r in got}) == 1
    assert got[0].identity_error < 1e-9
    once = {i: k for k, (i, _) in enumerate(used) if i not in (None, 3)}
    sign = {r.component: np.sign(r.whitened * want[0, r.component - 1]) for r in got if r.vec_id == 0}
    for r in got:
        assert math.isclose(r.explained, e[r.component - 1] / e.sum(), rel_tol=1e-9)
        if r.vec_id in once:
            k = once[r.vec_id]
            assert r.deviation == deviation[k]
            assert math.isclose(r.whitened, sign[r.component] * want[k, r.component - 1], rel_tol=1e-8, abs_tol=1e-8)


def test_little_or_no_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).collect() == []
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect() == []
    line = whitening.whiten(spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(5)], schema)).collect()
    assert {r.component for r in line} == {1} and len(line) == 5 and math.isclose(line[0].explained, 1)
    far = spark.createDataFrame([(i, [float(i % 2) * 1e9]) for i in range(4)], schema)
    assert whitening.whiten(far).where(F.col("deviation").isNull()).count() == 4
