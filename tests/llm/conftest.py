"""A small corpus with odd rows; all its texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, key string, score double, kept int"


def _rows():
    rng = random.Random(5)
    words = [a + b for a in ("ka", "lo", "mi", "tu", "re") for b in ("n", "ss", "del", "Va", "é")]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared, long = prose(70), prose(6000)
    texts = [None, "", " ", "one", "two  words", "two\twords", shared, shared, f"{prose(30)} {shared} {prose(20)}", f"{prose(9)}\n{shared}",
             long, long + " x", long, "aa " * 400, "a" * 900, "▁ 漢字\n\n   😀", "||| ### $$$"] + [prose(rng.randrange(1, 90)) for _ in range(40)]
    rows = [(i * 3 % 101, t, ("en", "fr", None)[i % 3], ("b", "a", None, "c")[i % 4], None, 1, "k", 0.5, 7) for i, t in enumerate(texts)]
    return rows


@pytest.fixture(scope="session")
def corpus():
    return _rows()


@pytest.fixture(scope="session")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def odd_docs(spark, corpus):
    """The corpus with a repeated row and rows without an id."""
    return spark.createDataFrame([*corpus, corpus[8], (None, corpus[8][1], *corpus[8][2:]), (None,) * 9], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
