"""The stages from raw documents to tokens, on a corpus that the test makes up."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels for the classifier: even ids are good."""
    path = tmp_path_factory.mktemp("tables")
    spark.range(400).select(F.col("id").alias("doc_id"), (1 - F.col("id") % 2).cast("int").alias("quality"),
                            F.lit(0).alias("toxic")).write.parquet(f"{path}/labels.parquet")
    return str(path)


@pytest.fixture(scope="module")
def made_up(spark):
    good = lambda i: " ".join(f"plain{(i * 31 + k * k) % 97} words{(i + k * 7) % 89}" for k in range(30))
    rows = [(i, "### $$$ !!! junk " * (3 + i % 5) if i % 2 else good(i), "en", "ab"[i % 4 // 2], 1) for i in range(400)]
    rows += [(None, good(1000), "en", "a", 1), (None, good(0), "en", "a", 1), (None, "### $$$ !!! junk " * 4, "en", "b", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int"), good


def test_documents_without_an_id_are_judged(spark, folder, made_up):
    docs, good = made_up
    kept = corpus_pipeline.keep_good(spark, docs, folder)
    assert kept.schema == docs.schema
    assert {r.text for r in kept.where("doc_id IS NULL").collect()} == {good(1000), good(0)}
    once = corpus_pipeline.drop_exact_copies(spark, kept, folder)
    assert [r.text for r in once.where("doc_id IS NULL").collect()] == [good(1000)]
    assert once.where(F.col("text") == good(0)).count() == 1
    apart = corpus_pipeline.drop_near_copies(spark, once, folder)
    assert apart.where("doc_id IS NULL").count() == 1


def test_mixing_repeats_whole_rows(spark, folder, made_up):
    docs, good = made_up
    only_a = docs.where("source = 'a'")
    mixed = corpus_pipeline.mix_sources(spark, only_a, folder)
    assert mixed.columns == docs.columns
    copies = Counter(map(tuple, mixed.collect()))
    assert set(copies) == set(map(tuple, only_a.collect())) and set(copies.values()) == {1, 2}


def test_stages_take_odd_and_empty_tables(spark, folder, odd_docs, no_docs):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert set(stage(spark, odd_docs, folder).collect()) <= set(odd_docs.collect()), name
        assert stage(spark, no_docs, folder).collect() == []
