"""Column functions on small hand-built rows, including odd ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventflow.functions import format_timestamp_ms, java_split, java_trim, string_hash32, utf16_length
from eventflow.functions.time import bucket_start


def _one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_java_split_rules(spark):
    cases = {
        "hello world": ["hello", "world"],
        "a  b  ": ["a", "", "b"],
        "": [""],
        "   ": [],
        " a": ["", "a"],
        "Hello\tx": ["Hello\tx"],
    }
    for text, want in cases.items():
        assert _one(spark, java_split("s", " "), text) == want, text
    assert _one(spark, java_split("s", ","), ",,,") == []
    assert _one(spark, java_split("s", "?"), " ./prod?id=100") == [" ./prod", "id=100"]
    assert _one(spark, java_split("s", " "), None) is None


def test_java_trim_keeps_bom_and_nbsp(spark):
    assert _one(spark, java_trim("s"), "\t x \x01") == "x"
    assert _one(spark, java_trim("s"), "﻿x ") == "﻿x "


def test_utf16_length_counts_surrogates(spark):
    assert _one(spark, utf16_length("s"), "a\U0001F4E6é") == 4
    assert _one(spark, utf16_length("s"), "") == 0
    assert _one(spark, utf16_length("s"), None) is None


def test_string_hash_matches_java(spark):
    def java_hash(s: str) -> int:
        h = 0
        units = s.encode("utf-16-be")
        for i in range(0, len(units), 2):
            h = (31 * h + int.from_bytes(units[i:i + 2], "big")) & 0xFFFFFFFF
        return h - (1 << 32) if h >= (1 << 31) else h

    for s in ["Bob", "Mary", "Alice", "", " u_bot_4471", "a\U0001F4E6b", "zzzzzzzzzzzzzzzzzzzz"]:
        assert _one(spark, string_hash32("s"), s) == java_hash(s), s
    assert _one(spark, string_hash32("s"), "Bob") == 66965
    assert _one(spark, string_hash32("s"), "Mary") == 2390779
    assert _one(spark, string_hash32("s"), None) is None
    from eventflow.operators.udfs import register_string_hash, register_string_hash_sql

    register_string_hash(spark, "hash_fast")
    register_string_hash_sql(spark, "hash_sql")
    words = ["Bob", "Mary", "", None, " u_bot_4471", "a\U0001F4E6b", "é" * 30]
    spark.createDataFrame([(w,) for w in words], "s string").createOrReplaceTempView("hash_words")
    for row in spark.sql("SELECT s, hash_fast(s) AS a, hash_sql(s) AS b FROM hash_words").collect():
        want = None if row["s"] is None else java_hash(row["s"])
        assert row["a"] == want and row["b"] == want, row


def test_timestamp_format_trims_millis(spark):
    base = 1772409605000  # 2026-03-02 00:00:05 UTC
    assert _one(spark, format_timestamp_ms("s"), base, "s long") == "2026-03-02 00:00:05.0"
    assert _one(spark, format_timestamp_ms("s"), base + 250, "s long") == "2026-03-02 00:00:05.25"
    assert _one(spark, format_timestamp_ms("s"), base + 123, "s long") == "2026-03-02 00:00:05.123"
    assert _one(spark, format_timestamp_ms("s"), -1, "s long") == "1969-12-31 23:59:59.999"


def test_bucket_start_negative_times(spark):
    assert _one(spark, bucket_start("s", 10_000), -1, "s long") == -10_000
    assert _one(spark, bucket_start("s", 10_000), 10_000, "s long") == 10_000


def test_weighted_average_aggregate_for_sql(spark):
    from eventflow.operators.udfs import register_weighted_avg_aggregate, weighted_avg

    register_weighted_avg_aggregate(spark, "wavg_test")
    rows = [("a", 10, 1), ("a", 11, 1), ("a", None, 5), ("b", 7, 0), ("c", -7, 2), ("c", 0, 1)]
    df = spark.createDataFrame(rows, "k string, v long, w int")
    df.createOrReplaceTempView("wavg_rows")
    sql = {r["k"]: r["x"] for r in spark.sql("SELECT k, wavg_test(v, w) AS x FROM wavg_rows GROUP BY k").collect()}
    native = {r["k"]: r["x"] for r in df.groupBy("k").agg(weighted_avg(F.col("v"), F.col("w")).alias("x")).collect()}
    assert sql == native == {"a": 10, "b": None, "c": -4}


def test_split_table_function_odd_urls(spark):
    from eventflow.operators.udfs import register_split_table

    register_split_table(spark, "split_test", "?")
    urls = [(1, "?"), (2, "a??"), (3, ""), (4, "?a"), (5, " ./prod?id=100"), (6, "x\U0001F4E6?")]
    spark.createDataFrame(urls, "id int, url string").createOrReplaceTempView("split_urls")
    rows = spark.sql("SELECT id, pos, word, length FROM (SELECT id, split_test(url) AS parts FROM split_urls) LATERAL VIEW inline(parts) w AS pos, word, length").collect()
    got = sorted((r["id"], r["pos"], r["word"], r["length"]) for r in rows)
    assert got == [(2, 1, "a", 1), (3, 1, "", 0), (4, 1, "", 0), (4, 2, "a", 1),
                   (5, 1, " ./prod", 7), (5, 2, "id=100", 6), (6, 1, "x\U0001F4E6", 3)]
