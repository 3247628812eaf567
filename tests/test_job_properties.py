"""Jobs without equivalent SQL, checked against brute-force versions, exact
round trips and their laws on the small and odd table sets."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from eventflow.plans import click_rows, click_windows, exports, generate, text_lines
from eventflow.functions.format import format_event


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def _clicks(spark, base):
    return spark.read.parquet(f"{base}/click_log.parquet")


def test_approx_uv_within_bounds(spark, base):
    est = click_windows.approx_window_uv(spark, base)
    exact = click_windows.window_uv(spark, base)
    rows = est.join(exact, ["window_start_ms", "window_end_ms"]).collect()
    assert rows and len(rows) == exact.count() == est.count()
    close = sum(abs(r["uv_est"] - r["uv"]) <= 0.05 * r["uv"] for r in rows)
    assert close >= 0.95 * len(rows)
    assert all(abs(r["uv_est"] - r["uv"]) <= 0.15 * r["uv"] + 1 for r in rows)
    hourly = click_windows.approx_hourly_url_uv(spark, base)
    truth = (
        _clicks(spark, base).where("user_id is not null and url is not null and ts_ms is not null")
        .withColumn("window_start_ms", F.col("ts_ms") - F.pmod("ts_ms", F.lit(3_600_000)))
        .groupBy("url", "window_start_ms").agg(F.countDistinct("user_id").alias("uv"))
    )
    rows = hourly.join(truth, ["url", "window_start_ms"]).collect()
    assert len(rows) == truth.count() == hourly.count()
    assert all(abs(r["uv_est"] - r["uv"]) <= 0.15 * r["uv"] + 1 for r in rows)


def test_generated_clicks_repeatable_and_uniform(spark, base):
    a = generate.generate_clicks(spark, base, n=3000)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    b = generate.generate_clicks(spark, base, n=3000)
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert sorted(a.collect()) == sorted(b.collect())
    rows = a.collect()
    assert [r["event_id"] for r in sorted(rows)] == list(range(3000))
    users = _clicks(spark, base).where("user_id is not null").select("user_id").distinct().count()
    per_user = a.groupBy("user_id").count().collect()
    assert len(per_user) <= users and max(r["count"] for r in per_user) < 3000 / users * 4 + 10


def test_placement_invariants(spark, base):
    by_key = click_rows.partition_by_key(spark, base).collect()
    parts = {}
    for r in by_key:
        assert 0 <= r["part"] < 4
        assert parts.setdefault(r["user_id"], r["part"]) == r["part"]
    total = _clicks(spark, base).count()
    assert len(by_key) == total
    spread = click_rows.rebalance(spark, base).groupBy("part").count().collect()
    assert sum(r["count"] for r in spread) == total and len(spread) == 4
    tasks = spark.read.parquet(f"{base}/click_log.parquet").rdd.getNumPartitions()
    assert max(r["count"] for r in spread) - min(r["count"] for r in spread) <= tasks
    custom = click_rows.partition_custom(spark, base).collect()
    assert all(r["part"] == r["seq"] % 2 for r in custom) and len(custom) == total


def test_map_with_setup_lengths(spark, base):
    out = click_rows.map_with_setup(spark, base)
    want = click_rows.string_length(spark, base)
    joined = out.join(want.withColumnRenamed("url_length", "want"), "seq")
    assert joined.where(~F.col("url_length").eqNullSafe(F.col("want"))).count() == 0
    assert joined.count() == _clicks(spark, base).count()
    assert out.where((F.col("task") < 0)).count() == 0


def test_export_payloads(spark, base):
    clicks = _clicks(spark, base)
    exported = exports.buffered_click_export(spark, base)
    assert exported.count() == clicks.count() == exported.select("seq").distinct().count()
    assert max(r["count"] for r in exported.groupBy("batch_id").count().collect()) <= 10
    docs = exports.index_click_documents(spark, base).collect()
    src = {r["seq"]: (r["user_id"], r["url"]) for r in clicks.where("user_id is not null").collect()}
    assert len(docs) == len(src)
    for d in docs[:5000]:
        parsed = json.loads(d["doc"])
        user, url = src[d["doc_id"]]
        assert parsed == {user: url}
    lines = exports.rolling_text_export(spark, base)
    want = clicks.select(format_event("user_id", "url", "ts_ms").alias("line"))
    assert sorted(r["line"] for r in lines.collect()) == sorted(r["line"] for r in want.collect())


def test_topic_etl_publishes_parsed_lines(spark, base):
    etl = text_lines.click_topic_etl(spark, base)
    parsed = text_lines.parse_click_lines(spark, base).where("ok")
    assert etl.count() == parsed.count()
    assert etl.where(~F.col("value").startswith("Event{user='")).count() == 0


def test_event_time_columns(spark, base):
    et = click_rows.event_time_job(spark, base).join(_clicks(spark, base), "seq")
    assert et.where(F.unix_millis("event_time") != F.col("ts_ms")).count() == 0
    assert et.where(F.col("ts_ms").isNull() != F.col("event_time").isNull()).count() == 0
    cut = click_rows.computed_event_time(spark, base).join(_clicks(spark, base), "seq")
    assert cut.where(F.unix_seconds("et") != F.floor(F.col("ts_ms") / 1000)).count() == 0
