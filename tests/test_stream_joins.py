"""Stream-stream joins on small made-up feeds equal the batch joins."""

from __future__ import annotations

from eventflow.operators import joins as batch_joins
from eventflow.streaming import joins

ORDERS = [("a", "o1", 1000), ("a", "o2", 5200), ("a", "o5", 101000), ("b", "o3", 20000), ("c", "o4", 4999)]
CLICKS = [("a", 1, 3000), ("a", 2, 96000), ("a", 8, 101000), ("a", 3, 9999), ("b", 4, 15000), ("b", 5, 30000), ("b", 6, 30001), ("c", 7, 5000)]


def _streams(spark, scratch):
    o = spark.createDataFrame(ORDERS, "user_id string, order_id string, order_ts long")
    c = spark.createDataFrame(CLICKS, "user_id string, click_seq long, click_ts long")
    o.write.parquet(f"{scratch}/o")
    c.write.parquet(f"{scratch}/c")
    so = spark.readStream.schema("user_id string, order_id string, order_ts long").parquet(f"{scratch}/o")
    sc = spark.readStream.schema("user_id string, click_seq long, click_ts long").parquet(f"{scratch}/c")
    return o, c, so, sc


def _drain(df, name):
    q = df.writeStream.outputMode("append").format("memory").queryName(name).trigger(availableNow=True).start()
    q.awaitTermination(300)
    q.stop()
    return df.sparkSession.table(name)


def test_stream_interval_join(spark, scratch):
    o, c, so, sc = _streams(spark, scratch)
    got = _drain(joins.interval_join(so, sc, "user_id", "order_ts", "click_ts", -5000, 10000), "ij")
    want = batch_joins.interval_join(o, c, "user_id", "order_ts", "click_ts", -5000, 10000)
    assert sorted((r["order_id"], r["click_seq"]) for r in got.collect()) == sorted(
        (r["order_id"], r["click_seq"]) for r in want.collect()
    )


def test_stream_window_join(spark, scratch):
    o, c, so, sc = _streams(spark, scratch)
    got = _drain(joins.window_join(so, sc, "user_id", "order_ts", "click_ts", 5000), "wj")
    want = batch_joins.window_join(o, c, "user_id", "order_ts", "click_ts", 5000)
    assert sorted((r["order_id"], r["click_seq"]) for r in got.collect()) == sorted(
        (r["order_id"], r["click_seq"]) for r in want.collect()
    )
