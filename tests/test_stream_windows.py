"""Native streaming windows on a small made-up, in-order feed equal the batch jobs."""

from __future__ import annotations

from eventflow.operators import windows as batch_windows
from eventflow.sources.tables import CLICK_SCHEMA
from eventflow.streaming import windows

FAR = 4_102_444_800_000


def _stream_result(spark, scratch, rows, build, name):
    spark.createDataFrame(rows, CLICK_SCHEMA).coalesce(1).write.parquet(f"{scratch}/feed/a")
    stream = spark.readStream.schema(CLICK_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{scratch}/feed")
    q = build(stream).writeStream.outputMode("append").format("memory").queryName(name).trigger(availableNow=True).start()
    q.awaitTermination(300)
    q.stop()
    return spark.table(name)


def test_window_counts_match_batch(spark, scratch):
    rows = [(i, f"u{i % 3}", f"./p{i % 2}", 1000 + i * 1700, i) for i in range(40)]
    # A second file far in the future moves the watermark past every real window.
    spark.createDataFrame([(999, "end", "end", FAR, 999)], CLICK_SCHEMA).write.parquet(f"{scratch}/feed/z")
    got = _stream_result(spark, scratch, rows, lambda s: windows.window_counts(s, ["url"], "ts_ms", "10 seconds", "5 seconds"), "wc")
    want = batch_windows.sliding_count(spark.createDataFrame(rows, CLICK_SCHEMA), ["url"], "ts_ms", 10_000, 5_000)
    def key(r):
        return (r["url"], r["window_start_ms"], r["cnt"])

    assert sorted(map(key, got.where("url != 'end'").collect())) == sorted(map(key, want.collect()))
