"""Generated click stream equals the batch generator; rolling text stream writes every line."""

from __future__ import annotations

from eventflow.plans.generate import generate_clicks
from eventflow.sources.sinks import stream_text_rolling
from eventflow.sources.text import read_text
from eventflow.streaming.generate import generated_click_stream


def test_generated_stream_matches_batch(spark, data_root):
    base = f"{data_root}/sf0.001"
    log = spark.read.parquet(f"{base}/click_log.parquet")
    stream = generated_click_stream(spark, log, rows_per_batch=200)
    q = stream.writeStream.format("memory").queryName("gen").trigger(once=True).start()
    q.awaitTermination(300)
    q.stop()
    got = sorted(spark.table("gen").collect())
    want = sorted(generate_clicks(spark, base, n=200).collect())
    assert got == want


def test_stream_text_rolling(spark, scratch):
    lines = [(f"line {i}",) for i in range(30)]
    spark.createDataFrame(lines, "line string").write.parquet(f"{scratch}/in")
    src = spark.readStream.schema("line string").parquet(f"{scratch}/in")
    q = stream_text_rolling(src, f"{scratch}/out", f"{scratch}/ckpt", max_file_bytes=100, max_line_bytes=10, roll_interval="1 second")
    q.processAllAvailable()
    q.stop()
    back = read_text(spark, f"{scratch}/out")
    assert sorted(r["value"] for r in back.collect()) == sorted(line for (line,) in lines)
