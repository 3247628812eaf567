"""Writers: round trips through files and an embedded database."""

from __future__ import annotations

import glob
import json
import os

from pyspark.sql import functions as F

from eventflow.operators.transforms import route, write_routes
from eventflow.sources.sinks import append_jdbc_once, assign_batches, write_batched, write_csv_table, write_text_rolling
from eventflow.sources.text import parse_csv_lines, read_csv_table, read_text


def test_csv_table_keeps_spaces(spark, scratch):
    lines = spark.createDataFrame(
        [("Bob, ./cart, 1000",), ("Bob, ./home, x",), ("",), ("Bob, ./a, 5, extra",), (" Bob, ./b, 7",), ("Bob,./c, +8",)], "line string"
    )
    table = parse_csv_lines(lines, "line", ["user_id", "url", "ts_ms"], ["string", "string", "bigint"])
    good = table.where("_valid").select("url", "user_id")
    assert sorted(tuple(r) for r in good.collect()) == [(" ./b", " Bob"), (" ./cart", "Bob"), ("./c", "Bob")]
    write_csv_table(good, f"{scratch}/out")
    back = read_csv_table(spark, f"{scratch}/out", "url string, user_id string")
    assert sorted((r["url"], r["user_id"]) for r in back.collect()) == [(" ./b", " Bob"), (" ./cart", "Bob"), ("./c", "Bob")]


def test_rolling_text_round_trip(spark, scratch):
    lines = spark.createDataFrame([(f"line {i} \U0001F4E6",) for i in range(50)], "line string")
    write_text_rolling(lines, f"{scratch}/text", max_file_bytes=200)
    files = [f for f in glob.glob(f"{scratch}/text/part-*")]
    assert all(os.path.getsize(f) <= 200 for f in files) and len(files) > 1
    back = read_text(spark, f"{scratch}/text")
    assert sorted(r["value"] for r in back.collect()) == sorted(r["line"] for r in lines.collect())


def test_jdbc_append_is_idempotent(spark, scratch):
    url = f"jdbc:derby:{scratch}/db;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    rows = spark.createDataFrame([(1, "u1", "./a"), (2, None, "./b"), (3, "u1", None)], "seq long, user_id string, url string")
    append_jdbc_once(rows, url, "CLICKS", "seq", props)
    append_jdbc_once(rows, url, "CLICKS", "seq", props)
    back = spark.read.jdbc(url, "CLICKS", properties=props)
    assert sorted(tuple(r) for r in back.select("seq", "user_id", "url").collect()) == [(1, "u1", "./a"), (2, None, "./b"), (3, "u1", None)]


class FileClient:
    """Writes each chunk to its own file named by chunk id (a resend overwrites)."""

    def __init__(self, folder: str, task: int):
        self.folder = folder

    def send(self, batch_id: int, rows: list[dict]) -> None:
        with open(os.path.join(self.folder, f"{batch_id}.json"), "w") as fh:
            json.dump(rows, fh)

    def close(self) -> None:
        pass


def test_batched_writer_flushes_remainder(spark, scratch):
    df = spark.range(0, 57, numPartitions=3).withColumnRenamed("id", "seq")
    write_batched(df, lambda task: FileClient(scratch, task), batch_size=10)
    write_batched(df, lambda task: FileClient(scratch, task), batch_size=10)
    chunks = [json.load(open(f)) for f in glob.glob(f"{scratch}/*.json")]
    seqs = sorted(r["seq"] for c in chunks for r in c)
    assert seqs == list(range(57))
    assert sum(1 for c in chunks if len(c) < 10) <= 3
    tagged = assign_batches(df, 10).groupBy("batch_id").count().collect()
    assert sum(r["count"] for r in tagged) == 57 and max(r["count"] for r in tagged) == 10


def test_routes_written_to_own_folders(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "seq long, user_id string")
    routed = route(df, [("a", F.col("user_id") == "a"), ("b", F.col("user_id") == "b")])
    write_routes(routed, f"{scratch}/routes")
    assert sorted(os.path.basename(p) for p in glob.glob(f"{scratch}/routes/route=*")) == ["route=a", "route=b", "route=main"]
