"""Exports reach their stores, and writing again changes nothing.  The clicks and lines are made up for the test."""

from __future__ import annotations

import glob
import json
import os

import pytest

from eventflow.plans import exports, text_lines
from eventflow.sources import sinks
from eventflow.sources.tables import CLICK_SCHEMA, LINE_SCHEMA
from eventflow.streaming import stores

CLICKS = [(1, "a", "./x", 5, 10), (2, "b", None, 6, 11), (3, None, "./y", 7, 12), (4, "a", "./y", None, 13), (5, "b", "./x", 4, 14),
          (6, "a", "./y", 8, 15), (7, "b", None, 9, 16)]
LINES = [(1, "f", "a, ./x, 1000"), (2, "f", "a,./y,2"), (3, "f", "b,./z,3"), (4, "f", ""), (5, "f", "a,./y"), (6, "f", "a,./y,2")]
DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


class FileStore:
    """Keeps each chunk in a file named by its id, so that a chunk sent again replaces itself."""

    def __init__(self, folder: str, task: int):
        os.makedirs(folder, exist_ok=True)
        self.folder = folder

    def send(self, batch_id: int, rows: list[dict]) -> None:
        with open(f"{self.folder}/{batch_id}.json", "w") as f:
            json.dump(rows, f)

    def close(self) -> None:
        pass


def _stored(folder: str) -> list[tuple]:
    return sorted((tuple(r.values()) for f in glob.glob(f"{folder}/**/*.json", recursive=True) for r in json.load(open(f))), key=repr)


@pytest.fixture
def shop(spark, scratch):
    spark.createDataFrame(CLICKS, CLICK_SCHEMA).repartition(3).write.parquet(f"{scratch}/click_log.parquet")
    spark.createDataFrame(LINES, LINE_SCHEMA).write.parquet(f"{scratch}/raw_lines.parquet")
    return scratch


def test_database_gets_every_click_once(spark, shop):
    url = f"jdbc:derby:{shop}/db;create=true"
    for _ in range(2):
        exports.write_clicks_to_database(spark, shop, url, "CLICKS", DERBY)
        got = spark.read.jdbc(url, "CLICKS", properties=DERBY).select("seq", "user_id", "url").collect()
        assert sorted(map(tuple, got)) == [c[:3] for c in CLICKS]


@pytest.mark.parametrize("write, want", [
    (exports.write_last_urls, [("a", "./y"), ("b", None)]),
    (exports.write_click_documents, [(1, '{"a":"./x"}'), (2, '{"b":null}'), (4, '{"a":"./y"}'), (5, '{"b":"./x"}'), (6, '{"a":"./y"}'), (7, '{"b":null}')]),
    (exports.write_click_cells, [("a", "info", "./x", "1"), ("a", "info", "./y", "1"), ("b", "info", "./x", "1")]),
    (exports.write_buffered_clicks, CLICKS),
])
def test_clients_get_every_row_once(spark, shop, write, want):
    for _ in range(2):
        write(spark, shop, lambda task: FileStore(f"{shop}/store", task))
        assert _stored(f"{shop}/store") == want


def test_chunks_repeat_after_a_shuffle(spark, scratch):
    rows = [(i, f"v{i}") for i in range(60)]
    for turn, order in enumerate((rows, rows[::-1])):
        shuffled = spark.createDataFrame(order, "k long, v string").repartition(3, "k")
        sinks.write_batched(shuffled, lambda task: FileStore(f"{scratch}/{turn}", task), 7)
    assert _stored(f"{scratch}/0") == sorted(rows, key=repr)
    for f in glob.glob(f"{scratch}/0/*.json"):
        assert json.load(open(f)) == json.load(open(f.replace(f"{scratch}/0/", f"{scratch}/1/")))


def test_text_and_csv_files(spark, shop):
    exports.write_click_text(spark, shop, f"{shop}/text", max_file_bytes=200)
    lines = spark.read.text(f"{shop}/text").collect()
    assert sorted(r.value for r in lines) == sorted(r.line for r in exports.rolling_text_export(spark, shop).collect() if r.line is not None)
    assert text_lines.write_click_csv_copy(spark, shop, f"{shop}/csv", "a") == {"lines": 6, "malformed": 2}
    assert sorted(r.value for r in spark.read.text(f"{shop}/csv").collect()) == [" ./x,a", "./y,a", "./y,a"]


def test_messages_are_published_and_failures_counted(spark, shop):
    publish = lambda messages: sinks.write_batched(messages, lambda task: FileStore(f"{shop}/topic", task))
    assert text_lines.publish_click_messages(spark, shop, publish) == {"lines": 6, "failed": 2}
    assert _stored(f"{shop}/topic") == sorted((r.value,) for r in text_lines.click_topic_etl(spark, shop).collect())


def test_stream_keeps_four_stores_current_through_a_failure(spark, scratch):
    url, failures = f"jdbc:derby:{scratch}/db;create=true", [True]

    def client(store, write):
        return lambda rows, n: write(rows, lambda task: FileStore(f"{scratch}/{store}/{n}", task))

    def index(rows, n):
        client("index", lambda r, make: sinks.index_documents(r, "doc_id", "doc", make))(rows, n)
        if n == 1 and failures:
            failures.pop()
            raise OSError("the index went away after its write")

    writers = {
        "database": lambda rows, n: sinks.append_jdbc_once(rows, url, "CLICKS", "seq", DERBY),
        "hash": client("hash", lambda r, make: sinks.upsert_key_value(r, "user_id", "url", make)),
        "index": index,
        "cells": client("cells", sinks.put_cells),
    }
    for part in (CLICKS[:4], CLICKS[4:]):
        spark.createDataFrame(part, CLICK_SCHEMA).write.mode("append").parquet(f"{scratch}/feed")
        stream = spark.readStream.schema(CLICK_SCHEMA).parquet(f"{scratch}/feed")
        start = lambda: stores.start_clicks_to_stores(stream, writers, f"{scratch}/state", f"{scratch}/ckpt", {"availableNow": True})
        if part[0][0] == 5:
            with pytest.raises(Exception, match="went away"):
                start().awaitTermination(300)
        assert start().awaitTermination(300)
    got = spark.read.jdbc(url, "CLICKS", properties=DERBY).select("seq", "user_id", "url").collect()
    assert sorted(map(tuple, got)) == [c[:3] for c in CLICKS]
    assert _stored(f"{scratch}/hash/0") == [("a", "./y"), ("b", None)] and _stored(f"{scratch}/hash/1") == [("a", "./y"), ("b", None)]
    assert [d for d, _ in _stored(f"{scratch}/index")] == [1, 2, 4, 5, 6, 7]
    assert set(_stored(f"{scratch}/cells")) == {("a", "info", "./x", "1"), ("a", "info", "./y", "1"), ("b", "info", "./x", "1")}


def test_one_task_notes_a_finished_write(spark, scratch, monkeypatch):
    tasks, write = [], stores.write_for_batch

    def counted(df, *args):
        tasks.append(df.rdd.getNumPartitions())
        write(df, *args)

    monkeypatch.setattr(stores, "write_for_batch", counted)
    spark.createDataFrame(CLICKS, CLICK_SCHEMA).write.parquet(f"{scratch}/feed")
    stream = spark.readStream.schema(CLICK_SCHEMA).parquet(f"{scratch}/feed")
    writers = {store: lambda rows, n: None for store in stores.PAYLOADS}
    assert stores.start_clicks_to_stores(stream, writers, f"{scratch}/state", f"{scratch}/ckpt", {"availableNow": True}).awaitTermination(300)
    assert tasks == [1] * len(writers)
