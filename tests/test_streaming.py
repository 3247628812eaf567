"""Streaming jobs on small made-up feeds, stopped and restarted midway."""

from __future__ import annotations

import pyarrow as pa

from eventflow.operators import lateness
from eventflow.operators.joins import rules_in_force
from eventflow.plans import text_lines
from eventflow.plans.sequences import order_outcomes
from eventflow.sources.tables import CLICK_SCHEMA, LINE_SCHEMA, ORDER_EVENT_SCHEMA
from eventflow.streaming import jobs, keyed
from eventflow.streaming.batches import read_batches, write_for_batch

FAR = 4_102_444_800_000


def _run_twice(spark, scratch, schema, first, second, start):
    feed = f"{scratch}/feed"
    results = None
    for i, rows in enumerate([first, second]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{feed}/chunk-{i}")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(feed)
        q = start(stream)
        q.awaitTermination(300)
        q.stop()
    return results


def test_word_count_survives_restart(spark, scratch):
    first = [(0, "f", "a b a"), (1, "f", "")]
    second = [(2, "f", "b  c "), (3, "f", "a")]
    _run_twice(spark, scratch, LINE_SCHEMA, first, second,
               lambda s: jobs.start_word_count(s, f"{scratch}/out", f"{scratch}/ckpt", {"availableNow": True}))
    got = {r["word"]: r["cnt"] for r in jobs.read_word_count(spark, f"{scratch}/out").collect()}
    assert got == {"a": 3, "b": 2, "": 2, "c": 1}


def test_url_view_count_drops_late_rows_exactly(spark, scratch):
    times = [1000, 11000, 9000, 12000, 8000, 72000, 7000]
    rows = [(i + 1, "u", "./a", t, i + 1) for i, t in enumerate(times)]
    sentinel = [(100, "end", "end", FAR, 100)]
    _run_twice(spark, scratch, CLICK_SCHEMA, rows[:3], rows[3:] + sentinel,
               lambda s: jobs.start_url_view_count(s, f"{scratch}/out", f"{scratch}/state", f"{scratch}/ckpt",
                                                   trigger={"availableNow": True}))
    got = sorted((r["url"], r["window_start_ms"], r["cnt"]) for r in jobs.read_url_view_count(spark, f"{scratch}/out").collect())
    batch = lateness.classify_window_lateness(
        lateness.with_watermark_ms(spark.createDataFrame(rows, CLICK_SCHEMA), "ts_ms", 2000, bucket_ms=5), "ts_ms", 10_000, 0
    ).where("late_class = 'on_time'").groupBy("url", "window_start_ms").count()
    assert got == sorted((r["url"], r["window_start_ms"], r["count"]) for r in batch.collect())
    assert ("./a", 0, 2) in got


def _parts(spark, scratch, schema, parts, start):
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/feed/part-{i}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{scratch}/feed")
        assert start(stream).awaitTermination(300)


def test_orders_with_late_and_repeated_events_equal_the_batch_result(spark, scratch):
    minute, t = 60_000, 1_700_000_000_000
    first = [("u", "a", "create", t), ("u", "b", "create", t), (None, "c", "create", t), ("u", "x", "create", t + 20 * minute)]
    # The payment of "a" arrives after rows that lie beyond its deadline.
    second = [("u", "a", "pay", t + minute), ("u", "b", "create", t), (None, None, "pay", t), ("u", "c", "pay", None)]
    third = [("u", "end", "end", FAR)]
    fourth = [("u", "b", "create", t), ("u", "a", "pay", t + minute)]
    _parts(spark, scratch, ORDER_EVENT_SCHEMA, [first, second, third, fourth],
           lambda s: jobs.start_order_timeouts(s, f"{scratch}/out", f"{scratch}/ckpt", trigger={"availableNow": True}))
    got = sorted(map(tuple, jobs.read_order_timeouts(spark, f"{scratch}/out").collect()))
    batch = order_outcomes(spark.createDataFrame(first + second + third + fourth, ORDER_EVENT_SCHEMA))
    assert got == sorted(map(tuple, batch.collect()))
    assert [(r[0], r[4]) for r in got] == [("a", "paid"), ("b", "timeout"), ("c", "timeout"), ("x", "timeout")]


def test_repeated_payments_after_a_match_report_nothing(spark, scratch):
    t = 1_700_000_000_000
    schema = "side STRING, order_id STRING, channel STRING, status STRING, ts_ms BIGINT"
    pair = [("app", "a", "web", None, t), ("provider", "a", "paynet", "success", t + 5000)]
    alone = [("app", "b", "web", None, t), ("provider", "c", "paynet", None, t), ("provider", "c", "cardlink", None, t)]
    end = [("app", "end", "end", None, FAR)]
    _parts(spark, scratch, schema, [pair[:1] + alone, pair[1:] + end, pair, pair[:1]],
           lambda s: jobs.start_payment_reconcile(s.where("side = 'app'"), s.where("side = 'provider'"), f"{scratch}/out",
                                                  f"{scratch}/ckpt", trigger={"availableNow": True}))
    got = jobs.read_payment_reconcile(spark, f"{scratch}/out").where("order_id != 'end'").collect()
    assert sorted((r["order_id"], r["status"], r["provider_channel"]) for r in got) == [
        ("a", "matched", "paynet"), ("b", "app_only", None), ("c", "provider_only", "cardlink")]


def test_click_report_does_not_depend_on_batches(spark, scratch):
    t = 1_700_000_000_000
    rows = [(i, "u", "./a", t + ms, i) for i, ms in enumerate([0, 10_000, 10_001, 3000, 20_001, 20_002])]
    _parts(spark, scratch, CLICK_SCHEMA, [rows[:3], rows[3:], [(9, "end", "./a", FAR, 9)]],
           lambda s: keyed.start_periodic_click_report(s, f"{scratch}/out", f"{scratch}/ckpt", trigger={"availableNow": True}))
    got = spark.read.parquet(f"{scratch}/out").where("user_id = 'u'").collect()
    assert sorted((r["timer_ms"] - t, r["pv"]) for r in got) == [(10_000, 3), (20_001, 5), (30_002, 6)]


def test_a_time_beyond_all_dates_does_not_stop_the_ingest(spark, scratch):
    lines = [(1, "f", "u, ./a, 9223372036854775807"), (2, "f", "u, ./b, 1700000000000"), (3, "f", "words")]
    _parts(spark, scratch, LINE_SCHEMA, [lines],
           lambda s: jobs.start_click_ingest(s, f"{scratch}/out", f"{scratch}/bad", f"{scratch}/ckpt", {"availableNow": True}))
    got = jobs.read_ingested_clicks(spark, f"{scratch}/out").collect()
    assert sorted(r["ts_ms"] for r in got) == [1_700_000_000_000, 2**63 - 1]
    spark.createDataFrame(lines, LINE_SCHEMA).write.parquet(f"{scratch}/raw_lines.parquet")
    assert text_lines.click_topic_etl(spark, scratch).count() == 2
    assert len(text_lines.click_topic_etl(spark, scratch).collect()) == 2


def test_a_rule_starts_at_its_microsecond(spark):
    rules = spark.sql("SELECT timestamp_micros(1700000000000500) AS valid_from")
    assert rules_in_force(rules, "valid_from").first()["__from_ms"] == 1_700_000_000_001


def test_a_busy_key_comes_in_pieces_and_quiet_keys_wait_for_their_timer(spark):
    def handle(key, rows, state, watermark):
        sizes = [len(part) for part in rows]
        return [(key, len(sizes), sum(sizes))], ((state or (0,))[0] + sum(sizes),), 100 if key == "due" else None

    step = lambda rows, held, watermark: keyed.keyed_process(
        rows, held, "k", watermark, handle, "k string, pieces long, n long", "total long").localCheckpoint()
    none = spark.createDataFrame([], "key string, timer long, state struct<total: long>, result struct<k: string>")
    rows = spark.range(30_000).selectExpr("'busy' AS k", "id").unionByName(spark.sql("SELECT explode(array('due', 'quiet')) AS k, 0L AS id"))
    first = step(rows, none, 50)
    busy = first.where("result.k = 'busy'").select("result.*").first()
    assert busy["pieces"] > 1 and busy["n"] == 30_000
    second = step(rows.where("k = 'busy' AND id < 5"), first, 101)
    assert sorted(map(tuple, second.where("result IS NOT NULL").select("result.k", "result.n").collect())) == [("busy", 5), ("due", 0)]
    assert dict(second.where("state IS NOT NULL").select("key", "state.total").collect()) == {"busy": 30_005, "due": 1, "quiet": 1}


def test_an_order_is_reported_once_with_its_first_payment_in_time():
    track = keyed.order_tracking(within_ms=100)
    out, state, wake = track("o", iter([[("u", "create", 10), ("u", "pay", 60)], [("u", "pay", 50)]]), None, 40)
    assert (out, wake) == ([], 50)
    out, state, wake = track("o", iter([]), state, 51)
    assert (out, wake) == ([("o", "u", 10, 110, "paid", 50)], None)
    assert track("o", iter([[("u", "create", 10)]]), state, 500)[0] == []


def test_a_payment_waits_for_its_partner_and_is_reported_once():
    match = keyed.payment_matching(tolerance_ms=5)
    out, state, wake = match("o", iter([[("web", None, 10, "app")]]), None, 12)
    assert (out, wake) == ([], 15)
    out, state, wake = match("o", iter([[("paynet", "success", 14, "provider")]]), state, 15)
    assert (out, wake) == ([("o", "matched", "web", 10, "paynet", "success", 14)], None)
    assert match("o", iter([[("web", None, 10, "app")]]), state, 500)[0] == []


def test_only_states_with_new_rows_or_a_due_timer_are_awake():
    some = {"total": 1}
    batch = pa.RecordBatch.from_pydict({
        "key": ["due", "later", "new", "new", "never", "last"],
        "timer": pa.array([9, 10, None, None, None, None], pa.int64()),
        "state": [some, some, some, None, some, some],
    })
    assert keyed.asleep(batch, 10).tolist() == [False, True, False, False, True, False]


def test_a_state_before_another_key_s_new_row_is_not_awake():
    batch = pa.RecordBatch.from_pydict({
        "key": ["a", "b", "c", "c"], "timer": pa.array([None] * 4, pa.int64()), "state": [{"done": True}, None, {"done": True}, None],
    })
    assert keyed.asleep(batch, 10).tolist() == [True, False, False, False]
    assert keyed.asleep(batch[:0], 10).tolist() == []


def test_a_batch_replaces_only_itself_and_may_be_empty(spark, scratch):
    out = f"{scratch}/out"
    write_for_batch(spark.range(0), out, 0)
    assert read_batches(spark, out).count() == 0
    for rows, batch_id in ((3, 1), (5, 2), (2, 1)):
        write_for_batch(spark.range(rows), out, batch_id)
    assert sorted(map(tuple, read_batches(spark, out, "id bigint").collect())) == [(0, 1), (0, 2), (1, 1), (1, 2), (2, 2), (3, 2), (4, 2)]
