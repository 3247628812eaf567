"""Operators on small hand-built inputs with boundary and odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventflow.operators import joins, lateness, partitioning, windows
from eventflow.operators.aggregates import count_changelog, running_leader
from eventflow.operators.patterns import adjacent_runs, state_machine
from eventflow.operators.prefix import DEALT, Agg, in_buckets, running
from eventflow.operators.timers import periodic_counts
from eventflow.plans.feeds import reconcile_frames
from eventflow.plans.sequences import LOGIN_ALERTS, LOGIN_STATES, LOGIN_TRANSITIONS, login_fail_detect_frame, order_outcomes
from tests.compare import shuffles_of

CLICK = "seq long, user_id string, url string, ts_ms long, arrival_ms long"
CLICK_TIMES = "user_id string, ts_ms long, seq long, url string"

# Nine clicks of three users, in arrival order.
NINE = [
    (1, "Mary", "./home", 1000), (2, "Bob", "./cart", 2000), (3, "Alice", "./prod?id=100", 3000),
    (4, "Bob", "./prod?id=1", 3300), (5, "Bob", "./home", 3500), (6, "Alice", "./prod?id=200", 3200),
    (7, "Bob", "./prod?id=2", 3800), (8, "Bob", "./prod?id=3", 4200), (9, "Mary", None, 5000),
]


def _clicks(spark, rows=NINE):
    return spark.createDataFrame([(s, u, r, t, s * 100) for s, u, r, t in rows], CLICK)


def test_running_matches_plain_window_across_buckets(spark):
    df = _clicks(spark)
    out = running(df, ["user_id"], [F.col("arrival_ms"), F.col("seq")], F.floor(F.col("arrival_ms") / 250),
                  [Agg("n", "count", F.lit(1)), Agg("m", "max", F.col("ts_ms")), Agg("p", "max", F.col("ts_ms"))])
    got = {r["seq"]: (r["n"], r["m"]) for r in out.collect()}
    assert got[8] == (5, 4200) and got[5] == (3, 3500) and got[9] == (2, 5000)
    excl = running(df, [], [F.col("arrival_ms")], F.floor(F.col("arrival_ms") / 300),
                   [Agg("before", "max", F.col("ts_ms"))], exclusive=True)
    got = {r["seq"]: r["before"] for r in excl.collect()}
    assert got[1] is None and got[2] == 1000 and got[7] == 3500


def test_null_keys_form_one_sequence(spark):
    rows = [(1, None, "a", 1), (2, None, None, 2), (3, None, "b", 3)]
    out = running(_clicks(spark, rows), ["user_id"], [F.col("seq")], F.col("seq"), [Agg("n", "count", F.col("url"))])
    assert sorted((r["seq"], r["n"]) for r in out.collect()) == [(1, 1), (2, 1), (3, 2)]


def test_count_changelog_trace(spark):
    out = count_changelog(_clicks(spark), "user_id", "url", [F.col("arrival_ms"), F.col("seq")], F.lit(0))
    ops = [r["op"] for r in out.collect()]
    assert ops.count("+I") == 3 and ops.count("-U") == 5 and ops.count("+U") == 5


def test_running_leader_newer_row_wins_ties(spark):
    out = running_leader(_clicks(spark), "user_id", ["arrival_ms", "seq"], F.lit(0))
    got = {r["seq"]: (r["leader_key"], r["leader_cnt"]) for r in out.collect()}
    assert got[1] == ("Mary", 1) and got[2] == ("Bob", 1) and got[3] == ("Alice", 1)
    assert got[4] == ("Bob", 2) and got[6] == ("Bob", 3) and got[9] == ("Bob", 5)


def test_sliding_and_cumulate_boundaries(spark):
    rows = [(1, "u", "a", 0), (2, "u", "a", 4999), (3, "u", "a", 5000), (4, "u", "a", 9999)]
    out = windows.sliding_count(_clicks(spark, rows), ["url"], "ts_ms", 10_000, 5_000)
    got = sorted((r["window_start_ms"], r["cnt"]) for r in out.collect())
    assert got == [(-5000, 2), (0, 4), (5000, 2)]
    hourly = [(1, "Alice", "x", 0), (2, "Alice", "y", 1_800_000), (3, "Bob", None, 10)]
    cum = windows.cumulate_count(_clicks(spark, hourly), ["user_id"], "ts_ms", 3_600_000, 1_800_000, F.col("url"))
    got = sorted((r["user_id"], r["window_end_ms"], r["cnt"]) for r in cum.collect())
    assert got == [("Alice", 1_800_000, 1), ("Alice", 3_600_000, 2), ("Bob", 1_800_000, 0), ("Bob", 3_600_000, 0)]


def test_session_gap_is_inclusive(spark):
    rows = [(1, "u", "a", 1000), (2, "u", "a", 3000), (3, "u", "a", 3000), (4, "u", "a", 5001)]
    out = windows.session_windows(_clicks(spark, rows), ["user_id"], "ts_ms", 2000, ["seq"], 1000)
    got = sorted((r["seq"], r["session_start_ms"]) for r in out.collect())
    assert got == [(1, 1000), (2, 1000), (3, 1000), (4, 5001)]


def test_window_and_interval_joins(spark):
    left = spark.createDataFrame([("a", 1000), ("a", 2000), ("b", 1000), ("b", 2000)], "key string, lt long")
    right = spark.createDataFrame([("a", 3000), ("a", 4000), ("b", 4000), ("b", 5500)], "key string, rt long")
    assert joins.window_join(left, right, "key", "lt", "rt", 5000).count() == 6
    orders = spark.createDataFrame([("Alice", 5000), ("Bob", 20000)], "key string, lt long")
    clicks = spark.createDataFrame([("Alice", 3000), ("Alice", 3500), ("Alice", 16000), ("Bob", 15000), ("Bob", 30000), ("Bob", 23000)], "key string, rt long")
    got = sorted((r["key"], r["rt"]) for r in joins.interval_join(orders, clicks, "key", "lt", "rt", -5000, 10000).collect())
    assert got == [("Alice", 3000), ("Alice", 3500), ("Bob", 15000), ("Bob", 23000), ("Bob", 30000)]


def test_cogroup_keeps_one_sided_windows(spark):
    left = spark.createDataFrame([("a", 1000), ("a", 2000)], "k string, ts long")
    right = spark.createDataFrame([("b", 5100)], "k string, ts long")
    got = {(r["k"], r["window_start_ms"]): (r["l"], r["r"]) for r in joins.window_cogroup(left, right, "k", "ts", 5000, "l", "r").collect()}
    assert got == {("a", 0): ([1000, 2000], []), ("b", 5000): ([], [5100])}


def test_reconcile_statuses(spark):
    app = spark.createDataFrame([("o1", "app", 1000), ("o2", "app", 2000), ("o3", "app", 3000), ("o1", "app", 1000), ("o5", "web", 0)],
                                "order_id string, channel string, ts_ms long")
    prov = spark.createDataFrame([("o1", "paynet", "success", 3000), ("o2", "paynet", "success", 7000),
                                  ("o4", "walletx", None, 100), ("o5", "paynet", "failed", 6000)],
                                 "order_id string, channel string, status string, ts_ms long")
    got = sorted((r["order_id"], r["status"]) for r in reconcile_frames(app, prov).collect())
    assert got == [("o1", "matched"), ("o2", "matched"), ("o3", "app_only"), ("o4", "provider_only"),
                   ("o5", "app_only"), ("o5", "provider_only")]


def test_rule_match_uses_rule_in_force(spark):
    actions = spark.createDataFrame(
        [(1, "Alice", "login", 1000), (2, "Alice", "pay", 2000), (3, "Bob", "login", 3000), (4, "Bob", "buy", 6000)],
        "seq long, user_id string, action string, ts_ms long")
    rules = spark.sql("SELECT 1 AS rule_id, 'login' AS action1, 'pay' AS action2, timestamp_millis(0) AS valid_from "
                      "UNION ALL SELECT 2, 'login', 'buy', timestamp_millis(5000)")
    got = [(r["user_id"], r["rule_id"]) for r in joins.rule_match(actions, rules, bucket_ms=1000).collect()]
    assert sorted(got) == [("Alice", 1), ("Bob", 2)]
    # Over the size limit the rule table is joined by shuffle instead of broadcast.
    shuffled = joins.rule_match(actions, rules, bucket_ms=1000, broadcast_max_rows=1)
    assert sorted((r["user_id"], r["rule_id"]) for r in shuffled.collect()) == [("Alice", 1), ("Bob", 2)]


def _logins(spark, rows):
    return spark.createDataFrame(rows, "seq long, user_id string, ip string, event_type string, ts_ms long")


LOGINS = [
    (1, "user_1", "ip1", "fail", 2000), (2, "user_1", "ip2", "fail", 3000), (3, "user_2", "ip3", "fail", 4000),
    (4, "user_1", None, "fail", 5000), (5, "user_2", "ip3", "success", 6000), (6, "user_2", "ip3", "fail", 7000),
    (7, "user_2", "ip3", "fail", 8000),
]


def test_login_failures_in_event_time(spark):
    got = [(r["user_id"], r["first_ts_ms"], r["second_ts_ms"], r["third_ts_ms"]) for r in login_fail_detect_frame(_logins(spark, LOGINS)).collect()]
    assert got == [("user_1", 2000, 3000, 5000)]
    four = [(i, "u", None, "fail", i * 10) for i in range(1, 5)]
    assert login_fail_detect_frame(_logins(spark, four)).count() == 2
    # A success that arrives first but happened between failures breaks the run.
    mixed = [(1, "u", None, "success", 25), (2, "u", None, "fail", 10), (3, "u", None, "fail", 20), (4, "u", None, "fail", 30)]
    assert login_fail_detect_frame(_logins(spark, mixed)).count() == 0


def test_state_machine_equals_adjacent_runs(spark):
    import random

    rng = random.Random(7)
    rows = [(i, f"u{rng.randrange(3)}", None, rng.choice(["fail", "fail", "success", "odd"]), i) for i in range(400)]
    df = _logins(spark, rows)
    machine = state_machine(df, "user_id", ["seq"], "event_type", LOGIN_STATES, LOGIN_TRANSITIONS, LOGIN_ALERTS,
                            "initial", F.floor(F.col("seq") / 37))
    runs = adjacent_runs(df, "user_id", ["seq"], F.col("event_type") == "fail", 3, ["seq"], F.floor(F.col("seq") / 53))
    assert sorted(r["seq"] for r in machine.collect()) == sorted(r["members"][-1]["seq"] for r in runs.collect())


def test_order_timeouts(spark):
    ev = spark.createDataFrame(
        [("u1", "order_1", "create", 1000), ("u2", "order_2", "create", 2000), ("u1", "order_3", "create", 3000),
         ("u1", "order_1", "pay", 5000), ("u1", "order_3", "pay", 6000), ("u1", "order_3", "pay", 6000),
         ("u2", "order_2", "pay", 902000), ("u9", "order_9", "pay", 10), ("u1", None, "create", 1)],
        "user_id string, order_id string, event_type string, ts_ms long")
    got = sorted((r["order_id"], r["status"], r["pay_ts_ms"]) for r in order_outcomes(ev).collect())
    assert got == [("order_1", "paid", 5000), ("order_2", "timeout", None), ("order_3", "paid", 6000)]
    pay_at_create = spark.createDataFrame([("u", "o", "pay", 100), ("u", "o", "create", 100)],
                                          "user_id string, order_id string, event_type string, ts_ms long")
    assert [r["status"] for r in order_outcomes(pay_at_create).collect()] == ["paid"]


def test_late_data_classes(spark):
    # One url; arrival order is seq.
    times = [1000, 11000, 9000, 12000, 8000, 72000, 7000]
    df = spark.createDataFrame([(i + 1, "u", "./a", t, i + 1) for i, t in enumerate(times)], CLICK)
    wm = lateness.with_watermark_ms(df, "ts_ms", 2000, bucket_ms=3)
    got = {r["seq"]: r["watermark_ms"] for r in wm.collect()}
    assert got[1] is None and got[2] == -1001 and got[5] == 9999 and got[7] == 69999
    classified = lateness.classify_window_lateness(wm, "ts_ms", 10_000, 60_000)
    cls = {r["seq"]: r["late_class"] for r in classified.collect()}
    assert cls[5] == "accepted" and cls[7] == "too_late" and cls[4] == "on_time"
    counts = lateness.late_window_counts(classified, "url", ("arrival_ms", "seq"))
    got = sorted((r["window_start_ms"], r["emission"], r["kind"], r["cnt"]) for r in counts.collect())
    assert got[:2] == [(0, 1, "on_time", 2), (0, 2, "late_update", 3)]


def test_periodic_counts(spark):
    rows = [(1, "u", "a", 1000), (2, "u", "a", 5000), (3, "u", "a", 11000), (4, "u", "a", 11001), (5, "u", "a", 40000), (6, "u", "a", 11001)]
    out = periodic_counts(_clicks(spark, rows), "user_id", "ts_ms", 10_000, bucket_ms=7000)
    got = sorted((r["timer_ms"], r["pv"]) for r in out.collect())
    assert got == [(11000, 3), (21001, 5), (50000, 6)]


@pytest.mark.parametrize("exclusive", [False, True])
@pytest.mark.parametrize("keys", [["k"], []])
def test_running_values_agree_however_the_input_is_read(spark, keys, exclusive):
    rows = [(("a", "b", None)[i % 3], i * 7 % 50, None if i % 11 == 0 else i * i % 13) for i in range(50)]
    df = spark.createDataFrame(rows, "k string, at long, v long")
    aggs = [Agg("n", "count", F.col("v")), Agg("total", "sum", F.col("v")), Agg("top", "max", F.struct("v", "at")), Agg("low", "min", F.col("v"))]
    want = []
    for k, at, v in rows:
        before = [r for r in rows if (not keys or r[0] == k) and (r[1] < at or (r[1] == at and not exclusive))]
        some = [r[2] for r in before if r[2] is not None]
        want.append((at, len(some), sum(some), min(some, default=None)))
    found = [
        {tuple(r) for r in running(df, keys, [F.asc("at")], F.floor(F.col("at") / 10), aggs, exclusive=exclusive, read_once=once).collect()}
        for once in (False, True)
    ]
    assert found[0] == found[1]
    assert sorted((r[1], r[3], r[4], r[6]) for r in found[1]) == sorted(want)


@pytest.mark.parametrize("exclusive", [False, True])
def test_only_busy_keys_are_cut_into_buckets(spark, exclusive):
    rows = [("a" if i % 4 else (None, "b", "c")[i % 3], i, i * i % 13) for i in range(60)]
    df = spark.createDataFrame(rows, "k string, at long, v long")
    bucket = F.floor(F.col("at") / 10)
    dealt = in_buckets(df, ["k"], bucket, 20).groupBy("k").agg(F.count_distinct(DEALT[1]).alias("buckets"))
    assert {r["k"]: r["buckets"] for r in dealt.collect()} == {"a": 6, "b": 0, "c": 0, None: 0}
    aggs = [Agg("n", "count", F.lit(1)), Agg("top", "max", F.struct("v", "at"))]
    found = [
        {tuple(r) for r in running(df, ["k"], [F.asc("at")], bucket, aggs, exclusive=exclusive, busy_rows=busy).collect()}
        for busy in (0, 4, 20, 100)
    ]
    assert all(f == found[0] for f in found) and len(found[0]) == 60


def test_sessions_deal_rows_out_once_and_busy_users_keep_their_sessions(spark):
    times = [0, 1500, 3500, 5501, 5501, 9000, 10_999, 13_000, 13_001]
    clicks = spark.createDataFrame([(u, t, i, "./home") for u in ("a", None) for i, t in enumerate(times)] + [("b", 1, 99, "./cart")], CLICK_TIMES)
    found = [windows.session_windows(clicks, ["user_id"], "ts_ms", 2000, ["seq"], 1000, busy) for busy in (0, 5, 50)]
    starts = [{(r["user_id"], r["seq"]): r["session_start_ms"] for r in f.collect()} for f in found]
    assert starts[0] == starts[1] == starts[2]
    assert [starts[0]["a", i] for i in range(9)] == [0, 0, 0, 5501, 5501, 9000, 9000, 13_000, 13_000]
    assert shuffles_of(windows.session_windows(clicks, ["user_id"], "ts_ms", 2000, ["seq"]), "url") == 1


def test_rows_are_sorted_before_they_are_placed_by_key(spark):
    rows = spark.createDataFrame([(i, ("a", "b", None)[i % 3]) for i in range(30)], "seq long, user_id string")
    placed = partitioning.partition_by_key(rows, 4, "user_id")
    assert "Sort [user_id" in placed._jdf.queryExecution().executedPlan().toString().split("Exchange", 1)[1]
    found = placed.groupBy("user_id").agg(F.count_distinct("part").alias("parts"), F.count(F.lit(1)).alias("rows")).collect()
    assert {tuple(r) for r in found} == {("a", 1, 10), ("b", 1, 10), (None, 1, 10)}


def _counts_before_the_shuffle(df):
    """Whether tasks that read files also hold a table of counts."""
    return "HashAggregate" in df._jdf.queryExecution().executedPlan().toString().rsplit("Exchange", 1)[1]


def test_distinct_values_of_sliding_windows_are_dealt_out_before_they_are_counted(spark):
    clicks = spark.createDataFrame([("a", 0), ("a", 1), ("a", 4000), ("b", 4500), ("a", 13_000)], "user_id string, ts_ms long")
    out = windows.sliding_distinct(clicks, [], "ts_ms", "user_id", 10_000, 2_000)
    got = {r["window_start_ms"]: (r["pv"], r["uv"]) for r in out.collect()}
    assert got == {
        -8000: (2, 1), -6000: (2, 1), -4000: (4, 2), -2000: (4, 2), 0: (4, 2), 2000: (2, 2), 4000: (3, 2),
        6000: (1, 1), 8000: (1, 1), 10_000: (1, 1), 12_000: (1, 1),
    }
    assert not _counts_before_the_shuffle(out)


def test_running_counts_of_a_window_skip_steps_without_rows_and_nulls(spark):
    clicks = spark.createDataFrame([("a", 0, "x"), ("a", 3500, "x"), ("a", 3600, None), ("b", 9000, None)], "url string, ts_ms long, v string")
    out = windows.cumulate_count(clicks, ["url"], "ts_ms", 5_000, 1_000, F.col("v"))
    got = sorted((r["url"], r["window_end_ms"], r["cnt"]) for r in out.collect())
    assert got == [("a", 1000, 1), ("a", 2000, 1), ("a", 3000, 1), ("a", 4000, 2), ("a", 5000, 2), ("b", 10_000, 0)]
    assert not _counts_before_the_shuffle(out)


def test_sliding_counts_are_dealt_out_before_they_are_counted(spark):
    clicks = spark.createDataFrame([("a", 0), ("a", 6000), (None, 6000)], "user_id string, ts_ms long")
    out = windows.sliding_count(clicks, ["user_id"], "ts_ms", 10_000, 5_000)
    got = {(r["user_id"], r["window_start_ms"]): r["cnt"] for r in out.collect()}
    assert got == {("a", -5000): 1, ("a", 0): 2, ("a", 5000): 1, (None, 0): 1, (None, 5000): 1}
    assert not _counts_before_the_shuffle(out)
