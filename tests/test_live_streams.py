"""Live click streams equal the batch jobs, however the feed is cut, across restarts and with late clicks.

The clicks are made up for the test.
"""

from __future__ import annotations

import random

import duckdb
import pytest

from eventflow.plans import click_lateness, click_running, click_windows, feeds
from eventflow.sources.tables import CLICK_SCHEMA, LOGIN_SCHEMA, ORDER_EVENT_SCHEMA
from eventflow.streaming import live_users, live_windows

FAR = 4_102_444_800_000
NOW = {"availableNow": True}
START = 1_700_000_000_000


def _clicks():
    """Two minutes of clicks; some arrive seconds late, some over a minute, and some lack a value."""
    rng = random.Random(9)
    rows, arrival = [], START
    for seq in range(1, 301):
        arrival += rng.choice([0, 200, 600, 900])
        ts = arrival - rng.choice([0, 0, 0, 1500, 4000, 15_000, 75_000])
        rows.append((seq, rng.choice(["a", "b", " a", None]), rng.choice(["./x", "./y", None]), None if seq % 40 == 0 else ts, arrival))
    return rows


CLICKS = _clicks()
ORDERS = [(u, f"o{i}", kind, t) for i, (_, u, _, t, _) in enumerate(CLICKS[::7]) for kind in ("create", "pay")]
END = (10_000, "end", "end", FAR, FAR)


def _feed(spark, scratch, start, cuts, clicks=CLICKS):
    """Run the job on one part of the feed after the other; each run resumes from the checkpoint."""
    bounds = [0, *cuts, len(clicks)]
    for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
        rows = clicks[a:b] + [END] * (b == len(clicks))
        spark.createDataFrame(rows, CLICK_SCHEMA).coalesce(1).write.parquet(f"{scratch}/feed/part-{i}")
        stream = spark.readStream.schema(CLICK_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{scratch}/feed")
        assert start(stream).awaitTermination(300)


def _sql(query):
    con = duckdb.connect()
    con.execute(f"CREATE TABLE click_log ({CLICK_SCHEMA.replace('STRING', 'VARCHAR')})")
    con.executemany("INSERT INTO click_log VALUES (?, ?, ?, ?, ?)", CLICKS)
    con.execute(f"CREATE TABLE order_events ({ORDER_EVENT_SCHEMA.replace('STRING', 'VARCHAR')})")
    con.executemany("INSERT INTO order_events VALUES (?, ?, ?, ?)", ORDERS)
    result = con.execute(query)
    return [d[0] for d in result.description], sorted(result.fetchall(), key=repr)


def _same(got, query, without_end=None):
    columns, want = _sql(query)
    rows = got.where(without_end) if without_end else got
    assert want and sorted(map(tuple, rows.select(*columns).collect()), key=repr) == want


def _readings(monkeypatch, module):
    """How many tables, cached ones included, the plan of each result reads that ``module`` writes from now on."""
    readings, write = [], module.write_for_batch

    def counted(df, *args):
        readings.append(df._jdf.queryExecution().optimizedPlan().collectLeaves().size())
        write(df, *args)

    monkeypatch.setattr(module, "write_for_batch", counted)
    return readings


CUTS = pytest.mark.parametrize("cuts", [[], [90, 91, 200]])


@CUTS
def test_late_clicks_revise_their_window(spark, scratch, cuts):
    _feed(spark, scratch, lambda s: live_windows.start_late_data_url_count(
        s, f"{scratch}/out", f"{scratch}/late", f"{scratch}/state", f"{scratch}/ckpt", trigger=NOW), cuts)
    _same(live_windows.read_late_data_url_count(spark, f"{scratch}/out"), click_lateness.LATE_DATA_URL_COUNT_SQL)
    _same(live_windows.read_late_clicks(spark, f"{scratch}/late"), click_lateness.LATE_ROWS_SQL)


@CUTS
def test_open_windows_report_every_second(spark, scratch, cuts):
    _feed(spark, scratch, lambda s: live_windows.start_early_url_count(s, f"{scratch}/out", f"{scratch}/state", f"{scratch}/ckpt", trigger=NOW), cuts)
    _same(live_windows.read_early_url_count(spark, f"{scratch}/out"), live_windows.EARLY_URL_COUNT_SQL)


@CUTS
def test_visitors_of_each_window(spark, scratch, cuts):
    _feed(spark, scratch, lambda s: live_windows.start_window_visitors(s, f"{scratch}/out", f"{scratch}/state", f"{scratch}/ckpt", trigger=NOW), cuts)
    _same(live_windows.read_window_visitors(spark, f"{scratch}/out"), live_windows.WINDOW_VISITORS_SQL)


@CUTS
def test_activity_after_each_click(spark, scratch, cuts):
    _feed(spark, scratch, lambda s: live_users.start_user_activity(s, f"{scratch}/out", f"{scratch}/state", f"{scratch}/ckpt", trigger=NOW), cuts)
    _same(live_users.read_user_activity(spark, f"{scratch}/out"), live_users.USER_ACTIVITY_SQL, "user_id != 'end'")


def test_activity_counts_every_delivery(spark, scratch):
    """Clicks that come twice count twice, also in the next batch; one without a time or user is no latest click."""
    clicks = [
        (1, "a", "./x", START, START), (1, "a", "./x", START, START), (2, "", None, START, START), (3, "b", "./x", None, START + 1),
        (1, "a", "./x", START, START), (4, None, "./z", START + 9, START + 2), (5, "b", None, START, START + 3), (6, "", "./y", START, START + 4),
    ]
    _feed(spark, scratch, lambda s: live_users.start_user_activity(s, f"{scratch}/out", f"{scratch}/state", f"{scratch}/ckpt", trigger=NOW), [4, 7], clicks)
    got = live_users.read_user_activity(spark, f"{scratch}/out").where("user_id != 'end'").select("user_id", "cnt", "seq", "max_ts_ms", "max_seq", "max_url")
    assert sorted(map(tuple, got.collect())) == [
        ("", 1, 2, START, 2, None), ("", 2, 6, START, 2, None),
        ("a", 1, 1, START, 1, "./x"), ("a", 2, 1, START, 1, "./x"), ("a", 3, 1, START, 1, "./x"),
        ("b", 1, 3, None, None, None), ("b", 2, 5, START, 5, None),
    ]


@pytest.mark.parametrize("start", [live_users.start_user_activity, live_users.start_follow_up_timers])
def test_clicks_are_cached_once(spark, scratch, monkeypatch, start):
    """Cached tables are filled before the running values read them side by side."""
    filled, write = [], live_users.write_for_batch

    def noted(df, *args):
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        cached = [leaf for leaf in map(leaves.apply, range(leaves.size())) if leaf.nodeName() == "InMemoryRelation"]
        filled.extend(leaf.cacheBuilder().isCachedColumnBuffersLoaded() for leaf in cached)
        write(df, *args)

    monkeypatch.setattr(live_users, "write_for_batch", noted)
    _feed(spark, scratch, lambda s: start(s, f"{scratch}/out", f"{scratch}/state", f"{scratch}/ckpt", trigger=NOW), [150])
    assert filled and all(filled)


@CUTS
def test_leader_after_each_click(spark, scratch, cuts):
    _feed(spark, scratch, lambda s: live_users.start_running_leader(s, f"{scratch}/out", f"{scratch}/state", f"{scratch}/ckpt", trigger=NOW), cuts)
    _same(live_users.read_running_leader(spark, f"{scratch}/out"), click_running.RUNNING_LEADER_SQL, f"seq != {END[0]}")


@CUTS
def test_follow_up_timers(spark, scratch, cuts):
    _feed(spark, scratch, lambda s: live_users.start_follow_up_timers(s, f"{scratch}/out", f"{scratch}/state", f"{scratch}/ckpt", trigger=NOW), cuts)
    _same(live_users.read_follow_up_timers(spark, f"{scratch}/out"), live_users.FOLLOW_UP_TIMERS_SQL)


def test_clicks_of_one_millisecond_share_a_timer(spark, scratch):
    """Also when they arrive twice or in several batches; clicks without a user or a time set none."""
    a, b = START, START + 10_000
    clicks = [
        (1, "a", "./x", a, a), (1, "a", "./x", a, a), (2, None, "./x", a, a), (3, "a", None, a, a + 1), (4, "a", "./x", None, a + 2),
        (5, "", "./x", a + 1, a + 3), (6, "a", "./y", b, b), (7, "a", "./y", b + 1, b + 1),
    ]
    _feed(spark, scratch, lambda s: live_users.start_follow_up_timers(s, f"{scratch}/out", f"{scratch}/state", f"{scratch}/ckpt", trigger=NOW), [1, 3], clicks)
    got = live_users.read_follow_up_timers(spark, f"{scratch}/out").select("user_id", "fire_ms", "armed", "pv").collect()
    assert sorted(map(tuple, got)) == [
        ("", a + 10_001, 1, 1), ("a", a + 10_000, 3, 4), ("a", b + 10_000, 1, 5), ("a", b + 10_001, 1, 5)
    ]


def test_clicks_and_timers_come_from_one_reading(spark, scratch, monkeypatch):
    """Rows, busy users and their totals take two readings each at most, and the users' settled clicks one."""
    readings = _readings(monkeypatch, live_users)
    _feed(spark, scratch, lambda s: live_users.start_follow_up_timers(s, f"{scratch}/out", f"{scratch}/state", f"{scratch}/ckpt", trigger=NOW), [150])
    assert len(readings) == 2 and max(readings) <= 5


@CUTS
def test_sessions_stay_current(spark, scratch, cuts):
    _feed(spark, scratch, lambda s: live_users.start_session_count(s, f"{scratch}/table", f"{scratch}/state", f"{scratch}/ckpt", trigger=NOW), cuts)
    _same(live_users.read_sessions(spark, f"{scratch}/table"), click_windows.SESSION_COUNT_SQL, "user_id != 'end'")


def test_a_late_click_joins_two_sessions(spark, scratch):
    for i, times in enumerate([(59_000, 62_500), (60_800,)]):
        rows = [(t, "u", "./x", t, t) for t in times]
        spark.createDataFrame(rows, CLICK_SCHEMA).write.parquet(f"{scratch}/feed/part-{i}")
        stream = spark.readStream.schema(CLICK_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{scratch}/feed")
        assert live_users.start_session_count(stream, f"{scratch}/table", f"{scratch}/state", f"{scratch}/ckpt", trigger=NOW).awaitTermination(300)
        got = sorted(tuple(r) for r in live_users.read_sessions(spark, f"{scratch}/table").collect())
        assert got == ([("u", 59_000, 61_000, 1), ("u", 62_500, 64_500, 1)] if i == 0 else [("u", 59_000, 64_500, 3)])


@CUTS
def test_orders_and_clicks_side_by_side(spark, scratch, cuts):
    spark.createDataFrame(ORDERS, ORDER_EVENT_SCHEMA).repartition(3).write.parquet(f"{scratch}/orders")

    def start(clicks):
        orders = spark.readStream.schema(ORDER_EVENT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/orders")
        return live_users.start_window_cogroup(orders, clicks, f"{scratch}/table", f"{scratch}/state", f"{scratch}/ckpt", trigger=NOW)

    _feed(spark, scratch, start, cuts)
    _same(live_users.read_window_cogroup(spark, f"{scratch}/table"), feeds.WINDOW_COGROUP_SQL, "user_id != 'end'")


@pytest.mark.parametrize("size", [3, 40])
def test_login_states_live_on(spark, scratch, size):
    rng = random.Random(2)
    logins = [(i, rng.choice("ab"), None, rng.choice(["fail", "fail", "fail", "success", "other"]), i) for i in range(1, size * 3)]
    failed, want = {}, []
    for seq, user, _, kind, ts in logins:
        failed[user] = failed.get(user, 0) + 1 if kind == "fail" else 0
        if failed[user] >= 3:
            want.append((user, seq, ts))
    for i in range(3):
        spark.createDataFrame(logins[i * size : (i + 1) * size], LOGIN_SCHEMA).write.parquet(f"{scratch}/feed/part-{i}")
        stream = spark.readStream.schema(LOGIN_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{scratch}/feed")
        query = live_users.start_login_state_machine(stream, f"{scratch}/out", f"{scratch}/state", f"{scratch}/ckpt", trigger=NOW)
        assert query.awaitTermination(300)
    assert sorted(map(tuple, live_users.read_login_state_machine(spark, f"{scratch}/out").collect())) == sorted(want)


def test_a_table_of_the_callers_own(spark, scratch):
    rows = [(i, "u", None, kind, i) for i, kind in enumerate(["open", "open", "shut", "open", "shut", "shut"])]
    spark.createDataFrame(rows, LOGIN_SCHEMA).write.parquet(f"{scratch}/feed")
    stream = spark.readStream.schema(LOGIN_SCHEMA).parquet(f"{scratch}/feed")
    live_users.start_login_state_machine(
        stream, f"{scratch}/out", f"{scratch}/state", f"{scratch}/ckpt", ["closed", "opened"], {("closed", "open"): "opened", ("opened", "open"): "opened"},
        {("closed", "shut"), ("opened", "open")}, "closed", NOW,
    ).awaitTermination(300)
    assert sorted(r.seq for r in live_users.read_login_state_machine(spark, f"{scratch}/out").collect()) == [1, 5]
