"""Per-user results of a click stream that live on from batch to batch.

Sessions and the side-by-side view of orders and clicks are tables that late
rows still change.  Running counts, the most active user and follow-up timers give
every result once.  Clicks arrive in the order ``(arrival_ms, seq)``; within it,
no result depends on how the stream is cut into batches.
"""

from __future__ import annotations

from collections.abc import Mapping, Set

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.functions.time import bucket_start
from eventflow.operators.patterns import run_machine
from eventflow.operators.prefix import Agg, in_buckets, running, running_in_buckets, time_bucket
from eventflow.plans.sequences import LOGIN_ALERTS, LOGIN_STATES, LOGIN_TRANSITIONS
from eventflow.streaming.batches import read_batches, write_for_batch
from eventflow.streaming.carried import Carried, RevisedTable, start_carried, with_arrival_watermark

MINUTE, HOUR = 60_000, 3_600_000

ACTIVITY = "seq bigint, user_id string, cnt bigint, max_ts_ms bigint, max_seq bigint, max_url string"
LEADERS = "seq bigint, leader_user_id string, leader_cnt bigint"
FOLLOW_UPS = "user_id string, fire_ms bigint, armed bigint, pv bigint"
SESSION_PARTS = "user_id string, first_ms bigint, last_ms bigint, cnt bigint"
SIDE_BY_SIDE = "user_id string, window_start_ms bigint, order_times array<bigint>, click_times array<bigint>"


def _arrival_running(rows: DataFrame, keys: list[str], *aggs: Agg) -> DataFrame:
    return running(rows, keys, [F.asc("arrival_ms"), F.asc("seq")], time_bucket("arrival_ms", MINUTE), list(aggs))


def start_user_activity(clicks: DataFrame, output: str, state: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """After each click: its user's clicks so far, and their latest one by event time (the earlier arrival on ties)."""
    best = "struct<ts_ms:bigint,before_ms:bigint,before_seq:bigint,url:string>"
    users = Carried(f"{state}/users", f"user_id string, cnt bigint, latest {best}")

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("user_id IS NOT NULL")
        latest = F.when(F.col("ts_ms").isNotNull(), F.struct(
            "ts_ms", (-F.col("arrival_ms")).alias("before_ms"), (-F.col("seq")).alias("before_seq"), "url"
        ))
        held = users.before(batch.sparkSession, batch_id)
        # The state comes first: it reads the batch once, and the running values find it cached for their readings.
        new = rows.select("user_id", F.lit(1).cast("bigint").alias("cnt"), latest.alias("latest"))
        users.save(held.unionByName(new).groupBy("user_id").agg(F.sum("cnt").alias("cnt"), F.max("latest").alias("latest")), batch_id)
        earlier = held.select("user_id", F.col("cnt").alias("cnt_before"), F.col("latest").alias("latest_before"))
        seen = _arrival_running(rows, ["user_id"], Agg("cnt", "count", F.lit(1)), Agg("latest", "max", latest)).join(earlier, "user_id", "left")
        top = F.greatest("latest", "latest_before")
        write_for_batch(seen.select(
            "seq", "user_id", (F.col("cnt") + F.coalesce("cnt_before", F.lit(0))).alias("cnt"),
            top["ts_ms"].alias("max_ts_ms"), (-top["before_seq"]).alias("max_seq"), top["url"].alias("max_url"),
        ), output, batch_id)

    return start_carried(clicks, step, checkpoint, "user_activity", trigger)


def read_user_activity(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, output, ACTIVITY).drop("batch_id")


def start_running_leader(clicks: DataFrame, output: str, state: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """After each click: the user with most clicks so far; of equal ones, the one who clicked last."""
    users = Carried(f"{state}/users", "user_id string, cnt bigint")
    leaders = Carried(f"{state}/leader", "cnt bigint, arrival_ms bigint, seq bigint, user_id string")
    place = ["cnt", "arrival_ms", "seq", "user_id"]

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("user_id IS NOT NULL")
        held = users.before(batch.sparkSession, batch_id)
        counted = _arrival_running(rows, ["user_id"], Agg("cnt", "count", F.lit(1)))
        counted = counted.join(held.withColumnRenamed("cnt", "before"), "user_id", "left").select(
            (F.col("cnt") + F.coalesce("before", F.lit(0))).alias("cnt"), "arrival_ms", "seq", "user_id"
        ).persist()
        led = _arrival_running(counted, [], Agg("leader", "max", F.struct(*place)))
        first = leaders.before(batch.sparkSession, batch_id).first()
        if first:
            known = F.struct(*[F.lit(first[c]).alias(c) for c in place])
            led = led.withColumn("leader", F.greatest("leader", known))
        write_for_batch(led.select("seq", F.col("leader.user_id").alias("leader_user_id"), F.col("leader.cnt").alias("leader_cnt")), output, batch_id)
        top = leaders.before(batch.sparkSession, batch_id).unionByName(counted).agg(F.max(F.struct(*place)).alias("top"))
        leaders.save(top.where("top IS NOT NULL").select("top.*"), batch_id)
        new = rows.groupBy("user_id").agg(F.count("*").alias("cnt"))
        users.save(held.unionByName(new).groupBy("user_id").agg(F.sum("cnt").alias("cnt")), batch_id)
        counted.unpersist()

    return start_carried(clicks, step, checkpoint, "running_leader", trigger)


def read_running_leader(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, output, LEADERS).drop("batch_id")


def start_follow_up_timers(
    clicks: DataFrame, output: str, state: str, checkpoint: str, after_ms: int = 10_000, delay_ms: int = 2_000, trigger: dict | None = None
) -> StreamingQuery:
    """``after_ms`` of event time after each click, its user's clicks up to then.

    Clicks behind the watermark they met are dropped.  Any number of timers may be
    pending for a user; clicks that share a millisecond share a timer.  A timer
    fires in the batch whose watermark reaches it, when no click before it can
    count any more.  Clicks whose timers fired are kept as one number per user.
    """
    pending = Carried(f"{state}/pending", "user_id string, ts_ms bigint, cnt bigint")
    settled = Carried(f"{state}/settled", "user_id string, pv bigint")

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrivals = with_arrival_watermark(batch, batch_id, state, delay_ms)
        new = arrivals.rows.where("user_id IS NOT NULL AND ts_ms > watermark_ms").select("user_id", "ts_ms", F.lit(1).cast("bigint").alias("cnt"))
        held = pending.before(spark, batch_id).unionByName(new).groupBy("user_id", "ts_ms").agg(F.sum("cnt").alias("cnt")).persist()
        fires = F.col("ts_ms") + after_ms <= arrivals.after
        before = settled.before(spark, batch_id)
        # The state comes first: it reads the held clicks once, and the running values find them cached for their readings.
        done = held.where(fires).groupBy("user_id").agg(F.sum("cnt").alias("pv"))
        settled.save(before.unionByName(done).groupBy("user_id").agg(F.sum("pv").alias("pv")), batch_id)
        pending.save(held.where(~fires), batch_id)
        # One reading gives clicks and timers in one order of time: a timer comes after the clicks of its own millisecond.
        timer = F.col("timer")
        moments = held.withColumn("timer", F.explode(F.array(F.lit(0), F.lit(1)))).where((timer == 0) | fires).select(
            "user_id", (F.col("ts_ms") + timer * after_ms).alias("at_ms"), (F.col("cnt") * (1 - timer)).alias("clicks"), (F.col("cnt") * timer).alias("armed")
        )
        counted = running(moments, ["user_id"], [F.asc("at_ms"), F.asc("armed")], time_bucket("at_ms", MINUTE), [Agg("pv", "sum", F.col("clicks"))])
        fired = counted.where("armed > 0").join(before.withColumnRenamed("pv", "earlier"), "user_id", "left")
        write_for_batch(fired.select(
            "user_id", F.col("at_ms").alias("fire_ms"), "armed", (F.col("pv") + F.coalesce("earlier", F.lit(0))).alias("pv")
        ), output, batch_id)
        held.unpersist()

    return start_carried(clicks.select("seq", "user_id", "ts_ms", "arrival_ms"), step, checkpoint, "follow_up_timers", trigger)


def read_follow_up_timers(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, output, FOLLOW_UPS).drop("batch_id")


def _joined(parts: DataFrame, keys: list[str], gap_ms: int) -> DataFrame:
    """Parts of sessions with equal ``keys``, joined where no more than ``gap_ms`` lies between them."""
    in_time = Window.partitionBy(*keys).orderBy("first_ms", "last_ms")
    apart = F.col("first_ms") - F.max("last_ms").over(in_time.rowsBetween(Window.unboundedPreceding, -1)) > gap_ms
    numbered = parts.withColumn("apart", apart.cast("int")).withColumn("nth", F.coalesce(F.sum("apart").over(in_time), F.lit(0)))
    return numbered.groupBy(*keys, "nth").agg(
        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"), F.sum("cnt").alias("cnt")
    ).drop("nth")


def start_session_count(
    clicks: DataFrame, table: str, state: str, checkpoint: str, gap_ms: int = 2_000, trigger: dict | None = None
) -> StreamingQuery:
    """Keep a table of user sessions current; no click is dropped for being late.

    The table holds each minute's part of a session, so a late click rewrites the
    hour it falls into, however long its session is.  A click between two
    parts joins them into one.  ``read_sessions`` gives whole sessions.
    """
    parts = RevisedTable(table, SESSION_PARTS, state)

    def merge(rows: DataFrame) -> DataFrame:
        return _joined(rows.withColumn("minute", time_bucket("first_ms", MINUTE)), ["user_id", "hour", "minute"], gap_ms).drop("minute")

    def step(batch: DataFrame, batch_id: int) -> None:
        new = batch.where("user_id IS NOT NULL AND ts_ms IS NOT NULL").groupBy("user_id", F.col("ts_ms").alias("first_ms")).agg(F.count("*").alias("cnt"))
        parts.revise(new.withColumn("last_ms", F.col("first_ms")).withColumn("hour", time_bucket("first_ms", HOUR)), merge, batch_id)

    return start_carried(clicks, step, checkpoint, "session_count", trigger)


def read_sessions(spark: SparkSession, table: str, gap_ms: int = 2_000) -> DataFrame:
    """``user_id, session_start_ms, session_end_ms, cnt``: all sessions as they stand."""
    dealt, order = in_buckets(RevisedTable(table, SESSION_PARTS).read(spark), ["user_id"], time_bucket("first_ms", HOUR)), [F.asc("first_ms")]
    seen = running_in_buckets(dealt, order, [Agg("until", "max", F.col("last_ms"))], exclusive=True)
    opens = F.when(F.col("until").isNull() | (F.col("first_ms") - F.col("until") > gap_ms), F.col("first_ms"))
    labelled = running_in_buckets(seen.withColumn("opens", opens), order, [Agg("session_start_ms", "max", F.col("opens"))])
    return labelled.groupBy("user_id", "session_start_ms").agg(
        (F.max("last_ms") + gap_ms).alias("session_end_ms"), F.sum("cnt").alias("cnt")
    )


def start_window_cogroup(
    orders: DataFrame, clicks: DataFrame, table: str, state: str, checkpoint: str, size_ms: int = 5_000, trigger: dict | None = None
) -> StreamingQuery:
    """Keep order creations and clicks side by side per user and window, whichever stream runs ahead.

    No row is dropped for being late; it revises the row of its window.
    """
    windows = RevisedTable(table, SIDE_BY_SIDE, state)
    created = orders.where("event_type = 'create'").select("user_id", "ts_ms", F.lit(True).alias("is_order"))
    both = created.unionByName(clicks.select("user_id", "ts_ms", F.lit(False).alias("is_order")))

    def merge(rows: DataFrame) -> DataFrame:
        gathered = [F.sort_array(F.flatten(F.collect_list(side))).alias(side) for side in ("order_times", "click_times")]
        return rows.groupBy("user_id", "window_start_ms", "hour").agg(*gathered)

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("user_id IS NOT NULL AND ts_ms IS NOT NULL").withColumn("window_start_ms", bucket_start("ts_ms", size_ms))
        new = rows.groupBy("user_id", "window_start_ms").agg(
            F.collect_list(F.when(F.col("is_order"), F.col("ts_ms"))).alias("order_times"),
            F.collect_list(F.when(~F.col("is_order"), F.col("ts_ms"))).alias("click_times"),
        )
        windows.revise(new.withColumn("hour", time_bucket("window_start_ms", HOUR)), merge, batch_id)

    return start_carried(both, step, checkpoint, "window_cogroup", trigger)


def read_window_cogroup(spark: SparkSession, table: str, size_ms: int = 5_000) -> DataFrame:
    rows = RevisedTable(table, SIDE_BY_SIDE).read(spark)
    return rows.select("user_id", "window_start_ms", (F.col("window_start_ms") + size_ms).alias("window_end_ms"), "order_times", "click_times")


def start_login_state_machine(
    logins: DataFrame, output: str, state: str, checkpoint: str, states: list[str] = LOGIN_STATES,
    transitions: Mapping[tuple[str, str], str] = LOGIN_TRANSITIONS, alerts: Set[tuple[str, str]] = LOGIN_ALERTS,
    otherwise: str = LOGIN_STATES[0], trigger: dict | None = None,
) -> StreamingQuery:
    """Run a transition table over each user's logins in the order of ``seq``, and write the rows that alert.

    By default every failure after two straight ones alerts.  Each user's state lives on
    from batch to batch; users in the first state need none.
    """
    users = Carried(f"{state}/users", "user_id string, state string")

    def step(batch: DataFrame, batch_id: int) -> None:
        held = users.before(batch.sparkSession, batch_id)
        rows = batch.select("user_id", "seq", "ts_ms", "event_type")
        alerted, left = run_machine(
            rows, "user_id", ["seq"], "event_type", states, transitions, alerts, otherwise, F.floor(F.col("seq") / 50_000), held
        )
        write_for_batch(alerted.select("user_id", "seq", "ts_ms"), output, batch_id)
        users.save(held.join(left, "user_id", "left_anti").unionByName(left).where(F.col("state") != states[0]), batch_id)

    return start_carried(logins, step, checkpoint, "login_state_machine", trigger)


def read_login_state_machine(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, output, "user_id string, seq bigint, ts_ms bigint").drop("batch_id")


USER_ACTIVITY_SQL = """
SELECT seq, user_id, count(*) OVER w AS cnt, max(ts_ms) OVER w AS max_ts_ms, best.seq AS max_seq, best.url AS max_url
FROM (
  SELECT *, max(CASE WHEN ts_ms IS NOT NULL THEN {'t': ts_ms, 'a': -arrival_ms, 's': -seq, 'seq': seq, 'url': url} END)
            OVER (PARTITION BY user_id ORDER BY arrival_ms, seq) AS best
  FROM click_log WHERE user_id IS NOT NULL
) WINDOW w AS (PARTITION BY user_id ORDER BY arrival_ms, seq)
"""

FOLLOW_UP_TIMERS_SQL = """
WITH w AS (
  SELECT *, max(ts_ms) OVER (ORDER BY arrival_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm
  FROM click_log
), k AS (
  SELECT user_id, ts_ms, count(*) AS armed FROM w
  WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL AND (wm IS NULL OR ts_ms > wm) GROUP BY ALL
)
SELECT user_id, ts_ms + 10000 AS fire_ms, armed,
       CAST(sum(armed) OVER (PARTITION BY user_id ORDER BY ts_ms RANGE BETWEEN UNBOUNDED PRECEDING AND 10000 FOLLOWING) AS BIGINT) AS pv
FROM k
"""
