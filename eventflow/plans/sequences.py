"""Sequence detection jobs: failed-login runs, the login state machine and
order payment timeouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.patterns import adjacent_runs, followed_by_within, state_machine
from eventflow.operators.prefix import time_bucket
from eventflow.plans._common import EVENT_BUCKET_MS
from eventflow.sources.tables import read_table

FIFTEEN_MIN = 900_000
SEQ_BUCKET = 50_000

# The login transition table: two failures arm the alarm, every further
# failure alerts; any other event returns to the initial state.
LOGIN_STATES = ["initial", "one_fail", "two_fail"]
LOGIN_TRANSITIONS = {
    ("initial", "fail"): "one_fail",
    ("one_fail", "fail"): "two_fail",
    ("two_fail", "fail"): "two_fail",
}
LOGIN_ALERTS = {("two_fail", "fail")}


def _logins(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "login_events")


def failed_runs(logins: DataFrame, n: int = 3) -> DataFrame:
    """Every ``n`` adjacent failed logins of a user in event-time order."""
    return adjacent_runs(
        logins, "user_id", ["ts_ms", "seq"], F.col("event_type") == "fail", n, ["seq", "ts_ms", "ip"],
        time_bucket("ts_ms", EVENT_BUCKET_MS),
    )


def login_fail_detect_frame(logins: DataFrame) -> DataFrame:
    """Three adjacent failed logins per user, with their sequence numbers and times."""
    m = F.col("members")
    return failed_runs(logins, 3).select(
        "user_id",
        m[0]["seq"].alias("first_seq"),
        m[2]["seq"].alias("third_seq"),
        m[0]["ts_ms"].alias("first_ts_ms"),
        m[1]["ts_ms"].alias("second_ts_ms"),
        m[2]["ts_ms"].alias("third_ts_ms"),
    )


def login_fail_detect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts on three consecutive failed logins of a user in event-time order."""
    return login_fail_detect_frame(_logins(spark, base_dir))


LOGIN_FAIL_DETECT_SQL = """
WITH o AS (
  SELECT user_id, seq, ts_ms, event_type,
         lead(seq, 1) OVER w AS s2, lead(seq, 2) OVER w AS s3,
         lead(ts_ms, 1) OVER w AS t2, lead(ts_ms, 2) OVER w AS t3,
         lead(event_type, 1) OVER w AS e2, lead(event_type, 2) OVER w AS e3
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq)
)
SELECT user_id, seq AS first_seq, s3 AS third_seq, ts_ms AS first_ts_ms, t2 AS second_ts_ms, t3 AS third_ts_ms
FROM o WHERE event_type = 'fail' AND e2 = 'fail' AND e3 = 'fail'
"""


def login_fail_repeated(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Every run of ``n`` adjacent failed logins, as lists of seq, time and ip."""
    m = F.col("members")
    return failed_runs(_logins(spark, base_dir), n).select(
        "user_id",
        F.element_at(m, -1)["seq"].alias("last_seq"),
        F.transform(m, lambda x: x["seq"]).alias("seqs"),
        F.transform(m, lambda x: x["ts_ms"]).alias("ts_list"),
        F.transform(m, lambda x: x["ip"]).alias("ips"),
    )


LOGIN_FAIL_REPEATED_SQL = """
WITH o AS (
  SELECT user_id, seq, ts_ms, ip, event_type,
         lag(seq, 1) OVER w AS s2, lag(seq, 2) OVER w AS s1,
         lag(ts_ms, 1) OVER w AS t2, lag(ts_ms, 2) OVER w AS t1,
         lag(ip, 1) OVER w AS i2, lag(ip, 2) OVER w AS i1,
         lag(event_type, 1) OVER w AS e2, lag(event_type, 2) OVER w AS e1
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq)
)
SELECT user_id, seq AS last_seq, [s1, s2, seq] AS seqs, [t1, t2, ts_ms] AS ts_list, [i1, i2, ip] AS ips
FROM o WHERE event_type = 'fail' AND e2 = 'fail' AND e1 = 'fail'
"""


def login_state_machine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The login transition table run over each user's attempts in arrival order."""
    logins = _logins(spark, base_dir).select("seq", "user_id", "event_type", "ts_ms")
    alerts = state_machine(
        logins, "user_id", ["seq"], "event_type", LOGIN_STATES, LOGIN_TRANSITIONS, LOGIN_ALERTS, "initial",
        F.floor(F.col("seq") / SEQ_BUCKET),
    )
    return alerts.select("user_id", "seq", "ts_ms")


LOGIN_STATE_MACHINE_SQL = """
WITH o AS (
  SELECT user_id, seq, ts_ms, event_type,
         lag(event_type, 1) OVER w AS e2, lag(event_type, 2) OVER w AS e1
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY seq)
)
SELECT user_id, seq, ts_ms FROM o WHERE event_type = 'fail' AND e2 = 'fail' AND e1 = 'fail'
"""


def order_outcomes(events: DataFrame, within_ms: int = FIFTEEN_MIN) -> DataFrame:
    """Each order creation with its first payment within the bound, or a timeout."""
    clean = events.where(F.col("order_id").isNotNull() & F.col("ts_ms").isNotNull()).dropDuplicates()
    matched = followed_by_within(
        clean, "order_id", "ts_ms", F.col("event_type") == "create", F.col("event_type") == "pay", within_ms
    )
    return matched.select(
        "order_id",
        "user_id",
        F.col("ts_ms").alias("create_ts_ms"),
        (F.col("ts_ms") + within_ms).alias("deadline_ms"),
        F.when(F.col("matched"), F.lit("paid")).otherwise(F.lit("timeout")).alias("status"),
        F.col("end_ts").alias("pay_ts_ms"),
    )


def order_timeout_detect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order creation: paid within 15 minutes, or timed out."""
    return order_outcomes(read_table(spark, base_dir, "order_events"))


ORDER_TIMEOUT_DETECT_SQL = """
WITH e AS (SELECT DISTINCT * FROM order_events WHERE order_id IS NOT NULL AND ts_ms IS NOT NULL),
c AS (SELECT * FROM e WHERE event_type = 'create'),
m AS (
  SELECT c.order_id, c.user_id, c.ts_ms AS create_ts_ms,
         (SELECT min(p.ts_ms) FROM e p WHERE p.order_id = c.order_id AND p.event_type = 'pay' AND p.ts_ms >= c.ts_ms) AS nxt
  FROM c
)
SELECT order_id, user_id, create_ts_ms, create_ts_ms + 900000 AS deadline_ms,
       CASE WHEN nxt IS NOT NULL AND nxt - create_ts_ms < 900000 THEN 'paid' ELSE 'timeout' END AS status,
       CASE WHEN nxt IS NOT NULL AND nxt - create_ts_ms < 900000 THEN nxt END AS pay_ts_ms
FROM m
"""


def order_payment_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order creations followed by their first payment within 15 minutes."""
    out = order_timeout_detect(spark, base_dir).where(F.col("status") == "paid")
    return out.select("order_id", "user_id", "create_ts_ms", "pay_ts_ms")


ORDER_PAYMENT_MATCH_SQL = (
    "SELECT order_id, user_id, create_ts_ms, pay_ts_ms FROM (" + ORDER_TIMEOUT_DETECT_SQL + ") WHERE status = 'paid'"
)


def order_timeouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order creations not paid within 15 minutes, at their deadline."""
    out = order_timeout_detect(spark, base_dir).where(F.col("status") == "timeout")
    return out.select("order_id", "user_id", "create_ts_ms", "deadline_ms")


ORDER_TIMEOUTS_SQL = (
    "SELECT order_id, user_id, create_ts_ms, deadline_ms FROM (" + ORDER_TIMEOUT_DETECT_SQL + ") WHERE status = 'timeout'"
)


def write_order_outcomes(outcomes: DataFrame, path: str) -> None:
    """Write paid and timed-out orders as separate outputs ``status=<name>``."""
    outcomes.write.mode("overwrite").partitionBy("status").parquet(path)


def hourly_order_conversion(spark: SparkSession, base_dir: str, within_ms: int = FIFTEEN_MIN) -> DataFrame:
    """Per hour of creation: orders created, paid within 15 minutes, timed out, and the paid share.

    Built on the per-creation outcomes, so its counts partition the starts
    exactly as ``order_timeout_detect`` does.
    """
    outcomes = order_timeout_detect(spark, base_dir)
    hourly = outcomes.groupBy((F.col("create_ts_ms") - F.pmod("create_ts_ms", F.lit(3_600_000))).alias("hour_start_ms")).agg(
        F.count(F.lit(1)).alias("created"),
        F.count(F.when(F.col("status") == "paid", 1)).alias("paid"),
        F.count(F.when(F.col("status") == "timeout", 1)).alias("timed_out"),
    )
    return hourly.withColumn("paid_share", F.round(F.col("paid") / F.col("created"), 6))


HOURLY_ORDER_CONVERSION_SQL = (
    "SELECT create_ts_ms - (((create_ts_ms % 3600000) + 3600000) % 3600000) AS hour_start_ms, count(*) AS created, "
    "count(*) FILTER (WHERE status = 'paid') AS paid, count(*) FILTER (WHERE status = 'timeout') AS timed_out, "
    "round(count(*) FILTER (WHERE status = 'paid') / count(*), 6) AS paid_share FROM ("
    + ORDER_TIMEOUT_DETECT_SQL
    + ") GROUP BY ALL"
)
