"""Jobs joining two feeds: orders with clicks, app payments with provider
callbacks, actions with versioned rules, and feed unions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.text import ascii_lower
from eventflow.operators import joins, transforms
from eventflow.plans._common import EVENT_BUCKET_MS, clicks
from eventflow.sources.tables import read_table

FIVE_S = 5_000


def _creates(spark: SparkSession, base_dir: str) -> DataFrame:
    return (
        read_table(spark, base_dir, "order_events")
        .where((F.col("event_type") == "create") & F.col("user_id").isNotNull() & F.col("ts_ms").isNotNull())
        .select("user_id", "order_id", F.col("ts_ms").alias("order_ts_ms"))
    )


def _clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return (
        clicks(spark, base_dir)
        .where(F.col("user_id").isNotNull() & F.col("ts_ms").isNotNull())
        .select("user_id", F.col("seq").alias("click_seq"), F.col("url").alias("click_url"), F.col("ts_ms").alias("click_ts_ms"))
    )


def window_join(spark: SparkSession, base_dir: str, size_ms: int = FIVE_S) -> DataFrame:
    """Order creations paired with the same user's clicks in the same 5-second window."""
    out = joins.window_join(_creates(spark, base_dir), _clicks(spark, base_dir), "user_id", "order_ts_ms", "click_ts_ms", size_ms)
    return out.select("user_id", "window_start_ms", "order_id", "order_ts_ms", "click_seq", "click_url", "click_ts_ms")


_CREATES_CLICKS_SQL = """
WITH o AS (SELECT user_id, order_id, ts_ms AS order_ts_ms FROM order_events
           WHERE event_type = 'create' AND user_id IS NOT NULL AND ts_ms IS NOT NULL),
c AS (SELECT user_id, seq AS click_seq, url AS click_url, ts_ms AS click_ts_ms FROM click_log
      WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL)
"""

WINDOW_JOIN_SQL = _CREATES_CLICKS_SQL + """
SELECT o.user_id, o.order_ts_ms - (((o.order_ts_ms % 5000) + 5000) % 5000) AS window_start_ms,
       o.order_id, o.order_ts_ms, c.click_seq, c.click_url, c.click_ts_ms
FROM o JOIN c ON o.user_id = c.user_id
 AND o.order_ts_ms - (((o.order_ts_ms % 5000) + 5000) % 5000) = c.click_ts_ms - (((c.click_ts_ms % 5000) + 5000) % 5000)
"""


def interval_join(spark: SparkSession, base_dir: str, lower_ms: int = -5_000, upper_ms: int = 10_000) -> DataFrame:
    """Order creations paired with the same user's clicks from 5 s before to 10 s after."""
    out = joins.interval_join(
        _creates(spark, base_dir), _clicks(spark, base_dir), "user_id", "order_ts_ms", "click_ts_ms", lower_ms, upper_ms
    )
    return out.select("user_id", "order_id", "order_ts_ms", "click_seq", "click_url", "click_ts_ms")


INTERVAL_JOIN_SQL = _CREATES_CLICKS_SQL + """
SELECT o.user_id, o.order_id, o.order_ts_ms, c.click_seq, c.click_url, c.click_ts_ms
FROM o JOIN c ON o.user_id = c.user_id AND c.click_ts_ms BETWEEN o.order_ts_ms - 5000 AND o.order_ts_ms + 10000
"""


def window_cogroup(spark: SparkSession, base_dir: str, size_ms: int = FIVE_S) -> DataFrame:
    """Per user and 5-second window, the sorted times of order creations and of clicks."""
    left = _creates(spark, base_dir).select("user_id", F.col("order_ts_ms").alias("ts_ms"))
    right = _clicks(spark, base_dir).select("user_id", F.col("click_ts_ms").alias("ts_ms"))
    out = joins.window_cogroup(left, right, "user_id", "ts_ms", size_ms, "order_times", "click_times")
    return out.select("user_id", "window_start_ms", "window_end_ms", "order_times", "click_times")


WINDOW_COGROUP_SQL = _CREATES_CLICKS_SQL + """
, t AS (SELECT user_id, order_ts_ms AS ts, 0 AS side FROM o UNION ALL SELECT user_id, click_ts_ms, 1 FROM c)
SELECT user_id, ts - (((ts % 5000) + 5000) % 5000) AS window_start_ms, ts - (((ts % 5000) + 5000) % 5000) + 5000 AS window_end_ms,
       coalesce(list_sort(list(ts) FILTER (WHERE side = 0)), []) AS order_times,
       coalesce(list_sort(list(ts) FILTER (WHERE side = 1)), []) AS click_times
FROM t GROUP BY ALL
"""


def _app(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "app_payments")


def _provider(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "provider_payments")


def history_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """App payments joined with provider callbacks on order id over all history."""
    app = _app(spark, base_dir).select("order_id", F.col("channel").alias("app_channel"), F.col("ts_ms").alias("app_ts_ms"))
    prov = _provider(spark, base_dir).select(
        "order_id", F.col("channel").alias("provider_channel"), F.col("status").alias("provider_status"),
        F.col("ts_ms").alias("provider_ts_ms"),
    )
    out = joins.history_join(app, prov, "order_id")
    return out.select("order_id", "app_channel", "app_ts_ms", "provider_channel", "provider_status", "provider_ts_ms")


HISTORY_JOIN_SQL = """
SELECT a.order_id, a.channel AS app_channel, a.ts_ms AS app_ts_ms, p.channel AS provider_channel,
       p.status AS provider_status, p.ts_ms AS provider_ts_ms
FROM app_payments a JOIN provider_payments p ON a.order_id = p.order_id
"""


def reconcile_frames(app: DataFrame, provider: DataFrame, tolerance_ms: int = FIVE_S) -> DataFrame:
    """Reconcile one app row and one provider row per order (after deduplication)."""
    a = joins.earliest_per_key(app.select("order_id", "channel", "ts_ms"), "order_id", ["ts_ms", "channel"])
    p = joins.earliest_per_key(provider.select("order_id", "channel", "status", "ts_ms"), "order_id", ["ts_ms", "channel", "status"])
    return joins.reconcile(
        a, p, "order_id",
        {"channel": "app_channel", "ts_ms": "app_ts_ms"},
        {"channel": "provider_channel", "status": "provider_status", "ts_ms": "provider_ts_ms"},
        "ts_ms", "ts_ms", tolerance_ms, "app_only", "provider_only",
    )


def reconcile_payments(spark: SparkSession, base_dir: str, tolerance_ms: int = FIVE_S) -> DataFrame:
    """Per order: matched within 5 seconds, or the side that is missing or too far apart."""
    return reconcile_frames(_app(spark, base_dir), _provider(spark, base_dir), tolerance_ms)


RECONCILE_PAYMENTS_SQL = """
WITH a0 AS (SELECT DISTINCT * FROM app_payments),
a AS (SELECT order_id, channel AS a_ch, ts_ms AS a_ts FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts_ms, channel) AS rn FROM a0) WHERE rn = 1),
p0 AS (SELECT DISTINCT * FROM provider_payments),
p AS (SELECT order_id, channel AS p_ch, status AS p_st, ts_ms AS p_ts FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts_ms, channel, status NULLS FIRST) AS rn FROM p0) WHERE rn = 1),
j AS (SELECT coalesce(a.order_id, p.order_id) AS order_id, a_ch, a_ts, p_ch, p_st, p_ts FROM a FULL OUTER JOIN p ON a.order_id = p.order_id)
SELECT order_id, 'matched' AS status, a_ch AS app_channel, a_ts AS app_ts_ms, p_ch AS provider_channel, p_st AS provider_status, p_ts AS provider_ts_ms
FROM j WHERE a_ts IS NOT NULL AND p_ts IS NOT NULL AND abs(p_ts - a_ts) <= 5000
UNION ALL
SELECT order_id, 'app_only', a_ch, a_ts, NULL, NULL, NULL FROM j WHERE a_ts IS NOT NULL AND NOT (p_ts IS NOT NULL AND abs(p_ts - a_ts) <= 5000)
UNION ALL
SELECT order_id, 'provider_only', NULL, NULL, p_ch, p_st, p_ts FROM j WHERE p_ts IS NOT NULL AND NOT (a_ts IS NOT NULL AND abs(p_ts - a_ts) <= 5000)
"""


def order_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's first times in the order service, the app and the providers, and whether all three agree on payment.

    ``feeds_agree`` is true when all three feeds show a payment or none does.
    Event types and statuses are compared without outer spaces and in any case.
    """
    events = read_table(spark, base_dir, "order_events").select("order_id", ascii_lower(F.trim("event_type")).alias("kind"), "ts_ms")
    app = _app(spark, base_dir).select("order_id", F.lit("app").alias("kind"), "ts_ms")
    confirmed = F.when(ascii_lower(F.trim("status")) == "success", "confirmed")
    provider = _provider(spark, base_dir).select("order_id", confirmed.alias("kind"), "ts_ms")
    known = events.withColumn("kind", F.when(F.col("kind").isin("create", "pay", "cancel"), F.col("kind")))
    first = {"create": "created_ms", "pay": "paid_ms", "cancel": "cancelled_ms", "app": "app_ms", "confirmed": "confirmed_ms"}
    orders = known.unionByName(app).unionByName(provider).where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        *[F.min(F.when(F.col("kind") == kind, F.col("ts_ms"))).alias(name) for kind, name in first.items()],
        *[F.count(F.when(F.col("kind") == kind, 1)).alias(f"__{kind}") for kind in ("pay", "app", "confirmed")],
    )
    paid = F.col("__pay") > 0
    agree = (paid == (F.col("__app") > 0)) & (paid == (F.col("__confirmed") > 0))
    return orders.select("order_id", *first.values(), agree.alias("feeds_agree"))


ORDER_LEDGER_SQL = """
WITH e AS (SELECT order_id, lower(trim(event_type, ' ')) AS k, ts_ms FROM order_events),
p AS (SELECT order_id, ts_ms FROM provider_payments WHERE lower(trim(status, ' ')) = 'success'),
o AS (SELECT order_id FROM order_events UNION SELECT order_id FROM app_payments UNION SELECT order_id FROM provider_payments)
SELECT order_id,
       (SELECT min(ts_ms) FROM e WHERE e.order_id = o.order_id AND k = 'create') AS created_ms,
       (SELECT min(ts_ms) FROM e WHERE e.order_id = o.order_id AND k = 'pay') AS paid_ms,
       (SELECT min(ts_ms) FROM e WHERE e.order_id = o.order_id AND k = 'cancel') AS cancelled_ms,
       (SELECT min(ts_ms) FROM app_payments a WHERE a.order_id = o.order_id) AS app_ms,
       (SELECT min(ts_ms) FROM p WHERE p.order_id = o.order_id) AS confirmed_ms,
       CAST(order_id IN (SELECT order_id FROM e WHERE k = 'pay' AND order_id IS NOT NULL) AS INT)
         + CAST(order_id IN (SELECT order_id FROM app_payments WHERE order_id IS NOT NULL) AS INT)
         + CAST(order_id IN (SELECT order_id FROM p WHERE order_id IS NOT NULL) AS INT) IN (0, 3) AS feeds_agree
FROM o WHERE order_id IS NOT NULL
"""


def write_reconciliation(result: DataFrame, path: str) -> None:
    """Write matched and unmatched orders as separate outputs ``status=<name>``."""
    result.write.mode("overwrite").partitionBy("status").parquet(path)


def rule_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts where a user's previous and current actions equal the rule in force."""
    actions = read_table(spark, base_dir, "user_actions").select("seq", "user_id", "action", "ts_ms")
    rules = read_table(spark, base_dir, "action_rules")
    return joins.rule_match(actions, rules, bucket_ms=EVENT_BUCKET_MS)


RULE_MATCH_SQL = """
WITH a AS (
  SELECT seq, user_id, action, ts_ms,
         lag(action) OVER (PARTITION BY user_id ORDER BY ts_ms, seq) AS prev_action,
         lag(seq) OVER (PARTITION BY user_id ORDER BY ts_ms, seq) AS prev_seq
  FROM user_actions
), r AS (
  SELECT rule_id, action1, action2, epoch_ms(valid_from) AS f,
         lead(epoch_ms(valid_from)) OVER (ORDER BY valid_from) AS t
  FROM action_rules
)
SELECT a.seq, a.user_id, a.ts_ms, a.prev_seq, r.rule_id, r.action1, r.action2
FROM a JOIN r ON a.ts_ms >= r.f AND (r.t IS NULL OR a.ts_ms < r.t)
WHERE a.prev_seq IS NOT NULL AND a.prev_action = r.action1 AND a.action = r.action2
"""


def union_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bag union of both payment feeds over their common columns."""
    return transforms.union_all([_app(spark, base_dir), _provider(spark, base_dir)], ["order_id", "channel", "ts_ms"])


UNION_ALL_SQL = """
SELECT order_id, channel, ts_ms FROM app_payments UNION ALL SELECT order_id, channel, ts_ms FROM provider_payments
"""


def connect_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Login attempts and user actions as one labelled feed."""
    logins = read_table(spark, base_dir, "login_events")
    actions = read_table(spark, base_dir, "user_actions")
    return transforms.label_feeds(
        [
            (logins, "login", {"seq": F.col("seq"), "user_id": F.col("user_id"), "detail": F.col("event_type"), "ts_ms": F.col("ts_ms")}),
            (actions, "action", {"seq": F.col("seq"), "user_id": F.col("user_id"), "detail": F.col("action"), "ts_ms": F.col("ts_ms")}),
        ]
    )


CONNECT_MAP_SQL = """
SELECT 'login' AS kind, seq, user_id, event_type AS detail, ts_ms FROM login_events
UNION ALL SELECT 'action', seq, user_id, action, ts_ms FROM user_actions
"""


def reconcile_summary(spark: SparkSession, base_dir: str, tolerance_ms: int = FIVE_S) -> DataFrame:
    """Per day, app channel and provider channel: how many orders matched or
    were seen on one side only, from the reconciliation's own rows."""
    rows = reconcile_payments(spark, base_dir, tolerance_ms)
    day = F.coalesce(F.col("app_ts_ms"), F.col("provider_ts_ms"))
    return rows.groupBy(
        (day - F.pmod(day, F.lit(86_400_000))).alias("day_start_ms"), "app_channel", "provider_channel", "status"
    ).agg(F.count(F.lit(1)).alias("orders"))


RECONCILE_SUMMARY_SQL = (
    "SELECT coalesce(app_ts_ms, provider_ts_ms) - (((coalesce(app_ts_ms, provider_ts_ms) % 86400000) + 86400000) % 86400000) "
    "AS day_start_ms, app_channel, provider_channel, status, count(*) AS orders FROM ("
    + RECONCILE_PAYMENTS_SQL
    + ") GROUP BY ALL"
)
