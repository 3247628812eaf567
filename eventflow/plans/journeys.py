"""Customer journeys: what visitors view in a session, where they go next,
which pages lead to orders, and orders that follow suspicious logins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.functions.text import ascii_lower
from eventflow.functions.time import bucket_start
from eventflow.operators.joins import latest_before
from eventflow.operators.prefix import DEALT, Agg, in_buckets, running, time_bucket
from eventflow.operators.windows import label_sessions, session_windows
from eventflow.plans._common import EVENT_BUCKET_MS, clicks
from eventflow.plans.sequences import FIFTEEN_MIN, order_outcomes
from eventflow.sources.tables import read_table

SESSION_GAP_MS = 2_000
DAY_MS = 86_400_000


def _timed_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return clicks(spark, base_dir).where(F.col("user_id").isNotNull() & F.col("ts_ms").isNotNull())


def session_top_urls(spark: SparkSession, base_dir: str, gap_ms: int = SESSION_GAP_MS, n: int = 2) -> DataFrame:
    """The ``n`` most viewed urls of each user session; ties go to the smaller url.

    Clicks are counted per session and url before they are ranked, so a
    session's task holds its distinct urls, not its clicks.
    """
    rows = _timed_clicks(spark, base_dir).select("user_id", "url", "ts_ms", "seq")
    session = ["user_id", "session_start_ms"]
    per_url = session_windows(rows, ["user_id"], "ts_ms", gap_ms, ["seq"], EVENT_BUCKET_MS).groupBy(*session, "url").agg(
        F.count(F.lit(1)).alias("cnt"), F.max("ts_ms").alias("last_ms")
    )
    order = Window.partitionBy(*session).orderBy(F.col("url").isNull(), F.desc("cnt"), "url")
    ranked = per_url.withColumn("rank", F.row_number().over(order)).withColumn(
        "session_end_ms", F.max("last_ms").over(Window.partitionBy(*session)) + gap_ms
    )
    return ranked.where((F.col("rank") <= n) & F.col("url").isNotNull()).select(
        *session, "session_end_ms", "rank", "url", "cnt"
    )


_SESSIONS_SQL = """
WITH o AS (
  SELECT *, lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms, seq) AS prev
  FROM click_log WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL
), s AS (
  SELECT user_id, url, ts_ms, seq, count(*) FILTER (WHERE prev IS NULL OR ts_ms - prev > 2000)
           OVER (PARTITION BY user_id ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS sid
  FROM o
)"""

SESSION_TOP_URLS_SQL = _SESSIONS_SQL + """
, e AS (SELECT user_id, sid, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms FROM s GROUP BY ALL),
c AS (SELECT user_id, sid, url, count(*) AS cnt FROM s WHERE url IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, sid ORDER BY cnt DESC, url) AS rank FROM c)
SELECT user_id, first_ms AS session_start_ms, last_ms + 2000 AS session_end_ms, rank, url, cnt
FROM r JOIN e USING (user_id, sid) WHERE rank <= 2
"""


def page_transitions(spark: SparkSession, base_dir: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """How often visitors move from one url to the next within a session, and each move's share of all moves from there.

    Redelivered clicks (same user, url and time) count once; clicks without
    a url keep a session alive but are no stop on the way.
    """
    dealt = in_buckets(_timed_clicks(spark, base_dir), ["user_id"], time_bucket("ts_ms", EVENT_BUCKET_MS))
    # Equal clicks share a bucket, so they are found where the sessions are built.
    rows = dealt.repartition(*DEALT).groupBy(*DEALT, "ts_ms", "url").agg(F.min("seq").alias("seq"))
    stop = F.when(F.col("url").isNotNull(), F.struct("ts_ms", "seq", "url"))
    visits = label_sessions(rows, "ts_ms", gap_ms, ["seq"], [Agg("stop", "max", stop)])
    moves = visits.where(F.col("url").isNotNull() & (F.col("stop.ts_ms") >= F.col("session_start_ms"))).groupBy(
        F.col("stop.url").alias("from_url"), F.col("url").alias("to_url")
    ).agg(F.count(F.lit(1)).alias("cnt"))
    return moves.withColumn("share", F.col("cnt") / F.sum("cnt").over(Window.partitionBy("from_url")))


PAGE_TRANSITIONS_SQL = _SESSIONS_SQL + """
, d AS (SELECT user_id, sid, url, ts_ms, min(seq) AS seq FROM s WHERE url IS NOT NULL GROUP BY ALL),
m AS (SELECT url AS from_url, lead(url) OVER (PARTITION BY user_id, sid ORDER BY ts_ms, seq) AS to_url FROM d)
SELECT *, cnt / sum(cnt) OVER (PARTITION BY from_url) AS share
FROM (SELECT from_url, to_url, count(*) AS cnt FROM m WHERE to_url IS NOT NULL GROUP BY ALL)
"""


def page_order_attribution(spark: SparkSession, base_dir: str, within_ms: int = FIFTEEN_MIN) -> DataFrame:
    """Per url: views, orders whose buyer clicked it last before ordering, and how many of them were paid in time."""
    log = clicks(spark, base_dir).where(F.col("url").isNotNull())
    orders = order_outcomes(read_table(spark, base_dir, "order_events"), within_ms).where(F.col("user_id").isNotNull())
    viewed = log.where(F.col("user_id").isNotNull() & F.col("ts_ms").isNotNull()).select("user_id", "ts_ms", "seq", "url")
    placed = latest_before(
        orders.select("user_id", F.col("create_ts_ms").alias("order_ts_ms"), "status"),
        viewed, "user_id", "order_ts_ms", ["ts_ms", "seq"], EVENT_BUCKET_MS, "click",
    )
    per_url = placed.where(F.col("click").isNotNull()).groupBy(F.col("click.url").alias("url")).agg(
        F.count(F.lit(1)).alias("orders"), F.count(F.when(F.col("status") == "paid", 1)).alias("paid_orders")
    )
    views = log.groupBy("url").agg(F.count(F.lit(1)).alias("views"))
    return views.join(per_url, "url", "left").na.fill(0, ["orders", "paid_orders"])


PAGE_ORDER_ATTRIBUTION_SQL = """
WITH e AS (SELECT DISTINCT * FROM order_events WHERE order_id IS NOT NULL AND ts_ms IS NOT NULL),
o AS (
  SELECT (SELECT arg_max(c.url, (c.ts_ms, c.seq)) FROM click_log c
          WHERE c.user_id = e.user_id AND c.url IS NOT NULL AND c.ts_ms <= e.ts_ms) AS url,
         EXISTS (SELECT 1 FROM e p WHERE p.order_id = e.order_id AND p.event_type = 'pay'
                 AND p.ts_ms BETWEEN e.ts_ms AND e.ts_ms + 899999) AS paid
  FROM e WHERE event_type = 'create' AND user_id IS NOT NULL
)
SELECT url, views, coalesce(orders, 0) AS orders, coalesce(paid_orders, 0) AS paid_orders
FROM (SELECT url, count(*) AS views FROM click_log WHERE url IS NOT NULL GROUP BY url)
LEFT JOIN (SELECT url, count(*) AS orders, count(*) FILTER (WHERE paid) AS paid_orders FROM o GROUP BY url) USING (url)
"""


def orders_after_suspicious_login(
    spark: SparkSession, base_dir: str, within_ms: int = FIFTEEN_MIN, min_failures: int = 3
) -> DataFrame:
    """Orders created soon after a login that succeeded right after ``min_failures`` or more straight failures."""
    attempts = read_table(spark, base_dir, "login_events")
    order, bucket = [F.col("ts_ms").asc(), F.col("seq").asc()], time_bucket("ts_ms", EVENT_BUCKET_MS)
    numbered = running(attempts, ["user_id"], order, bucket, [Agg("nth", "count", F.lit(1))])
    other = F.when(~F.col("event_type").eqNullSafe("fail"), F.col("nth"))
    runs = running(numbered, ["user_id"], order, bucket, [Agg("other", "max", other)], exclusive=True, read_once=True)
    suspicious = runs.withColumn("failures", F.col("nth") - 1 - F.coalesce("other", F.lit(0))).where(
        (F.col("event_type") == "success") & (F.col("failures") >= min_failures)
    ).select("user_id", F.col("ts_ms").alias("login_ts_ms"), F.col("seq").alias("login_seq"), F.col("ip").alias("login_ip"), "failures")
    orders = read_table(spark, base_dir, "order_events").where(
        (F.col("event_type") == "create") & F.col("user_id").isNotNull() & F.col("order_id").isNotNull() & F.col("ts_ms").isNotNull()
    ).select("order_id", "user_id", F.col("ts_ms").alias("order_ts_ms")).distinct()
    found = latest_before(orders, suspicious, "user_id", "order_ts_ms", ["login_ts_ms", "login_seq"], EVENT_BUCKET_MS, "login")
    return found.where(F.col("order_ts_ms") - F.col("login.login_ts_ms") < within_ms).select(
        "order_id", "user_id", "order_ts_ms", "login.login_seq", "login.login_ts_ms", "login.login_ip", "login.failures"
    )


ORDERS_AFTER_SUSPICIOUS_LOGIN_SQL = """
WITH n AS (
  SELECT *, count(*) FILTER (WHERE event_type IS DISTINCT FROM 'fail')
              OVER (PARTITION BY user_id ORDER BY ts_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run
  FROM login_events
), l AS (
  SELECT *, count(*) FILTER (WHERE event_type = 'fail') OVER (PARTITION BY user_id, run) AS failures FROM n
), o AS (
  SELECT DISTINCT order_id, user_id, ts_ms FROM order_events
  WHERE event_type = 'create' AND order_id IS NOT NULL AND user_id IS NOT NULL AND ts_ms IS NOT NULL
)
SELECT o.order_id, o.user_id, o.ts_ms AS order_ts_ms, l.seq AS login_seq, l.ts_ms AS login_ts_ms, l.ip AS login_ip, l.failures
FROM o JOIN l ON l.user_id = o.user_id AND l.event_type = 'success' AND l.failures >= 3 AND o.ts_ms - l.ts_ms BETWEEN 0 AND 899999
QUALIFY row_number() OVER (PARTITION BY o.order_id, o.user_id, o.ts_ms ORDER BY l.ts_ms DESC, l.seq DESC) = 1
"""


def daily_page_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views and distinct visitors per UTC day and page, redelivered clicks counted once.

    A page is a url without its query and closing slashes, A-Z in lower case;
    visitors are told apart without outer spaces.
    """
    once = _timed_clicks(spark, base_dir).where(F.col("url").isNotNull()).select("user_id", "url", "ts_ms").distinct()
    page = F.rtrim(ascii_lower(F.substring_index("url", "?", 1)), F.lit("/"))
    per_visitor = once.groupBy(
        bucket_start("ts_ms", DAY_MS).alias("day_start_ms"), page.alias("page"), F.trim("user_id").alias("visitor")
    ).agg(F.count(F.lit(1)).alias("views"))
    return per_visitor.groupBy("day_start_ms", "page").agg(F.sum("views").alias("views"), F.count(F.lit(1)).alias("visitors"))


DAILY_PAGE_TRAFFIC_SQL = """
SELECT ts_ms - (((ts_ms % 86400000) + 86400000) % 86400000) AS day_start_ms,
       rtrim(translate(string_split(url, '?')[1], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '/') AS page,
       count(*) AS views, count(DISTINCT trim(user_id, ' ')) AS visitors
FROM (SELECT DISTINCT user_id, url, ts_ms FROM click_log WHERE user_id IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL)
GROUP BY ALL
"""


def write_daily_traffic(traffic: DataFrame, path: str) -> None:
    """Write the table by day; a rerun replaces the days it holds and leaves the others."""
    traffic.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day_start_ms").parquet(path)
