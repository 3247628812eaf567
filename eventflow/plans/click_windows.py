"""Windowed counts, distinct visitors and rankings over the click log.

Everything here is a grouped aggregate with map-side partial aggregation;
sliding and cumulating windows pre-aggregate per pane before rows are
copied into windows.  Rankings use ``row_number`` filters, which Spark
turns into a group limit on both sides of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators import ranking, windows
from eventflow.functions.arith import div_trunc
from eventflow.plans._common import EVENT_BUCKET_MS, arrival_bucket, arrival_order, clicks
from eventflow.operators.prefix import Agg, running

TEN_S = 10_000
HOUR = 3_600_000


def _with_url(spark: SparkSession, base_dir: str) -> DataFrame:
    return clicks(spark, base_dir).where(F.col("url").isNotNull() & F.col("ts_ms").isNotNull())


def _with_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return clicks(spark, base_dir).where(F.col("user_id").isNotNull() & F.col("ts_ms").isNotNull())


def url_view_count(spark: SparkSession, base_dir: str, size_ms: int = TEN_S) -> DataFrame:
    """Page views per url and tumbling window."""
    out = windows.tumbling_aggregate(_with_url(spark, base_dir), ["url"], "ts_ms", size_ms, [F.count(F.lit(1)).alias("cnt")])
    return out.select("url", "cnt", "window_start_ms", "window_end_ms")


URL_VIEW_COUNT_SQL = """
SELECT url, count(*) AS cnt, ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS window_start_ms,
       ts_ms - (((ts_ms % 10000) + 10000) % 10000) + 10000 AS window_end_ms
FROM click_log WHERE url IS NOT NULL AND ts_ms IS NOT NULL GROUP BY ALL
"""


def tumbling_count(spark: SparkSession, base_dir: str, size_ms: int = TEN_S) -> DataFrame:
    """Clicks per user and tumbling window."""
    out = windows.tumbling_aggregate(_with_user(spark, base_dir), ["user_id"], "ts_ms", size_ms, [F.count(F.lit(1)).alias("cnt")])
    return out.select("user_id", "window_start_ms", "window_end_ms", "cnt")


TUMBLING_COUNT_SQL = """
SELECT user_id, ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS window_start_ms,
       ts_ms - (((ts_ms % 10000) + 10000) % 10000) + 10000 AS window_end_ms, count(*) AS cnt
FROM click_log WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL GROUP BY ALL
"""


def window_avg_time(spark: SparkSession, base_dir: str, size_ms: int = TEN_S) -> DataFrame:
    """Mean click time per user and window, exact and truncated."""
    total = F.sum(F.col("ts_ms").cast("decimal(38,0)"))
    out = windows.tumbling_aggregate(
        _with_user(spark, base_dir), ["user_id"], "ts_ms", size_ms,
        [div_trunc(total, F.count(F.lit(1))).alias("avg_ts_ms"), F.count(F.lit(1)).alias("cnt")],
    )
    return out.select("user_id", "window_start_ms", "window_end_ms", "avg_ts_ms", "cnt")


WINDOW_AVG_TIME_SQL = """
SELECT user_id, ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS window_start_ms,
       ts_ms - (((ts_ms % 10000) + 10000) % 10000) + 10000 AS window_end_ms,
       CAST(sum(CAST(ts_ms AS HUGEINT)) // count(*) AS BIGINT) AS avg_ts_ms, count(*) AS cnt
FROM click_log WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL GROUP BY ALL
"""


def window_uv(spark: SparkSession, base_dir: str, size_ms: int = TEN_S) -> DataFrame:
    """Exact distinct visitors per tumbling window."""
    out = windows.tumbling_aggregate(
        _with_user(spark, base_dir), [], "ts_ms", size_ms, [F.countDistinct("user_id").alias("uv")]
    )
    return out.select("window_start_ms", "window_end_ms", "uv")


WINDOW_UV_SQL = """
SELECT ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS window_start_ms,
       ts_ms - (((ts_ms % 10000) + 10000) % 10000) + 10000 AS window_end_ms, count(DISTINCT user_id) AS uv
FROM click_log WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL GROUP BY ALL
"""


def _hll_estimate(col: str, lg_k: int) -> "F.Column":
    # A HyperLogLog sketch of at most 2^lg_k registers per group: exact
    # while a group is small, about 1.6% relative error at lg_k = 12.
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))).cast("bigint")


def approx_window_uv(spark: SparkSession, base_dir: str, size_ms: int = TEN_S, lg_k: int = 12) -> DataFrame:
    """Distinct visitors per tumbling window from a bounded-size HyperLogLog sketch."""
    out = windows.tumbling_aggregate(
        _with_user(spark, base_dir), [], "ts_ms", size_ms, [_hll_estimate("user_id", lg_k).alias("uv_est")]
    )
    return out.select("window_start_ms", "window_end_ms", "uv_est")


def approx_hourly_url_uv(spark: SparkSession, base_dir: str, lg_k: int = 12) -> DataFrame:
    """Distinct visitors per url and hour from a bounded-size HyperLogLog sketch."""
    rows = clicks(spark, base_dir).where(
        F.col("user_id").isNotNull() & F.col("url").isNotNull() & F.col("ts_ms").isNotNull()
    )
    out = windows.tumbling_aggregate(rows, ["url"], "ts_ms", HOUR, [_hll_estimate("user_id", lg_k).alias("uv_est")])
    return out.select("url", "window_start_ms", "window_end_ms", "uv_est")


def sliding_count(spark: SparkSession, base_dir: str, size_ms: int = TEN_S, slide_ms: int = 5_000) -> DataFrame:
    """Page views per url in 10-second windows sliding every 5 seconds."""
    out = windows.sliding_count(_with_url(spark, base_dir), ["url"], "ts_ms", size_ms, slide_ms)
    return out.select("url", "window_start_ms", "window_end_ms", "cnt")


SLIDING_COUNT_SQL = """
WITH w AS (
  SELECT url, ts_ms - (((ts_ms % 5000) + 5000) % 5000) AS s FROM click_log WHERE url IS NOT NULL AND ts_ms IS NOT NULL
  UNION ALL
  SELECT url, ts_ms - (((ts_ms % 5000) + 5000) % 5000) - 5000 FROM click_log WHERE url IS NOT NULL AND ts_ms IS NOT NULL
)
SELECT url, s AS window_start_ms, s + 10000 AS window_end_ms, count(*) AS cnt FROM w GROUP BY ALL
"""


def sliding_pv_per_uv(spark: SparkSession, base_dir: str, size_ms: int = TEN_S, slide_ms: int = 2_000) -> DataFrame:
    """Views, distinct visitors and views per visitor in sliding windows."""
    out = windows.sliding_distinct(_with_user(spark, base_dir), [], "ts_ms", "user_id", size_ms, slide_ms)
    return out.select(
        "window_start_ms", "window_end_ms", "pv", "uv", (F.col("pv") / F.col("uv")).cast("double").alias("pv_per_uv")
    )


SLIDING_PV_PER_UV_SQL = """
WITH w AS (
  SELECT user_id, ts_ms - (((ts_ms % 2000) + 2000) % 2000) - k * 2000 AS s
  FROM click_log, range(5) t(k) WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL
)
SELECT s AS window_start_ms, s + 10000 AS window_end_ms, count(*) AS pv, count(DISTINCT user_id) AS uv,
       count(*) / count(DISTINCT user_id) AS pv_per_uv
FROM w GROUP BY ALL
"""


def session_count(spark: SparkSession, base_dir: str, gap_ms: int = 2_000) -> DataFrame:
    """Clicks per user session; a gap over 2 seconds starts a new session."""
    labelled = windows.session_windows(_with_user(spark, base_dir), ["user_id"], "ts_ms", gap_ms, ["seq"], EVENT_BUCKET_MS)
    return labelled.groupBy("user_id", "session_start_ms").agg(
        (F.max("ts_ms") + gap_ms).alias("session_end_ms"), F.count(F.lit(1)).alias("cnt")
    )


SESSION_COUNT_SQL = """
WITH o AS (
  SELECT user_id, ts_ms, lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms, seq) AS prev
  FROM click_log WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL
), s AS (
  SELECT user_id, ts_ms,
         sum(CASE WHEN prev IS NULL OR ts_ms - prev > 2000 THEN 1 ELSE 0 END)
           OVER (PARTITION BY user_id ORDER BY ts_ms ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM o
)
SELECT user_id, min(ts_ms) AS session_start_ms, max(ts_ms) + 2000 AS session_end_ms, count(*) AS cnt
FROM s GROUP BY user_id, sid
"""


def count_window(spark: SparkSession, base_dir: str, size: int = 10, slide: int = 2) -> DataFrame:
    """On every second click of a user, how many of its last ten clicks exist."""
    rows = clicks(spark, base_dir).where(F.col("user_id").isNotNull())
    numbered = running(rows, ["user_id"], arrival_order(), arrival_bucket(), [Agg("n", "count", F.lit(1))])
    fired = numbered.where(F.col("n") % slide == 0)
    return fired.select("user_id", "n", "seq", F.least(F.col("n"), F.lit(size)).cast("bigint").alias("cnt"))


COUNT_WINDOW_SQL = """
WITH n AS (
  SELECT user_id, seq, row_number() OVER (PARTITION BY user_id ORDER BY arrival_ms, seq) AS n
  FROM click_log WHERE user_id IS NOT NULL
)
SELECT user_id, n, seq, least(n, 10) AS cnt FROM n WHERE n % 2 = 0
"""


def sql_tumble(spark: SparkSession, base_dir: str) -> DataFrame:
    """Urls per user per hour, written as SQL over a view of the clicks."""
    clicks(spark, base_dir).createOrReplaceTempView("clicks_for_tumble")
    return spark.sql(
        """
        SELECT user_id,
               ts_ms - pmod(ts_ms, 3600000) AS window_start_ms,
               ts_ms - pmod(ts_ms, 3600000) + 3600000 AS window_end_ms,
               count(url) AS cnt
        FROM clicks_for_tumble
        WHERE ts_ms IS NOT NULL
        GROUP BY user_id, ts_ms - pmod(ts_ms, 3600000)
        """
    )


SQL_TUMBLE_SQL = """
SELECT user_id, ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000) AS window_start_ms,
       ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000) + 3600000 AS window_end_ms, count(url) AS cnt
FROM click_log WHERE ts_ms IS NOT NULL GROUP BY ALL
"""


def cumulate_count(spark: SparkSession, base_dir: str, period_ms: int = HOUR, step_ms: int = 1_800_000) -> DataFrame:
    """Per user, urls from the start of each hour to every 30-minute step end."""
    rows = clicks(spark, base_dir).where(F.col("ts_ms").isNotNull())
    out = windows.cumulate_count(rows, ["user_id"], "ts_ms", period_ms, step_ms, value=F.col("url"))
    return out.select("user_id", "window_start_ms", "window_end_ms", "cnt")


CUMULATE_COUNT_SQL = """
WITH r AS (
  SELECT user_id, url, ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000) AS p,
         ts_ms - (((ts_ms % 1800000) + 1800000) % 1800000) + 1800000 AS first_end
  FROM click_log WHERE ts_ms IS NOT NULL
), e AS (
  SELECT user_id, url, p, first_end AS e FROM r
  UNION ALL SELECT user_id, url, p, p + 3600000 FROM r WHERE first_end < p + 3600000
)
SELECT user_id, p AS window_start_ms, e AS window_end_ms, count(url) AS cnt FROM e GROUP BY ALL
"""


def early_fire_count(spark: SparkSession, base_dir: str, size_ms: int = TEN_S, step_ms: int = 1_000) -> DataFrame:
    """Running views per url inside each 10-second window, at every second."""
    out = windows.cumulate_count(_with_url(spark, base_dir), ["url"], "ts_ms", size_ms, step_ms)
    return out.select("url", "window_start_ms", F.col("window_end_ms").alias("step_end_ms"), "cnt").withColumn(
        "window_end_ms", F.col("window_start_ms") + size_ms
    ).select("url", "window_start_ms", "window_end_ms", "step_end_ms", "cnt")


EARLY_FIRE_COUNT_SQL = """
WITH r AS (
  SELECT url, ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS s,
         ts_ms - (((ts_ms % 1000) + 1000) % 1000) + 1000 AS first_end
  FROM click_log WHERE url IS NOT NULL AND ts_ms IS NOT NULL
), e AS (
  SELECT url, s, first_end + k * 1000 AS e FROM r, range(10) t(k) WHERE first_end + k * 1000 <= s + 10000
)
SELECT url, s AS window_start_ms, s + 10000 AS window_end_ms, e AS step_end_ms, count(*) AS cnt FROM e GROUP BY ALL
"""


def sliding_top_urls(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """The two most viewed urls of each sliding window."""
    counts = windows.sliding_count(_with_url(spark, base_dir), ["url"], "ts_ms", TEN_S, 5_000)
    top = ranking.group_top_n(counts, ["window_start_ms"], "url", "cnt", n)
    return top.select("window_start_ms", "window_end_ms", "rank", "url", "cnt")


SLIDING_TOP_URLS_SQL = """
WITH w AS (
  SELECT url, ts_ms - (((ts_ms % 5000) + 5000) % 5000) AS s FROM click_log WHERE url IS NOT NULL AND ts_ms IS NOT NULL
  UNION ALL
  SELECT url, ts_ms - (((ts_ms % 5000) + 5000) % 5000) - 5000 FROM click_log WHERE url IS NOT NULL AND ts_ms IS NOT NULL
), c AS (SELECT url, s, count(*) AS cnt FROM w GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY s ORDER BY cnt DESC, url) AS INTEGER) AS rank FROM c)
SELECT s AS window_start_ms, s + 10000 AS window_end_ms, rank, url, cnt FROM r WHERE rank <= 2
"""


def sliding_top_users(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """The two most active users of each sliding window."""
    counts = windows.sliding_count(_with_user(spark, base_dir), ["user_id"], "ts_ms", TEN_S, 5_000)
    top = ranking.group_top_n(counts, ["window_start_ms"], "user_id", "cnt", n)
    return top.select("window_start_ms", "window_end_ms", "rank", "user_id", "cnt")


SLIDING_TOP_USERS_SQL = SLIDING_TOP_URLS_SQL.replace("url", "user_id")


def top_n(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """The two users with the most urls clicked over all input."""
    counts = clicks(spark, base_dir).where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count("url").alias("cnt"))
    return ranking.top_n(counts, "user_id", "cnt", n).select("rank", "user_id", "cnt")


TOP_N_SQL = """
WITH c AS (SELECT user_id, count(url) AS cnt FROM click_log WHERE user_id IS NOT NULL GROUP BY user_id),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY cnt DESC, user_id) AS INTEGER) AS rank FROM c)
SELECT rank, user_id, cnt FROM r WHERE rank <= 2
"""


def window_top_n(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """The two users with the most urls clicked in each hour."""
    counts = windows.tumbling_aggregate(_with_user(spark, base_dir), ["user_id"], "ts_ms", HOUR, [F.count("url").alias("cnt")])
    top = ranking.group_top_n(counts, ["window_start_ms"], "user_id", "cnt", n)
    return top.select("window_start_ms", "window_end_ms", "rank", "user_id", "cnt")


WINDOW_TOP_N_SQL = """
WITH c AS (
  SELECT user_id, ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000) AS s, count(url) AS cnt
  FROM click_log WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL GROUP BY ALL
), r AS (SELECT *, CAST(row_number() OVER (PARTITION BY s ORDER BY cnt DESC, user_id) AS INTEGER) AS rank FROM c)
SELECT s AS window_start_ms, s + 3600000 AS window_end_ms, rank, user_id, cnt FROM r WHERE rank <= 2
"""


def table_agg_top2(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """The two largest per-user counts of each tumbling window, as ranked values."""
    counts = windows.tumbling_aggregate(_with_user(spark, base_dir), ["user_id"], "ts_ms", TEN_S, [F.count(F.lit(1)).alias("value")])
    top = ranking.group_top_n(counts, ["window_start_ms"], None, "value", n)
    return top.select("window_start_ms", "window_end_ms", "value", "rank")


TABLE_AGG_TOP2_SQL = """
WITH c AS (
  SELECT user_id, ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS s, count(*) AS value
  FROM click_log WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL GROUP BY ALL
), r AS (SELECT *, CAST(row_number() OVER (PARTITION BY s ORDER BY value DESC) AS INTEGER) AS rank FROM c)
SELECT s AS window_start_ms, s + 10000 AS window_end_ms, value, rank FROM r WHERE rank <= 2
"""


def group_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-null urls per user; null users form one group."""
    return clicks(spark, base_dir).groupBy("user_id").agg(F.count("url").alias("cnt"))


GROUP_COUNT_SQL = "SELECT user_id, count(url) AS cnt FROM click_log GROUP BY user_id"


def window_aggregate(spark: SparkSession, base_dir: str, size_ms: int = TEN_S) -> DataFrame:
    """A caller's incremental aggregates per user and window: here views,
    distinct urls and the first and last click time."""
    from eventflow.operators.udfs import window_aggregate as apply_aggregate

    out = apply_aggregate(
        _with_user(spark, base_dir), ["user_id"], "ts_ms", size_ms,
        [
            F.count(F.lit(1)).alias("pv"),
            F.countDistinct("url").alias("urls"),
            F.min("ts_ms").alias("first_ts_ms"),
            F.max("ts_ms").alias("last_ts_ms"),
        ],
    )
    return out.select("user_id", "window_start_ms", "window_end_ms", "pv", "urls", "first_ts_ms", "last_ts_ms")


WINDOW_AGGREGATE_SQL = """
SELECT user_id, ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS window_start_ms,
       ts_ms - (((ts_ms % 10000) + 10000) % 10000) + 10000 AS window_end_ms,
       count(*) AS pv, count(DISTINCT url) AS urls, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
FROM click_log WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL GROUP BY ALL
"""


def _window_summary(pdf):
    # Whole (user, window) groups, each sorted by event time then seq.
    urls = pdf.dropna(subset=["url"])
    g = pdf.groupby(["user_id", "window_start_ms"], sort=False)
    u = urls.groupby(["user_id", "window_start_ms"], sort=False)["url"]
    out = g.size().rename("clicks").to_frame()
    out["first_url"] = u.first()
    out["last_url"] = u.last()
    out = out.reset_index()
    out["window_end_ms"] = out["window_start_ms"] + TEN_S
    out["first_url"] = out["first_url"].astype(object).where(out["first_url"].notna(), None)
    out["last_url"] = out["last_url"].astype(object).where(out["last_url"].notna(), None)
    return out[["user_id", "window_start_ms", "window_end_ms", "clicks", "first_url", "last_url"]]


def window_apply(spark: SparkSession, base_dir: str, size_ms: int = TEN_S) -> DataFrame:
    """A caller's function over all rows of one user and window at once:
    here the click count and the first and last url in event-time order."""
    from eventflow.operators.udfs import window_apply as apply_fn

    rows = _with_user(spark, base_dir).select("seq", "user_id", "url", "ts_ms")
    return apply_fn(
        rows, ["user_id"], "ts_ms", size_ms, _window_summary,
        "user_id string, window_start_ms bigint, window_end_ms bigint, clicks bigint, first_url string, last_url string",
        order=["ts_ms", "seq"],
    )


WINDOW_APPLY_SQL = """
SELECT user_id, ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS window_start_ms,
       ts_ms - (((ts_ms % 10000) + 10000) % 10000) + 10000 AS window_end_ms, count(*) AS clicks,
       arg_min(url, (ts_ms, seq)) FILTER (WHERE url IS NOT NULL) AS first_url,
       arg_max(url, (ts_ms, seq)) FILTER (WHERE url IS NOT NULL) AS last_url
FROM click_log WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL GROUP BY ALL
"""
