"""Per-row running values over the click log in arrival order: running
counts, maxima, change feeds, the running leader, n-th-row reports and
timers.

Arrival order is ``(arrival_ms, seq)``.  Running values are two-level
running aggregates bucketed by arrival minute, so the crawler account that
holds a tenth of all clicks is processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.aggregates import count_changelog as changelog
from eventflow.operators.aggregates import running_leader as leader
from eventflow.operators.prefix import Agg, running
from eventflow.operators.timers import every_nth, follow_up_timers, periodic_counts
from eventflow.functions.arith import div_trunc
from eventflow.plans._common import arrival_bucket, arrival_order, clicks


def _users(spark: SparkSession, base_dir: str) -> DataFrame:
    return clicks(spark, base_dir).where(F.col("user_id").isNotNull())


def count_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change feed of per-user url counts as clicks arrive."""
    return changelog(clicks(spark, base_dir), "user_id", "url", arrival_order(), arrival_bucket())


COUNT_CHANGELOG_SQL = """
WITH r AS (
  SELECT seq, user_id, url,
         row_number() OVER (PARTITION BY user_id ORDER BY arrival_ms, seq) AS pos,
         count(url) OVER (PARTITION BY user_id ORDER BY arrival_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
  FROM click_log
)
SELECT seq, '+I' AS op, user_id, cnt FROM r WHERE pos = 1
UNION ALL SELECT seq, '-U', user_id, cnt - 1 FROM r WHERE pos > 1 AND url IS NOT NULL
UNION ALL SELECT seq, '+U', user_id, cnt FROM r WHERE pos > 1 AND url IS NOT NULL
"""


def running_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per click, how many clicks its user has sent so far."""
    out = running(_users(spark, base_dir), ["user_id"], arrival_order(), arrival_bucket(), [Agg("cnt", "count", F.lit(1))])
    return out.select("seq", "user_id", F.col("cnt").cast("bigint"))


RUNNING_REDUCE_SQL = """
SELECT seq, user_id, row_number() OVER (PARTITION BY user_id ORDER BY arrival_ms, seq) AS cnt
FROM click_log WHERE user_id IS NOT NULL
"""


def running_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per click, its user's latest event time so far and first url."""
    rows = _users(spark, base_dir).where(F.col("ts_ms").isNotNull())
    first = F.struct(F.col("arrival_ms"), F.col("seq"), F.col("url"))
    out = running(
        rows, ["user_id"], arrival_order(), arrival_bucket(),
        [Agg("max_ts_ms", "max", F.col("ts_ms")), Agg("__first", "min", first)],
    )
    return out.select("seq", "user_id", F.col("__first.url").alias("url"), "max_ts_ms")


RUNNING_MAX_SQL = """
SELECT seq, user_id,
       first_value(url) OVER (PARTITION BY user_id ORDER BY arrival_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS url,
       max(ts_ms) OVER (PARTITION BY user_id ORDER BY arrival_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_ts_ms
FROM click_log WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL
"""


def running_max_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per click, its user's click with the latest event time so far (earlier arrival wins ties)."""
    rows = _users(spark, base_dir).where(F.col("ts_ms").isNotNull())
    best = F.struct(
        F.col("ts_ms"), (-F.col("arrival_ms")).alias("na"), (-F.col("seq")).alias("ns"), F.col("seq").alias("s"), F.col("url")
    )
    out = running(rows, ["user_id"], arrival_order(), arrival_bucket(), [Agg("__best", "max", best)])
    return out.select(
        "seq", "user_id", F.col("__best.s").alias("max_seq"), F.col("__best.url").alias("url"), F.col("__best.ts_ms").alias("ts_ms")
    )


RUNNING_MAX_BY_SQL = """
WITH r AS (
  SELECT seq, user_id,
         max((ts_ms, -arrival_ms, -seq, seq, url)) OVER (PARTITION BY user_id ORDER BY arrival_ms, seq
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM click_log WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL
)
SELECT seq, user_id, b[4] AS max_seq, b[5] AS url, b[1] AS ts_ms FROM r
"""


def running_leader(spark: SparkSession, base_dir: str) -> DataFrame:
    """After each click, the most active user so far; ties go to the newer click."""
    out = leader(_users(spark, base_dir), "user_id", ["arrival_ms", "seq"], arrival_bucket())
    return out.select("seq", F.col("leader_key").alias("leader_user_id"), F.col("leader_cnt").cast("bigint"))


RUNNING_LEADER_SQL = """
WITH c AS (
  SELECT seq, user_id, arrival_ms, row_number() OVER (PARTITION BY user_id ORDER BY arrival_ms, seq) AS c
  FROM click_log WHERE user_id IS NOT NULL
), l AS (
  SELECT seq, max((c, arrival_ms, seq, user_id)) OVER (ORDER BY arrival_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM c
)
SELECT seq, b[4] AS leader_user_id, b[1] AS leader_cnt FROM l
"""


def every_nth_average(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """On every fifth click of a user, the mean time of all its clicks so far."""
    rows = _users(spark, base_dir).where(F.col("ts_ms").isNotNull())
    fired = every_nth(
        rows, "user_id", arrival_order(), arrival_bucket(), n, [Agg("__sum", "sum", F.col("ts_ms").cast("decimal(38,0)"))]
    )
    return fired.select("user_id", F.col("n").cast("bigint"), "seq", div_trunc(F.col("__sum"), F.col("n")).alias("avg_ts_ms"))


EVERY_NTH_AVERAGE_SQL = """
WITH r AS (
  SELECT user_id, seq,
         row_number() OVER w AS n,
         sum(CAST(ts_ms AS HUGEINT)) OVER w AS s
  FROM click_log WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY arrival_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT user_id, n, seq, CAST(s // n AS BIGINT) AS avg_ts_ms FROM r WHERE n % 5 = 0
"""


def count_threshold(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """A marker on every hundredth click of a user."""
    fired = every_nth(_users(spark, base_dir), "user_id", arrival_order(), arrival_bucket(), n)
    return fired.select("user_id", F.col("n").cast("bigint"), "seq")


COUNT_THRESHOLD_SQL = """
WITH r AS (SELECT user_id, seq, row_number() OVER (PARTITION BY user_id ORDER BY arrival_ms, seq) AS n
           FROM click_log WHERE user_id IS NOT NULL)
SELECT user_id, n, seq FROM r WHERE n % 100 = 0
"""


def event_timer(spark: SparkSession, base_dir: str, delay_ms: int = 10_000) -> DataFrame:
    """Per user, one follow-up timer 10 seconds of event time after each click."""
    rows = _users(spark, base_dir).where(F.col("ts_ms").isNotNull())
    return follow_up_timers(rows, "user_id", "ts_ms", delay_ms)


EVENT_TIMER_SQL = """
SELECT user_id, ts_ms + 10000 AS fire_ms, count(*) AS armed FROM click_log
WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL GROUP BY ALL
"""


def processing_timer(spark: SparkSession, base_dir: str, delay_ms: int = 10_000) -> DataFrame:
    """Per user, one follow-up timer 10 seconds of arrival time after each click."""
    return follow_up_timers(_users(spark, base_dir), "user_id", "arrival_ms", delay_ms)


PROCESSING_TIMER_SQL = """
SELECT user_id, arrival_ms + 10000 AS fire_ms, count(*) AS armed FROM click_log WHERE user_id IS NOT NULL GROUP BY ALL
"""


def periodic_pv(spark: SparkSession, base_dir: str, delay_ms: int = 10_000) -> DataFrame:
    """Per user, the lifetime click count at timers armed by clicks that find none pending."""
    rows = _users(spark, base_dir).where(F.col("ts_ms").isNotNull())
    return periodic_counts(rows, "user_id", "ts_ms", delay_ms).select("user_id", "timer_ms", "pv")


PERIODIC_PV_SQL = """
WITH RECURSIVE t AS (SELECT user_id, ts_ms, count(*) AS c FROM click_log
                     WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL GROUP BY ALL),
chain(user_id, timer_ms) AS (
  SELECT user_id, min(ts_ms) + 10000 FROM t GROUP BY user_id
  UNION ALL
  SELECT chain.user_id, (SELECT min(t.ts_ms) FROM t WHERE t.user_id = chain.user_id AND t.ts_ms > chain.timer_ms) + 10000
  FROM chain
  WHERE EXISTS (SELECT 1 FROM t WHERE t.user_id = chain.user_id AND t.ts_ms > chain.timer_ms)
)
SELECT c.user_id, c.timer_ms, (SELECT sum(t.c) FROM t WHERE t.user_id = c.user_id AND t.ts_ms <= c.timer_ms) AS pv
FROM chain c
"""
