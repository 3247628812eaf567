"""Row-level jobs over the click log: projections, filters, routing,
placement, scalar functions and registered SQL functions.

None of these shuffles except the explicit placement jobs; filters on the
user are plain equality Columns and reach the Parquet scan.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.format import format_event
from eventflow.functions.text import utf16_length
from eventflow.functions.time import bucket_start, event_time, event_time_seconds
from eventflow.operators import partitioning, transforms, udfs
from eventflow.plans._common import clicks

DEFAULT_USER = "u_bot_4471"
OTHER_USER = "u9e3779b1"


def project_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each click mapped to its user."""
    return clicks(spark, base_dir).select("seq", "user_id")


PROJECT_USER_SQL = "SELECT seq, user_id FROM click_log"


def filter_user(spark: SparkSession, base_dir: str, user: str = DEFAULT_USER) -> DataFrame:
    """All columns of one user's clicks."""
    return transforms.filter_equals(clicks(spark, base_dir), "user_id", user).select(
        "seq", "user_id", "url", "ts_ms", "arrival_ms"
    )


FILTER_USER_SQL = "SELECT seq, user_id, url, ts_ms, arrival_ms FROM click_log WHERE user_id = 'u_bot_4471'"


def table_select_where(spark: SparkSession, base_dir: str, user: str = DEFAULT_USER) -> DataFrame:
    """Relational projection ``(url, user_id)`` with an equality filter."""
    return clicks(spark, base_dir).select("url", "user_id").where(F.col("user_id") == F.lit(user))


TABLE_SELECT_WHERE_SQL = "SELECT url, user_id FROM click_log WHERE user_id = 'u_bot_4471'"


def sql_over_view(spark: SparkSession, base_dir: str, user: str = DEFAULT_USER) -> DataFrame:
    """SQL over a view of the clicks, then SQL over that query's result."""
    clicks(spark, base_dir).createOrReplaceTempView("clicks_view")
    spark.sql("SELECT user_id, url FROM clicks_view WHERE user_id = :user", args={"user": user}).createOrReplaceTempView(
        "user_clicks_view"
    )
    return spark.sql("SELECT url, count(*) AS cnt FROM user_clicks_view GROUP BY url")


SQL_OVER_VIEW_SQL = "SELECT url, count(*) AS cnt FROM click_log WHERE user_id = 'u_bot_4471' GROUP BY url"


def unpivot_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three string rows per click: user, url and timestamp."""
    return transforms.unpivot(clicks(spark, base_dir), ["seq"], ["user_id", "url", "ts_ms"])


UNPIVOT_FIELDS_SQL = """
SELECT seq, 1 AS pos, user_id AS value FROM click_log
UNION ALL SELECT seq, 2, url FROM click_log
UNION ALL SELECT seq, 3, CAST(ts_ms AS VARCHAR) FROM click_log
"""


def conditional_emit(spark: SparkSession, base_dir: str, a: str = DEFAULT_USER, b: str = OTHER_USER) -> DataFrame:
    """User ``a`` yields its url; user ``b`` yields user, url and time."""
    u = F.col("user_id")
    return transforms.conditional_emit(
        clicks(spark, base_dir),
        ["seq"],
        [(u == F.lit(a), [F.col("url")]), (u == F.lit(b), [F.col("user_id"), F.col("url"), F.col("ts_ms")])],
    )


CONDITIONAL_EMIT_SQL = """
SELECT seq, 1 AS pos, url AS value FROM click_log WHERE user_id = 'u_bot_4471'
UNION ALL SELECT seq, 1, user_id FROM click_log WHERE user_id = 'u9e3779b1'
UNION ALL SELECT seq, 2, url FROM click_log WHERE user_id = 'u9e3779b1'
UNION ALL SELECT seq, 3, CAST(ts_ms AS VARCHAR) FROM click_log WHERE user_id = 'u9e3779b1'
"""


def route_rows(spark: SparkSession, base_dir: str, a: str = DEFAULT_USER, b: str = OTHER_USER) -> DataFrame:
    """Route of every click: ``a``, ``b`` or ``main``; first match wins."""
    u = F.col("user_id")
    routed = transforms.route(clicks(spark, base_dir), [("a", u == F.lit(a)), ("b", u == F.lit(b))])
    return routed.select("seq", "route")


ROUTE_ROWS_SQL = """
SELECT seq, CASE WHEN user_id = 'u_bot_4471' THEN 'a' WHEN user_id = 'u9e3779b1' THEN 'b' ELSE 'main' END AS route
FROM click_log
"""


def partition_by_key(spark: SparkSession, base_dir: str, n: int = 4) -> DataFrame:
    """Each click with the partition it was placed in by user."""
    return partitioning.partition_by_key(clicks(spark, base_dir).select("seq", "user_id"), n, "user_id").select(
        "seq", "user_id", F.col("part").cast("int")
    )


def rebalance(spark: SparkSession, base_dir: str, n: int = 4) -> DataFrame:
    """Each click with the partition it was evenly spread to."""
    return partitioning.rebalance(clicks(spark, base_dir).select("seq"), n).select(
        "seq", F.col("part").cast("int")
    )


def partition_custom(spark: SparkSession, base_dir: str, n: int = 4, modulus: int = 2) -> DataFrame:
    """Each click placed in partition ``seq mod 2`` of four, never rehashed."""
    return partitioning.partition_custom(
        clicks(spark, base_dir).select("seq"), n, F.pmod(F.col("seq"), F.lit(modulus))
    ).select("seq", F.col("part").cast("int"))


PARTITION_CUSTOM_SQL = "SELECT seq, CAST(((seq % 2) + 2) % 2 AS INTEGER) AS part FROM click_log"


def string_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Url length in UTF-16 code units."""
    return clicks(spark, base_dir).select("seq", utf16_length("url").alias("url_length"))


STRING_LENGTH_SQL = """
SELECT seq, CAST(length(url) + length(regexp_replace(url, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) AS INTEGER) AS url_length
FROM click_log
"""


def format_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each click as one ``Event{...}`` text line."""
    return clicks(spark, base_dir).select("seq", format_event("user_id", "url", "ts_ms").alias("line"))


FORMAT_EVENTS_SQL = """
SELECT seq,
  'Event{user=''' || coalesce(user_id, 'null') || ''', url=''' || coalesce(url, 'null') || ''', timestamp=' ||
  coalesce(strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d %H:%M:%S') || '.' ||
           regexp_replace(lpad(CAST(((ts_ms % 1000) + 1000) % 1000 AS VARCHAR), 3, '0'), '(\\d)0+$', '\\1'), 'null') || '}' AS line
FROM click_log
"""


def event_time_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Epoch milliseconds as the event-time TIMESTAMP column."""
    return clicks(spark, base_dir).select("seq", event_time("ts_ms").alias("event_time"))


def computed_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event time cut to whole seconds, declared with a 1-second watermark."""
    out = clicks(spark, base_dir).select("seq", event_time_seconds("ts_ms").alias("et"))
    return out.withWatermark("et", "1 second")


def time_arithmetic(spark: SparkSession, base_dir: str, size_ms: int = 10_000, delay_ms: int = 5_000) -> DataFrame:
    """Start of each click's 10-second bucket and its 5-second deadline."""
    c = clicks(spark, base_dir)
    return c.select(
        "seq", bucket_start("ts_ms", size_ms).alias("bucket_start_ms"), (F.col("ts_ms") + delay_ms).alias("deadline_ms")
    )


TIME_ARITHMETIC_SQL = """
SELECT seq, ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS bucket_start_ms, ts_ms + 5000 AS deadline_ms FROM click_log
"""


def udf_string_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's 32-bit polynomial hash through a function registered for SQL."""
    udfs.register_string_hash(spark, "string_hash32")
    clicks(spark, base_dir).createOrReplaceTempView("clicks_for_hash")
    return spark.sql("SELECT seq, user_id, string_hash32(user_id) AS user_hash FROM clicks_for_hash")


UDF_STRING_HASH_SQL = """
WITH u AS (
  SELECT seq, user_id,
         flatten(list_transform(string_split(user_id, ''), lambda c:
           CASE WHEN unicode(c) >= 65536
                THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)]
                ELSE [unicode(c)] END)) AS units
  FROM click_log
)
SELECT seq, user_id,
  CASE WHEN user_id IS NULL THEN NULL WHEN user_id = '' THEN 0 ELSE
    CAST(((list_reduce(units, lambda acc, x: (acc * 31 + x) % 4294967296, CAST(0 AS BIGINT)) + 2147483648) % 4294967296) - 2147483648 AS INTEGER)
  END AS user_hash
FROM u
"""


def udtf_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Urls split at '?' by a function registered for lateral SQL use."""
    udfs.register_split_table(spark, "split_url", "?")
    clicks(spark, base_dir).createOrReplaceTempView("clicks_for_split")
    return spark.sql(
        "SELECT seq, user_id, url, pos, word, length "
        "FROM (SELECT seq, user_id, url, split_url(url) AS parts FROM clicks_for_split WHERE url IS NOT NULL) "
        "LATERAL VIEW inline(parts) w AS pos, word, length"
    )


UDTF_SPLIT_SQL = """
WITH parts AS (SELECT seq, user_id, url, string_split(url, '?') AS p FROM click_log WHERE url IS NOT NULL),
kept AS (
  SELECT seq, user_id, url, CASE WHEN url = '' THEN [''] ELSE
           p[1:(len(p) - coalesce(list_position(list_reverse(list_transform(p, lambda x: x <> '')), true) - 1, len(p)))]
         END AS toks
  FROM parts
), occ AS (
  SELECT seq, user_id, url, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS word FROM kept
)
SELECT seq, user_id, url, pos, word,
       CAST(length(word) + length(regexp_replace(word, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) AS INTEGER) AS length
FROM occ
"""


def udaf_weighted_avg(spark: SparkSession, base_dir: str, weight: int = 1) -> DataFrame:
    """Per user, the truncated weighted average of click times, weight 1.

    Runs as SQL: two native sums (partially aggregated per task) finished by
    a registered function, so the crawler's clicks never meet in one task.
    The same aggregate is also registered whole as ``weighted_avg(value,
    weight)`` for SQL callers with moderate groups.
    """
    udfs.register_weighted_avg(spark, "weighted_avg_final")
    udfs.register_weighted_avg_aggregate(spark, "weighted_avg")
    clicks(spark, base_dir).createOrReplaceTempView("clicks_for_wavg")
    return spark.sql(
        """
        SELECT user_id,
               weighted_avg_final(sum(CAST(ts_ms AS DECIMAL(38,0)) * CAST(:w AS INT)),
                                  sum(CASE WHEN ts_ms IS NOT NULL THEN CAST(:w AS BIGINT) END)) AS w_avg
        FROM clicks_for_wavg GROUP BY user_id
        """,
        args={"w": weight},
    )


UDAF_WEIGHTED_AVG_SQL = """
SELECT user_id, CAST(sum(CAST(ts_ms AS HUGEINT)) // nullif(count(ts_ms), 0) AS BIGINT) AS w_avg
FROM click_log GROUP BY user_id
"""


def _url_length_batch(pdf: pd.DataFrame) -> pd.DataFrame:
    url = pdf["url"]
    lengths = url.map(lambda s: None if s is None else len(s.encode("utf-16-le")) // 2)
    return pd.DataFrame({"seq": pdf["seq"], "url_length": lengths.astype("Int32"), "task": pdf["task"].astype("int32")})


def map_with_setup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Url length per click inside a per-task setup and teardown, with the task index."""
    return udfs.map_with_setup(
        clicks(spark, base_dir).select("seq", "url"),
        _url_length_batch,
        "seq bigint, url_length int, task int",
        setup=_TaskLog,
        teardown=_TaskLog.close,
    )


class _TaskLog:
    """Per-task resource opened before the first batch and closed after the last."""

    def __init__(self) -> None:
        self.opened = True

    def close(self) -> None:
        self.opened = False
