"""Lateness audits and late-data handling over the click log.

The watermark each click met is replayed from the log's arrival order, so
the results are repeatable, unlike those of a live stream whose watermark
moves per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.lateness import classify_window_lateness, flag_late, late_window_counts, with_watermark_ms
from eventflow.plans._common import ARRIVAL_BUCKET_MS, clicks

TEN_S = 10_000


def watermark_trace(spark: SparkSession, base_dir: str, delay_ms: int = 2_000) -> DataFrame:
    """The watermark every click met on arrival, under a 2-second disorder bound."""
    out = with_watermark_ms(clicks(spark, base_dir), "ts_ms", delay_ms, bucket_ms=ARRIVAL_BUCKET_MS)
    return out.select("seq", "ts_ms", "arrival_ms", "watermark_ms")


WATERMARK_TRACE_SQL = """
SELECT seq, ts_ms, arrival_ms,
       max(ts_ms) OVER (ORDER BY arrival_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS watermark_ms
FROM click_log
"""


def watermark_bounded(spark: SparkSession, base_dir: str, delay_ms: int = 2_000) -> DataFrame:
    """Clicks at or behind the watermark of a 2-second bounded-disorder clock."""
    out = flag_late(with_watermark_ms(clicks(spark, base_dir), "ts_ms", delay_ms, bucket_ms=ARRIVAL_BUCKET_MS))
    return out.select("seq", "watermark_ms", "is_late")


WATERMARK_BOUNDED_SQL = """
WITH w AS (
  SELECT seq, ts_ms,
         max(ts_ms) OVER (ORDER BY arrival_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS watermark_ms
  FROM click_log
)
SELECT seq, watermark_ms,
       CASE WHEN ts_ms IS NULL THEN NULL WHEN watermark_ms IS NULL THEN false ELSE ts_ms <= watermark_ms END AS is_late
FROM w
"""


def watermark_monotonic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks behind the watermark when event time must rise with arrival."""
    return watermark_bounded(spark, base_dir, delay_ms=0)


WATERMARK_MONOTONIC_SQL = WATERMARK_BOUNDED_SQL.replace("2001", "1")


def _classified(spark: SparkSession, base_dir: str, delay_ms: int, size_ms: int, lateness_ms: int) -> DataFrame:
    # The watermark counts every click with a time; the windows only those with a url.
    with_wm = with_watermark_ms(clicks(spark, base_dir), "ts_ms", delay_ms, bucket_ms=ARRIVAL_BUCKET_MS)
    rows = with_wm.where(F.col("url").isNotNull() & F.col("ts_ms").isNotNull())
    return classify_window_lateness(rows, "ts_ms", size_ms, lateness_ms)


def late_data_url_count(
    spark: SparkSession, base_dir: str, delay_ms: int = 2_000, size_ms: int = TEN_S, lateness_ms: int = 60_000
) -> DataFrame:
    """Per-url window counts with allowed lateness: on-time count, then one revision per accepted late click."""
    out = late_window_counts(_classified(spark, base_dir, delay_ms, size_ms, lateness_ms), "url")
    return out.select("url", "window_start_ms", "window_end_ms", "emission", "kind", "cnt")


_CLASSIFIED_SQL = """
WITH w AS (
  SELECT *, max(ts_ms) OVER (ORDER BY arrival_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm
  FROM click_log
), c AS (
  SELECT *, ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS s,
         ts_ms - (((ts_ms % 10000) + 10000) % 10000) + 10000 AS e
  FROM w WHERE url IS NOT NULL AND ts_ms IS NOT NULL
), k AS (
  SELECT *, CASE WHEN wm IS NULL OR wm < e - 1 THEN 'on_time' WHEN wm < e - 1 + 60000 THEN 'accepted' ELSE 'too_late' END AS cls
  FROM c
)
"""

LATE_DATA_URL_COUNT_SQL = _CLASSIFIED_SQL + """
, ontime AS (SELECT url, s, e, count(*) AS n FROM k WHERE cls = 'on_time' GROUP BY ALL),
late AS (SELECT url, s, e, row_number() OVER (PARTITION BY url, s ORDER BY arrival_ms, seq) AS j FROM k WHERE cls = 'accepted')
SELECT url, s AS window_start_ms, e AS window_end_ms, 1 AS emission, 'on_time' AS kind, n AS cnt FROM ontime
UNION ALL
SELECT l.url, l.s, l.e, CAST(l.j + CASE WHEN o.n IS NULL THEN 0 ELSE 1 END AS INTEGER), 'late_update', l.j + coalesce(o.n, 0)
FROM late l LEFT JOIN ontime o ON l.url = o.url AND l.s = o.s
"""


def late_rows(
    spark: SparkSession, base_dir: str, delay_ms: int = 2_000, size_ms: int = TEN_S, lateness_ms: int = 60_000
) -> DataFrame:
    """Clicks too late even for the allowed lateness: the side output."""
    out = _classified(spark, base_dir, delay_ms, size_ms, lateness_ms).where(F.col("late_class") == "too_late")
    return out.select("seq", "user_id", "url", "ts_ms", "arrival_ms", "watermark_ms")


LATE_ROWS_SQL = _CLASSIFIED_SQL + """
SELECT seq, user_id, url, ts_ms, arrival_ms, wm AS watermark_ms FROM k WHERE cls = 'too_late'
"""


def state_window_pv(spark: SparkSession, base_dir: str, size_ms: int = TEN_S) -> DataFrame:
    """Tumbling page views per url, dropping clicks whose window had closed on arrival."""
    classified = _classified(spark, base_dir, 0, size_ms, 0)
    counted = classified.where(F.col("late_class") == "on_time")
    return counted.groupBy("url", "window_start_ms", "window_end_ms").agg(F.count(F.lit(1)).alias("cnt"))


STATE_WINDOW_PV_SQL = _CLASSIFIED_SQL.replace("2001", "1") + """
SELECT url, s AS window_start_ms, e AS window_end_ms, count(*) AS cnt FROM k WHERE cls = 'on_time' GROUP BY ALL
"""


def write_late_data_outputs(spark: SparkSession, base_dir: str, counts_path: str, late_path: str) -> None:
    """Write the window emissions and, as a side output, the too-late clicks."""
    late_data_url_count(spark, base_dir).write.mode("overwrite").parquet(counts_path)
    late_rows(spark, base_dir).write.mode("overwrite").parquet(late_path)
