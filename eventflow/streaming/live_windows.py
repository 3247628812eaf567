"""Windowed counts of a click stream beyond one result per closed window.

A window of event time can be reported before it closes, once when it closes, or
again for every late click.  Each click is judged by the watermark it met on
arrival, so results do not depend on how the stream is cut into batches.  Only
windows that later clicks can still change are carried from batch to batch.

A bounded input ends with a click far in the future, which closes all windows
before it.  Every ``start_*`` function returns the running query; outputs hold
one folder per batch, which a repeated batch replaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.functions.time import bucket_start
from eventflow.operators.lateness import classify_window_lateness
from eventflow.streaming.batches import read_batches, write_for_batch
from eventflow.streaming.carried import Carried, start_carried, with_arrival_watermark

REVISIONS = "url string, window_start_ms bigint, window_end_ms bigint, emission int, kind string, cnt bigint"
LATE_CLICKS = "seq bigint, user_id string, url string, ts_ms bigint, arrival_ms bigint, watermark_ms bigint"
EARLY_COUNTS = "url string, window_start_ms bigint, window_end_ms bigint, step_end_ms bigint, cnt bigint"
VISITORS = "window_start_ms bigint, window_end_ms bigint, pv bigint, uv bigint"


def _closes(end: Column, before: int, after: int) -> Column:
    """Whether the watermark reaches the last millisecond before ``end`` in a batch that takes it from ``before`` to ``after``."""
    return (end - 1 > before) & (end - 1 <= after)


def start_late_data_url_count(
    clicks: DataFrame, output: str, late_output: str, state: str, checkpoint: str,
    delay_ms: int = 2_000, size_ms: int = 10_000, lateness_ms: int = 60_000, trigger: dict | None = None,
) -> StreamingQuery:
    """Views per url and window, revised by every click up to ``lateness_ms`` late; later clicks go to ``late_output``.

    A window's first result counts the clicks that came in time and is written when
    the window closes.  Each accepted late click adds a result with the next
    ``emission`` number and the count so far.
    """
    windows = Carried(f"{state}/windows", "url string, window_start_ms bigint, window_end_ms bigint, on_time bigint, late bigint")
    window = ["url", "window_start_ms", "window_end_ms"]

    def step(batch: DataFrame, batch_id: int) -> None:
        arrivals = with_arrival_watermark(batch, batch_id, state, delay_ms)
        rows = classify_window_lateness(arrivals.rows.where("url IS NOT NULL AND ts_ms IS NOT NULL"), "ts_ms", size_ms, lateness_ms).persist()
        write_for_batch(rows.where("late_class = 'too_late'").select(*[c.split()[0] for c in LATE_CLICKS.split(", ")]), late_output, batch_id)
        new = rows.groupBy(*window).agg(
            F.count_if(F.col("late_class") == "on_time").alias("on_time"), F.count_if(F.col("late_class") == "accepted").alias("late")
        ).withColumn("late_before", F.lit(0).cast("bigint"))
        held = windows.before(batch.sparkSession, batch_id).withColumn("late_before", F.col("late"))
        counts = held.unionByName(new).groupBy(*window).agg(*[F.sum(c).alias(c) for c in ("on_time", "late", "late_before")]).persist()
        # The watermark never falls, so all clicks in time come before the first late one.
        closed = counts.where(_closes(F.col("window_end_ms"), arrivals.before, arrivals.after) & (F.col("on_time") > 0)).select(
            *window, F.lit(1).alias("emission"), F.lit("on_time").alias("kind"), F.col("on_time").alias("cnt")
        )
        nth = F.row_number().over(Window.partitionBy(*window).orderBy("arrival_ms", "seq"))
        late = rows.where("late_class = 'accepted'").select(*window, nth.alias("nth")).join(counts, window).withColumn("nth", F.col("nth") + F.col("late_before"))
        revised = late.select(
            *window, (F.col("nth") + (F.col("on_time") > 0).cast("int")).cast("int").alias("emission"),
            F.lit("late_update").alias("kind"), (F.col("on_time") + F.col("nth")).alias("cnt"),
        )
        write_for_batch(closed.unionByName(revised), output, batch_id)
        windows.save(counts.where(F.col("window_end_ms") - 1 + lateness_ms > arrivals.after).drop("late_before"), batch_id)
        counts.unpersist()
        rows.unpersist()

    return start_carried(clicks, step, checkpoint, "late_data_url_count", trigger)


def read_late_data_url_count(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, output, REVISIONS).drop("batch_id")


def read_late_clicks(spark: SparkSession, late_output: str) -> DataFrame:
    return read_batches(spark, late_output, LATE_CLICKS).drop("batch_id")


def start_early_url_count(
    clicks: DataFrame, output: str, state: str, checkpoint: str, size_ms: int = 10_000, step_ms: int = 1_000, trigger: dict | None = None
) -> StreamingQuery:
    """Views per url in windows that are still open, reported once for each ``step_ms`` of event time.

    A click counts from the first report that neither its time nor the watermark
    it met has passed, up to the end of its window.
    """
    counts = Carried(f"{state}/steps", "url string, window_start_ms bigint, first_end_ms bigint, cnt bigint")
    key = ["url", "window_start_ms", "first_end_ms"]

    def step(batch: DataFrame, batch_id: int) -> None:
        arrivals = with_arrival_watermark(batch, batch_id, state, 0)
        start = bucket_start("ts_ms", size_ms)
        # A report at E takes clicks with ts < E and watermark < E - 1.
        first = bucket_start(F.greatest("ts_ms", F.col("watermark_ms") + 1), step_ms) + step_ms
        new = arrivals.rows.where("url IS NOT NULL AND ts_ms IS NOT NULL").select("url", start.alias("window_start_ms"), first.alias("first_end_ms"))
        new = new.where(F.col("first_end_ms") <= F.col("window_start_ms") + size_ms).groupBy(*key).agg(F.count("*").alias("cnt"))
        held = counts.before(batch.sparkSession, batch_id).unionByName(new).groupBy(*key).agg(F.sum("cnt").alias("cnt")).persist()
        end = F.col("window_start_ms") + size_ms
        reports = held.withColumn("step_end_ms", F.explode(F.sequence("first_end_ms", end, F.lit(step_ms).cast("bigint"))))
        reports = reports.where(_closes(F.col("step_end_ms"), arrivals.before, arrivals.after))
        reports = reports.groupBy("url", "window_start_ms", end.alias("window_end_ms"), "step_end_ms").agg(F.sum("cnt").alias("cnt"))
        write_for_batch(reports, output, batch_id)
        counts.save(held.where(end - 1 > arrivals.after), batch_id)
        held.unpersist()

    return start_carried(clicks, step, checkpoint, "early_url_count", trigger)


def read_early_url_count(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, output, EARLY_COUNTS).select("url", "window_start_ms", "window_end_ms", "step_end_ms", "cnt")


def start_window_visitors(
    clicks: DataFrame, output: str, state: str, checkpoint: str, delay_ms: int = 2_000, size_ms: int = 10_000, trigger: dict | None = None
) -> StreamingQuery:
    """Views and exact distinct visitors per window, written once when it closes; later clicks are dropped."""
    visits = Carried(f"{state}/visits", "window_start_ms bigint, user_id string, pv bigint")

    def step(batch: DataFrame, batch_id: int) -> None:
        arrivals = with_arrival_watermark(batch, batch_id, state, delay_ms)
        end = F.col("window_start_ms") + size_ms
        rows = arrivals.rows.where("user_id IS NOT NULL AND ts_ms IS NOT NULL").withColumn("window_start_ms", bucket_start("ts_ms", size_ms))
        new = rows.where(F.col("watermark_ms") < end - 1).groupBy("window_start_ms", "user_id").agg(F.count("*").alias("pv"))
        held = visits.before(batch.sparkSession, batch_id).unionByName(new).groupBy("window_start_ms", "user_id").agg(F.sum("pv").alias("pv")).persist()
        closed = held.where(_closes(end, arrivals.before, arrivals.after)).groupBy("window_start_ms", end.alias("window_end_ms"))
        write_for_batch(closed.agg(F.sum("pv").alias("pv"), F.count("*").alias("uv")), output, batch_id)
        visits.save(held.where(end - 1 > arrivals.after), batch_id)
        held.unpersist()

    return start_carried(clicks, step, checkpoint, "window_visitors", trigger)


def read_window_visitors(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, output, VISITORS).drop("batch_id")


EARLY_URL_COUNT_SQL = """
WITH w AS (
  SELECT *, max(ts_ms) OVER (ORDER BY arrival_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm
  FROM click_log
), c AS (
  SELECT url, ts_ms, wm, ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS s FROM w WHERE url IS NOT NULL AND ts_ms IS NOT NULL
)
SELECT url, s AS window_start_ms, s + 10000 AS window_end_ms, s + 1000 * k AS step_end_ms, count(*) AS cnt
FROM c, range(1, 11) t(k) WHERE ts_ms < s + 1000 * k AND (wm IS NULL OR wm < s + 1000 * k - 1) GROUP BY url, s, k
"""

WINDOW_VISITORS_SQL = """
WITH w AS (
  SELECT *, max(ts_ms) OVER (ORDER BY arrival_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm
  FROM click_log
), c AS (
  SELECT user_id, wm, ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS s FROM w WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL
)
SELECT s AS window_start_ms, s + 10000 AS window_end_ms, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM c WHERE wm IS NULL OR wm < s + 10000 - 1 GROUP BY s
"""
