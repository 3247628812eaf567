"""Streaming jobs over the shop's feeds.

Each ``start_*`` function takes a streaming DataFrame of the feed (read with
a declared schema, for example from files as they land), folders for output
and state, and a checkpoint folder; it returns the running
``StreamingQuery``.  Each ``read_*`` function returns the job's result table
from its output folder.

Bounded replays end with a sentinel row whose event time lies far beyond the
data: it moves the watermark past every real window and deadline, so all of
them close, while its own window or deadline never does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.functions.text import java_split
from eventflow.functions.time import bucket_start, instant
from eventflow.operators.prefix import time_bucket
from eventflow.operators.joins import match_rules, previous_row
from eventflow.operators.windows import window_starts
from eventflow.plans.sequences import login_fail_detect_frame
from eventflow.plans.text_lines import parse_clicks
from eventflow.streaming import exact_watermark, keyed
from eventflow.streaming.batches import high_water_mark, read_batches, write_for_batch

HOUR = 3_600_000


def _start(df: DataFrame, fn, checkpoint: str, trigger: dict | None, name: str) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


# ---------------------------------------------------------------- word counts


def start_word_count(lines: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running word counts; each batch writes the counts it changed.

    A native streaming aggregate in update mode keeps the counts in the
    state store, so a restart resumes from the checkpointed counts.
    """
    counts = lines.select(F.explode(java_split("line", " ")).alias("word")).groupBy("word").count()

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_for_batch(batch.select("word", F.col("count").alias("cnt")), output, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.queryName("word_count").start()


def read_word_count(spark: SparkSession, output: str) -> DataFrame:
    """Latest count of every word."""
    changes = read_batches(spark, output, "word string, cnt bigint")
    return changes.groupBy("word").agg(F.max_by("cnt", "batch_id").alias("cnt"))


# ------------------------------------------------------- exact window closing


def _closed_window_counts(
    spark: SparkSession,
    rows: DataFrame,
    batch_id: int,
    key: str,
    starts: Column,
    size_ms: int,
    partials: str,
    before: int | None,
    after: int | None,
) -> DataFrame | None:
    """Count rows into windows that are still open for them; return windows closing now.

    A row counts in window [S, E) while its watermark is below E - 1.  Each
    batch stores its partial counts; a window closes in the batch whose
    watermark reaches E - 1, and its partial counts are then summed.
    """
    exploded = rows.withColumn("window_start_ms", F.explode(starts)).withColumn(
        "__end", F.col("window_start_ms") + size_ms
    )
    counted = exploded.where(F.col("watermark_ms").isNull() | (F.col("watermark_ms") < F.col("__end") - 1))
    part = counted.groupBy(key, "window_start_ms").agg(F.count(F.lit(1)).alias("cnt")).withColumn(
        "window_hour", F.floor(F.col("window_start_ms") / HOUR)
    )
    write_for_batch(part, partials, batch_id, ("window_hour",))
    if after is None:
        return None
    hi = after + 1 - size_ms  # windows with E - 1 <= after
    lo = None if before is None else before + 1 - size_ms  # ... and E - 1 > before
    stored = read_batches(spark, partials, f"{key} string, window_start_ms bigint, cnt bigint, window_hour bigint", before=batch_id + 1)
    cond = (F.col("window_start_ms") <= hi) & (F.col("window_hour") <= F.floor(F.lit(hi) / HOUR))
    if lo is not None:
        cond = cond & (F.col("window_start_ms") > lo) & (F.col("window_hour") >= F.floor(F.lit(lo) / HOUR))
    closing = stored.where(cond).groupBy(key, "window_start_ms").agg(F.sum("cnt").cast("bigint").alias("cnt"))
    return closing.withColumn("window_end_ms", F.col("window_start_ms") + size_ms)


def start_url_view_count(
    clicks: DataFrame, output: str, state: str, checkpoint: str, delay_ms: int = 2000, size_ms: int = 10_000,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Per-url tumbling window counts, each window written once when it closes.

    Rows whose window had closed when they arrived are dropped as late.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        wm = exact_watermark.annotate(
            batch, batch_id, f"{state}/hwm", "ts_ms", [F.col("arrival_ms"), F.col("seq")],
            time_bucket("arrival_ms", 60_000), delay_ms,
        )
        rows = wm.rows.where(F.col("url").isNotNull() & F.col("ts_ms").isNotNull())
        closed = _closed_window_counts(
            batch.sparkSession, rows, batch_id, "url", F.array(bucket_start("ts_ms", size_ms)), size_ms,
            f"{state}/partials", wm.before, wm.after,
        )
        if closed is not None:
            write_for_batch(closed.select("url", "cnt", "window_start_ms", "window_end_ms"), output, batch_id)
        batch.unpersist()

    return _start(clicks, sink, checkpoint, trigger, "url_view_count")


def read_url_view_count(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, output, "url string, cnt bigint, window_start_ms bigint, window_end_ms bigint").drop("batch_id")


def start_top_urls(
    clicks: DataFrame, output: str, state: str, checkpoint: str, n: int = 2, delay_ms: int = 2000,
    size_ms: int = 10_000, slide_ms: int = 5_000, trigger: dict | None = None,
) -> StreamingQuery:
    """Top urls of each sliding window, ranked once the window has closed."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        wm = exact_watermark.annotate(
            batch, batch_id, f"{state}/hwm", "ts_ms", [F.col("arrival_ms"), F.col("seq")],
            time_bucket("arrival_ms", 60_000), delay_ms,
        )
        rows = wm.rows.where(F.col("url").isNotNull() & F.col("ts_ms").isNotNull())
        closed = _closed_window_counts(
            batch.sparkSession, rows, batch_id, "url", window_starts(F.col("ts_ms"), size_ms, slide_ms), size_ms,
            f"{state}/partials", wm.before, wm.after,
        )
        if closed is not None:
            w = Window.partitionBy("window_start_ms").orderBy(F.col("cnt").desc(), F.col("url").asc())
            ranked = closed.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
            write_for_batch(ranked.select("window_start_ms", "window_end_ms", "rank", "url", "cnt"), output, batch_id)
        batch.unpersist()

    return _start(clicks, sink, checkpoint, trigger, "top_urls")


def read_top_urls(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(
        spark, output, "window_start_ms bigint, window_end_ms bigint, rank int, url string, cnt bigint"
    ).drop("batch_id")


# ------------------------------------------------------------- login alerts


_LOGIN_SCHEMA = "seq bigint, user_id string, ip string, event_type string, ts_ms bigint"


def start_login_alerts(
    logins: DataFrame, output: str, state: str, checkpoint: str, delay_ms: int = 30_000, trigger: dict | None = None
) -> StreamingQuery:
    """Three straight failed logins per user, in event-time order despite disorder.

    Rows at or behind the per-row watermark (in ``seq`` order) are dropped as
    late.  Rows at or below the watermark are final: no later row that is not
    late can sort before them.  A match is written once the watermark
    reaches its third row.  The state each batch hands to the next is small:
    per user, the last two final rows (all a new match can reach back to)
    and the rows still above the watermark.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        wm = exact_watermark.annotate(
            batch, batch_id, f"{state}/hwm", "ts_ms", [F.col("seq")], F.floor(F.col("seq") / 50_000), delay_ms
        )
        accepted = wm.rows.where(F.col("watermark_ms").isNull() | (F.col("ts_ms") > F.col("watermark_ms")))
        accepted = accepted.select("seq", "user_id", "ip", "event_type", "ts_ms")
        carried = read_batches(spark, f"{state}/carry", _LOGIN_SCHEMA, before=batch_id)
        if carried is not None:
            last = carried.agg(F.max("batch_id")).first()[0]
            carried = carried.where(F.col("batch_id") == last).drop("batch_id")
            work = carried.unionByName(accepted)
        else:
            work = accepted
        work = work.persist()
        if wm.after is not None:
            matches = login_fail_detect_frame(work).where(F.col("third_ts_ms") <= wm.after)
            if wm.before is not None:
                matches = matches.where(F.col("third_ts_ms") > wm.before)
            write_for_batch(matches, output, batch_id)
            final = work.where(F.col("ts_ms") <= wm.after)
            newest = Window.partitionBy("user_id").orderBy(F.col("ts_ms").desc(), F.col("seq").desc())
            tail = final.withColumn("__r", F.row_number().over(newest)).where(F.col("__r") <= 2).drop("__r")
            keep = tail.unionByName(work.where(F.col("ts_ms") > wm.after))
        else:
            keep = work
        write_for_batch(keep, f"{state}/carry", batch_id)
        work.unpersist()
        batch.unpersist()

    return _start(logins, sink, checkpoint, trigger, "login_alerts")


def read_login_alerts(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(
        spark, output,
        "user_id string, first_seq bigint, third_seq bigint, first_ts_ms bigint, second_ts_ms bigint, third_ts_ms bigint",
    ).drop("batch_id")


# ------------------------------------------------------------ order payments


def _latest(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame | None:
    """The newest partition an earlier batch wrote under ``path``."""
    stored = read_batches(spark, path, schema, before=batch_id)
    if stored is None:
        return None
    last = stored.agg(F.max("batch_id")).first()[0]
    return None if last is None else stored.where(F.col("batch_id") == last).drop("batch_id")


def start_order_timeouts(
    orders: DataFrame, output: str, checkpoint: str, within_ms: int = 900_000, lateness: str = "1 hour",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Paid orders as their payment becomes final, unpaid ones at their deadline.

    Each creation is reported once, when the watermark (largest event time
    less ``lateness``) has passed its payment or its deadline.  Choose a
    ``lateness`` that covers the feed: a payment arriving later than that
    finds its order already timed out.  ``status=paid`` and
    ``status=timeout`` are separate folders.
    """
    rows = orders.where("order_id IS NOT NULL AND ts_ms IS NOT NULL").select("order_id", "user_id", "event_type", "ts_ms")
    return keyed.start_keyed(
        rows, "order_id", lateness, keyed.order_tracking(within_ms), keyed.ORDERS, keyed.ORDERS_STATE, output, checkpoint,
        "order_timeouts", trigger, {"status_dir": F.col("status")},
    )


def read_order_timeouts(spark: SparkSession, output: str) -> DataFrame:
    out = read_batches(spark, output, keyed.ORDERS + ", status_dir string")
    return out.drop("batch_id", "status_dir")


def start_payment_reconcile(
    app: DataFrame, provider: DataFrame, output: str, checkpoint: str, tolerance_ms: int = 5000,
    lateness: str = "1 hour", trigger: dict | None = None,
) -> StreamingQuery:
    """Reconcile the app feed against provider callbacks, each order and status once.

    Both feeds are read as one tagged stream.  An order is decided when the
    watermark has passed both its rows, or one row's time plus
    ``tolerance_ms`` if no partner came.  Matched and unmatched orders are
    written to separate folders.
    """
    tagged = app.select("order_id", "channel", F.lit(None).cast("string").alias("status"), "ts_ms", F.lit("app").alias("side")).unionByName(
        provider.select("order_id", "channel", "status", "ts_ms", F.lit("provider").alias("side"))
    )
    outcome = F.when(F.col("status") == "matched", "matched").otherwise("unmatched")
    return keyed.start_keyed(
        tagged.where("order_id IS NOT NULL AND ts_ms IS NOT NULL"), "order_id", lateness, keyed.payment_matching(tolerance_ms),
        keyed.PAYMENTS, keyed.PAYMENTS_STATE, output, checkpoint, "payment_reconcile", trigger, {"outcome": outcome},
    )


def read_payment_reconcile(spark: SparkSession, output: str) -> DataFrame:
    out = read_batches(spark, output, keyed.PAYMENTS + ", outcome string")
    return out.drop("batch_id", "outcome")


# ------------------------------------------------------------- rule matching

_ACTION_SCHEMA = "seq bigint, user_id string, action string, ts_ms bigint"


def start_rule_match(
    actions: DataFrame, rules_path: str, output: str, state: str, checkpoint: str, delay_ms: int = 120_000,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Alerts when a user's previous and current actions equal the rule in force.

    Actions are ordered by event time; rows at or behind the per-row
    watermark (``delay_ms`` of disorder, in ``seq`` order) are dropped as
    late.  Rows at or below the watermark are final, so each batch alerts on
    the rows that became final, and carries forward each user's last final
    row and the rows still above the watermark.  The rule table is read
    again for every batch, so a new rule applies from its ``valid_from``.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        wm = exact_watermark.annotate(
            batch, batch_id, f"{state}/hwm", "ts_ms", [F.col("seq")], F.floor(F.col("seq") / 50_000), delay_ms
        )
        accepted = wm.rows.where(F.col("watermark_ms").isNull() | (F.col("ts_ms") > F.col("watermark_ms")))
        accepted = accepted.select("seq", "user_id", "action", "ts_ms")
        carried = _latest(spark, f"{state}/carry", _ACTION_SCHEMA, batch_id)
        work = (accepted if carried is None else carried.unionByName(accepted)).persist()
        if wm.after is not None:
            with_prev = previous_row(work, "user_id", ["ts_ms", "seq"], ["action"], time_bucket("ts_ms", 60_000))
            final = with_prev.where(F.col("ts_ms") <= wm.after)
            if wm.before is not None:
                final = final.where(F.col("ts_ms") > wm.before)
            write_for_batch(match_rules(final, spark.read.parquet(rules_path)), output, batch_id)
            newest = Window.partitionBy("user_id").orderBy(F.col("ts_ms").desc(), F.col("seq").desc())
            done = work.where(F.col("ts_ms") <= wm.after)
            tail = done.withColumn("__r", F.row_number().over(newest)).where(F.col("__r") == 1).drop("__r")
            keep = tail.unionByName(work.where(F.col("ts_ms") > wm.after))
        else:
            keep = work
        write_for_batch(keep, f"{state}/carry", batch_id)
        work.unpersist()
        batch.unpersist()

    return _start(actions, sink, checkpoint, trigger, "rule_match")


def read_rule_match(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(
        spark, output,
        "seq bigint, user_id string, ts_ms bigint, prev_seq bigint, rule_id int, action1 string, action2 string",
    ).drop("batch_id")


# --------------------------------------------------------- last url upsert


_LAST_URL = "user_id string, url string, last_seq bigint, last_arrival_ms bigint"


def _newest_per_user(rows: DataFrame) -> DataFrame:
    pick = F.max(F.struct("last_arrival_ms", "last_seq", "url"))
    return rows.groupBy("user_id").agg(pick.alias("p")).select(
        "user_id", F.col("p.url").alias("url"), F.col("p.last_seq").alias("last_seq"),
        F.col("p.last_arrival_ms").alias("last_arrival_ms"),
    )


def start_last_url_upsert(
    clicks: DataFrame, table: str, checkpoint: str, compact_every: int = 10, trigger: dict | None = None
) -> StreamingQuery:
    """Keep a keyed table of each user's last-arriving url current.

    The table is merged on read: each batch writes only the users it
    changed (their last-arriving row in the batch) under ``deltas``, and
    every ``compact_every`` batches the newest snapshot and the deltas since
    are folded into a new snapshot.  A row replaces a user's row only if it
    arrived later, so replaying a batch leaves the table unchanged.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = F.max(F.struct("arrival_ms", "seq", "url"))
        updates = batch.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(last.alias("l")).select(
            "user_id", F.col("l.url").alias("url"), F.col("l.seq").alias("last_seq"), F.col("l.arrival_ms").alias("last_arrival_ms")
        )
        write_for_batch(updates, f"{table}/deltas", batch_id)
        if batch_id % compact_every == compact_every - 1:
            current = _merged(spark, table, upto=batch_id)
            write_for_batch(current, f"{table}/snapshots", batch_id)

    return _start(clicks, sink, checkpoint, trigger, "last_url_upsert")


def _merged(spark: SparkSession, table: str, upto: int | None = None) -> DataFrame:
    """Newest snapshot folded with the deltas written after it."""
    limit = None if upto is None else upto + 1
    snaps = read_batches(spark, f"{table}/snapshots", _LAST_URL, before=limit)
    deltas = read_batches(spark, f"{table}/deltas", _LAST_URL, before=limit)
    since = -1
    parts = []
    if snaps is not None:
        newest = snaps.agg(F.max("batch_id")).first()[0]
        if newest is not None:
            since = newest
            parts.append(snaps.where(F.col("batch_id") == newest).drop("batch_id"))
    if deltas is not None:
        parts.append(deltas.where(F.col("batch_id") > since).drop("batch_id"))
    rows = parts[0]
    for extra in parts[1:]:
        rows = rows.unionByName(extra)
    return _newest_per_user(rows)


def read_last_url_table(spark: SparkSession, table: str) -> DataFrame:
    return _merged(spark, table).select("user_id", "url", "last_seq")


# -------------------------------------------------------------- click ingest


def start_click_ingest(lines: DataFrame, clicks_out: str, quarantine: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Parse click lines as their files land; good clicks to a table
    partitioned by event date, unparseable lines to a quarantine folder."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_clicks(batch).persist()
        good = parsed.where("ok").select(
            "line_id", "source", "user_id", "url", "ts_ms",
            F.to_date(instant("ts_ms")).alias("event_date"),
        )
        write_for_batch(good, clicks_out, batch_id, ("event_date",))
        write_for_batch(parsed.where(~F.col("ok")).select("line_id", "source", "line"), quarantine, batch_id)
        parsed.unpersist()

    return _start(lines, sink, checkpoint, trigger, "click_ingest")


def read_ingested_clicks(spark: SparkSession, clicks_out: str) -> DataFrame:
    out = read_batches(spark, clicks_out, "line_id bigint, source string, user_id string, url string, ts_ms bigint, event_date date")
    return out.select("line_id", "source", "user_id", "url", "ts_ms")
