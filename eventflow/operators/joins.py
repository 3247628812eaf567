"""Two-stream joins: window join, interval join, cogroup, unbounded history
join, payment reconciliation and rule matching against a versioned rule
table.

Joins on a user or order key alone are hot-key hazards: one busy key turns
into a quadratic per-task join.  Time-bounded joins therefore always join on
the key *and* a time bucket, so every task only pairs rows that can match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions.time import bucket_start
from eventflow.operators.prefix import Agg, running, time_bucket


def window_join(left: DataFrame, right: DataFrame, key: str, ts_left: str, ts_right: str, size_ms: int) -> DataFrame:
    """Inner join of rows with equal ``key`` in the same tumbling window.

    Both sides get ``window_start_ms``; the equi-join on ``(key, window)``
    keeps each task's work to the rows of one key and window.
    """
    lw = left.withColumn("window_start_ms", bucket_start(ts_left, size_ms))
    rw = right.withColumn("window_start_ms", bucket_start(ts_right, size_ms))
    return lw.join(rw, on=[key, "window_start_ms"], how="inner")


def interval_join(
    left: DataFrame, right: DataFrame, key: str, ts_left: str, ts_right: str, lower_ms: int, upper_ms: int
) -> DataFrame:
    """Inner join where ``ts_left + lower <= ts_right <= ts_left + upper``.

    Right rows are placed in buckets as wide as the interval; each left row
    is copied into the (at most two) buckets its interval touches.  The join
    is an equi-join on ``(key, bucket)`` followed by the exact range test, so
    every matching pair is found exactly once and a hot key is spread over
    its buckets.
    """
    width = max(upper_ms - lower_ms, 1)
    rb = right.withColumn("__b", F.floor(F.col(ts_right) / width))
    lb = left.withColumn(
        "__b",
        F.explode(
            F.sequence(
                F.floor((F.col(ts_left) + lower_ms) / width),
                F.floor((F.col(ts_left) + upper_ms) / width),
            )
        ),
    )
    joined = lb.join(rb, on=[key, "__b"], how="inner")
    cond = (F.col(ts_right) >= F.col(ts_left) + lower_ms) & (F.col(ts_right) <= F.col(ts_left) + upper_ms)
    return joined.where(cond).drop("__b")


def window_cogroup(
    left: DataFrame, right: DataFrame, key: str, ts_col: str, size_ms: int, left_name: str, right_name: str
) -> DataFrame:
    """Per key and tumbling window, the sorted times of each side.

    A tagged union grouped by ``(key, window)``; a side with no rows gives an
    empty array.  Groups are bounded by the window, so no list outgrows the
    rows of one key in one window.
    """
    tagged = left.select(key, F.col(ts_col).alias("__t"), F.lit(0).alias("__side")).unionByName(
        right.select(key, F.col(ts_col).alias("__t"), F.lit(1).alias("__side"))
    )
    windowed = tagged.withColumn("window_start_ms", bucket_start("__t", size_ms))
    grouped = windowed.groupBy(key, "window_start_ms").agg(
        F.sort_array(F.collect_list(F.when(F.col("__side") == 0, F.col("__t")))).alias(left_name),
        F.sort_array(F.collect_list(F.when(F.col("__side") == 1, F.col("__t")))).alias(right_name),
    )
    return grouped.withColumn("window_end_ms", F.col("window_start_ms") + size_ms)


def latest_before(
    rows: DataFrame, events: DataFrame, key: str, ts_col: str, order: list[str], bucket_ms: int, name: str = "latest"
) -> DataFrame:
    """Add to each row its key's latest event at or before the row's time, as struct ``name``.

    ``order``: the columns of ``events`` that order them, event time first.
    The struct holds all columns of ``events`` but the key, and is null when
    there is no such event.  Both tables form one sequence per key, in which
    the latest event is a running maximum, so no row meets all events of a
    busy key.
    """
    payload = F.struct(*order, *[c for c in events.columns if c not in (key, *order)])
    marked = events.select(key, F.col(order[0]).alias(ts_col), payload.alias("__event"))
    both = rows.unionByName(marked, allowMissingColumns=True)
    in_time = [F.col(ts_col).asc(), F.col("__event").isNull().asc()] + [F.col(f"__event.{c}").asc() for c in order[1:]]
    found = running(both, [key], in_time, time_bucket(ts_col, bucket_ms), [Agg(name, "max", F.col("__event"))])
    return found.where("__event IS NULL").select(*rows.columns, name)


def history_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner equi-join over all history, with no time bound.

    The result is every pair of rows sharing a key, so its size is set by
    the data; adaptive execution splits skewed key partitions.
    """
    return left.join(right, on=key, how="inner")


def earliest_per_key(df: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """Drop exact repeats, then keep each key's smallest row by ``order_cols``."""
    others = [c for c in df.columns if c != key]
    best = F.min(F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in others if c not in order_cols]))
    return df.dropDuplicates().groupBy(key).agg(best.alias("__best")).select(key, "__best.*")


def reconcile(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_cols: dict[str, str],
    right_cols: dict[str, str],
    left_ts: str,
    right_ts: str,
    tolerance_ms: int,
    left_status: str,
    right_status: str,
) -> DataFrame:
    """Match each key's left row with its right row within ``tolerance_ms``.

    Inputs hold one row per key and side.  A full outer join on the key
    gives ``matched`` when both sides exist and their times are at most the
    tolerance apart; otherwise each side present gives its own row, with the
    other side's columns null.  ``left_cols``/``right_cols`` map input
    columns to output names.
    """
    l = left.select(key, *[F.col(c).alias(n) for c, n in left_cols.items()])
    r = right.select(key, *[F.col(c).alias(n) for c, n in right_cols.items()])
    both = l.join(r, on=key, how="full_outer")
    lt, rt = F.col(left_cols[left_ts]), F.col(right_cols[right_ts])
    has_l, has_r = lt.isNotNull(), rt.isNotNull()
    matched = has_l & has_r & (F.abs(rt - lt) <= tolerance_ms)
    null_l = [F.lit(None).cast(l.schema[n].dataType).alias(n) for n in left_cols.values()]
    null_r = [F.lit(None).cast(r.schema[n].dataType).alias(n) for n in right_cols.values()]
    keep_l = [F.col(n) for n in left_cols.values()]
    keep_r = [F.col(n) for n in right_cols.values()]
    fields = list(left_cols.values()) + list(right_cols.values())

    def row(status: str, lcols: list[Column], rcols: list[Column]) -> Column:
        return F.struct(F.lit(status).alias("status"), *lcols, *rcols)

    outcomes = F.when(matched, F.array(row("matched", keep_l, keep_r))).otherwise(
        F.filter(
            F.array(
                F.when(has_l, row(left_status, keep_l, null_r)),
                F.when(has_r, row(right_status, null_l, keep_r)),
            ),
            lambda x: x.isNotNull(),
        )
    )
    return both.select(key, F.explode(outcomes).alias("o")).select(key, "o.status", *[f"o.{f}" for f in fields])


def rules_in_force(rules: DataFrame, valid_from_col: str) -> DataFrame:
    """Give each versioned rule the end of its validity (the next rule's start).

    The rule table is small and ordered once, so the window over it has no
    partition key.
    """
    from pyspark.sql import Window

    w = Window.orderBy(F.col(valid_from_col).asc())
    # The first whole millisecond that is not before the rule's start.
    start = F.unix_millis(valid_from_col) + (F.unix_micros(valid_from_col) % 1000 != 0).cast("bigint")
    return rules.withColumn("__from_ms", start).withColumn(
        "__to_ms", F.lead("__from_ms").over(w)
    )


def previous_row(
    df: DataFrame, key: str, order_cols: list[str], payload: list[str], bucket: Column, prefix: str = "prev_"
) -> DataFrame:
    """Attach the previous row's ``payload`` columns within each key.

    Since the order columns lead the struct, the previous row is the running
    maximum of ``struct(order..., payload...)`` over the rows strictly
    before; a two-level running aggregate spreads hot keys.
    """
    order = [F.col(c).asc() for c in order_cols]
    packed = F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in payload])
    out = running(df, [key], order, bucket, [Agg("__prev", "max", packed)], exclusive=True)
    for c in order_cols + payload:
        out = out.withColumn(prefix + c, F.col(f"__prev.{c}"))
    return out.drop("__prev")


def match_rules(
    with_prev: DataFrame,
    rules: DataFrame,
    key: str = "user_id",
    action_col: str = "action",
    ts_col: str = "ts_ms",
    seq_col: str = "seq",
    broadcast_max_rows: int = 100_000,
) -> DataFrame:
    """Rows whose (previous action, action) equals the pair of the rule in force.

    ``with_prev`` carries ``prev_<action_col>`` and ``prev_<seq_col>``.  The
    rule in force at a row's time is the one with the greatest
    ``valid_from`` not after it.  The rule table is broadcast to every task
    when its row count is under ``broadcast_max_rows``; larger tables are
    joined by shuffle, with adaptive execution splitting hot action pairs.
    """
    ranged = rules_in_force(rules, "valid_from")
    small = ranged.limit(broadcast_max_rows + 1).count() <= broadcast_max_rows
    side = F.broadcast(ranged) if small else ranged
    cond = (
        (F.col(f"prev_{action_col}") == F.col("action1"))
        & (F.col(action_col) == F.col("action2"))
        & (F.col("__from_ms") <= F.col(ts_col))
        & (F.col("__to_ms").isNull() | (F.col(ts_col) < F.col("__to_ms")))
    )
    joined = with_prev.where(F.col(f"prev_{seq_col}").isNotNull()).join(side, cond, "inner")
    return joined.select(seq_col, key, ts_col, f"prev_{seq_col}", "rule_id", "action1", "action2")


def rule_match(
    actions: DataFrame,
    rules: DataFrame,
    key: str = "user_id",
    action_col: str = "action",
    ts_col: str = "ts_ms",
    seq_col: str = "seq",
    bucket_ms: int = 60_000,
    broadcast_max_rows: int = 100_000,
) -> DataFrame:
    """Alert when (previous action, action) in event-time order equals the
    pair of the rule in force (see ``match_rules``)."""
    with_prev = previous_row(actions, key, [ts_col, seq_col], [action_col], time_bucket(ts_col, bucket_ms))
    return match_rules(with_prev, rules, key, action_col, ts_col, seq_col, broadcast_max_rows)
