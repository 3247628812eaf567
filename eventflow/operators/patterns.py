"""Sequence detection: adjacent-row patterns, followed-by with a time bound,
and per-key state machines.

Adjacency is decided on row positions: each row gets its position within
its key (a two-level running count), and a run of ``n`` adjacent matching
rows is found by grouping on ``(key, end position)``.  Every shuffle is
keyed by position, so a user under a password-guessing attack is spread
over many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.operators.prefix import Agg, running


def adjacent_runs(
    df: DataFrame,
    key: str,
    order_cols: list[str],
    predicate: Column,
    n: int,
    payload: list[str],
    bucket: Column,
) -> DataFrame:
    """Every ``n`` adjacent rows of a key (in ``order_cols``) that all satisfy
    ``predicate``; overlapping matches are all reported.

    Returns ``key``, ``end_pos`` and ``members``: an array of ``n`` structs of
    ``payload`` in order.  Each matching row is copied to the ``n`` end
    positions it could complete; an end position collecting ``n`` copies is
    a match.
    """
    order = [F.col(c).asc() for c in order_cols]
    numbered = running(df, [key], order, bucket, [Agg("__pos", "count", F.lit(1))])
    hits = numbered.where(predicate)
    spread = hits.select(
        key,
        F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("__i"),
        "__pos",
        *payload,
    ).withColumn("end_pos", F.col("__pos") + F.col("__i"))
    grouped = spread.groupBy(key, "end_pos").agg(
        F.count(F.lit(1)).alias("__hits"),
        F.sort_array(F.collect_list(F.struct(F.col("__pos"), *[F.col(c) for c in payload]))).alias("members"),
    )
    return grouped.where(F.col("__hits") == n).drop("__hits")


def followed_by_within(
    events: DataFrame,
    key: str,
    ts_col: str,
    is_start: Column,
    is_end: Column,
    within_ms: int,
    bucket_ms: int = 900_000,
) -> DataFrame:
    """For each start row, the earliest end row of its key at or after it,
    and whether it came strictly within ``within_ms``.

    The earliest end at or after a time is a running minimum in *descending*
    time order (end rows sort before start rows at equal time), computed as
    a two-level running aggregate.  Adds ``end_ts`` (null when the earliest
    end is not within the bound) and ``matched``.
    """
    tagged = events.withColumn("__is_start", is_start).withColumn("__is_end", is_end)
    relevant = tagged.where(F.col("__is_start") | F.col("__is_end"))
    order = [F.col(ts_col).desc(), F.col("__is_start").asc()]
    bucket = F.floor(F.col(ts_col) / bucket_ms)
    nxt = running(
        relevant,
        [key],
        order,
        bucket,
        [Agg("__next_end", "min", F.when(F.col("__is_end"), F.col(ts_col)))],
        bucket_descending=True,
    )
    starts = nxt.where(F.col("__is_start"))
    ok = F.col("__next_end").isNotNull() & (F.col("__next_end") - F.col(ts_col) < within_ms)
    return (
        starts.withColumn("matched", ok)
        .withColumn("end_ts", F.when(ok, F.col("__next_end")))
        .drop("__next_end", "__is_start", "__is_end")
    )


def _states(functions: np.ndarray, starts: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """States before and after each row, for every state that its sequence may start in.

    Row ``i`` maps state ``s`` to ``functions[i, s]``; ``starts`` marks the first row
    of each sequence, and ``held`` maps what came before the first one.
    Functions are composed over 1, 2, 4... rows at a time.
    """
    rows, after, reach = np.arange(len(functions)), functions.copy(), 1
    place = rows - np.maximum.accumulate(np.where(starts, rows, 0))
    while reach <= place.max():
        some = np.flatnonzero(place >= reach)
        after[some] = np.take_along_axis(after[some], after[some - reach], 1)
        reach *= 2
    first = rows == place
    after[first] = after[first][:, held]
    before = np.vstack([held, after[:-1]])
    before[starts & (rows > 0)] = np.arange(functions.shape[1])
    return before, after


def _in_sequences(columns: list[str], k: int, step):
    # Rows arrive sorted by ``columns``; a sequence may go on in the next batch.
    def run(batches):
        last, held = None, np.arange(k)
        for pdf in batches:
            if pdf.empty:
                continue
            codes = np.column_stack([pd.factorize(pdf[c], use_na_sentinel=False)[0] for c in columns])
            starts = np.append(True, (codes[1:] != codes[:-1]).any(1))
            if tuple(pdf[columns].iloc[0]) != last:
                held = np.arange(k)
            out, held = step(pdf, starts, held)
            last = tuple(pdf[columns].iloc[-1])
            yield out

    return run


def run_machine(
    df: DataFrame,
    key: str,
    order_cols: list[str],
    event_col: str,
    states: list[str],
    transitions: Mapping[tuple[str, str], str],
    alerts: set[tuple[str, str]],
    otherwise: str,
    bucket: Column,
    held: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Run a transition table over each key's rows in ``order_cols`` order.

    ``transitions`` maps ``(state, event)`` to the next state; an event not
    listed for a state moves to ``otherwise``.  A row alerts when its
    ``(state before, event)`` is in ``alerts``.  A key starts in the state
    that ``held`` (``key, state``) gives it, else in ``states[0]``.  Returns the
    alerting rows, and ``key, state`` as its rows leave each key.

    The rows of a key are cut into buckets of the order.  Within a bucket
    the machine is run from every state at once, giving the bucket's
    state-to-state function.  Composing those small functions over each key's
    buckets gives the true start state of every bucket, so no task ever holds
    more than one bucket of one key.
    """
    idx = {s: i for i, s in enumerate(states)}
    codes = {e: i for i, e in enumerate(sorted({e for _, e in transitions} | {e for _, e in alerts}))}
    k = len(states)
    table = np.full((k, len(codes) + 1), idx[otherwise], dtype=np.int64)
    fire = np.zeros((k, len(codes) + 1), dtype=bool)
    for (s, e), t in transitions.items():
        table[idx[s], codes[e]] = idx[t]
    for s, e in alerts:
        fire[idx[s], codes[e]] = True

    def trace(pdf: pd.DataFrame, starts: np.ndarray, held: np.ndarray):
        events = pdf["__event"].map(codes).fillna(len(codes)).to_numpy(np.int64)
        before, after = _states(table.T[events], starts, held)
        fired = fire[before, events[:, None]]
        # Only rows that may alert and the last ones of their buckets are of use.
        some = fired.any(1) | np.append(starts[1:], True)
        out = pdf[some].drop(columns="__event")
        return out.assign(__states=list(after[some]), __alerts=list(fired[some])), after[-1]

    def enter(pdf: pd.DataFrame, starts: np.ndarray, held: np.ndarray):
        before, after = _states(np.stack(pdf["__f"]), starts, held)
        at = np.arange(len(pdf)), pdf["__start"].to_numpy()
        return pdf[[key, "__bucket"]].assign(__entry=before[at], __exit=after[at]), after[-1]

    staged = df.withColumn("__bucket", bucket.cast("bigint")).withColumn("__event", F.col(event_col))
    schema = staged.drop("__event").schema.add("__states", T.ArrayType(T.LongType())).add("__alerts", T.ArrayType(T.BooleanType()))
    ordered = staged.repartition(key, "__bucket").sortWithinPartitions(key, "__bucket", *order_cols)
    traced = ordered.mapInPandas(_in_sequences([key, "__bucket"], k, trace), schema=schema)

    # The bucket's function is the state vector after its last row.
    last = F.max(F.struct(*order_cols, F.col("__states").alias("s")))
    funcs = traced.groupBy(key, "__bucket").agg(last["s"].alias("__f"))
    known = F.array(*map(F.lit, states))
    if held is None:
        funcs = funcs.withColumn("__start", F.lit(0))
    else:
        start = F.greatest(F.array_position(known, F.col("state")).cast("int") - 1, F.lit(0))
        funcs = funcs.join(held, key, "left").select(key, "__bucket", "__f", F.coalesce(start, F.lit(0)).alias("__start"))
    key_type = df.schema[key].dataType.simpleString()
    entries = (
        funcs.repartition(key)
        .sortWithinPartitions(key, "__bucket")
        .mapInPandas(_in_sequences([key], k, enter), schema=f"{key} {key_type}, __bucket bigint, __entry int, __exit int")
    )
    alerted = traced.join(entries, on=[key, "__bucket"]).where(F.get("__alerts", F.col("__entry"))).select(*df.columns)
    left = entries.groupBy(key).agg(F.max_by("__exit", "__bucket").alias("__exit"))
    return alerted, left.select(key, F.get(known, F.col("__exit")).alias("state"))


def state_machine(df: DataFrame, *machine) -> DataFrame:
    """The alerting rows of ``run_machine`` when every key starts in the first state."""
    return run_machine(df, *machine)[0]
