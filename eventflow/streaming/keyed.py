"""Per-key logic with keyed state and event-time timers.

``start_keyed`` runs a caller's handler for every key of a stream: with the
key's new rows, and without any when the key's timer has passed the watermark.
Late rows reach the handler like any other, which decides what they mean.  One
micro-batch is one sorted scan per partition: the states that the batch before
it saved come in beside the new rows, so a key costs a function call and not a
group of its own, and a busy key's rows pass by in pieces.  States of keys that
have neither new rows nor a due timer are handed on in bulk.

The handlers here hold back what later rows could still change and report it
once the watermark has passed it, so their results do not depend on how the
input is batched, as long as no row is later than the stated lateness.  Keys
keep their state for good.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventflow.streaming.batches import write_for_batch
from eventflow.streaming.carried import Carried, move_clock

#: ``handler(key, rows, state, watermark_ms)`` gets the key's new rows in pieces, each a list of tuples,
#: and its state, None at first.  It returns rows to report, the new state, and the time of the key's timer or None.
Handler = Callable[[Any, Iterator[list[tuple]], tuple | None, int], tuple[list[tuple], tuple, int | None]]

#: Keys and results that a task hands over at once.
ROWS_AT_ONCE = 5_000

REPORT = "user_id string, timer_ms long, pv long"
REPORT_STATE = "count long, timer long, times array<long>"
ORDERS = "order_id string, user_id string, create_ts_ms long, deadline_ms long, status string, pay_ts_ms long"
ORDERS_STATE = "users array<string>, creates array<long>, reported array<boolean>, pays array<long>"
PAYMENTS = (
    "order_id string, status string, app_channel string, app_ts_ms long, provider_channel string, "
    "provider_status string, provider_ts_ms long"
)
PAYMENTS_STATE = (
    "app_ms long, app_channel string, app_done boolean, "
    "provider_ms long, provider_channel string, provider_status string, provider_done boolean"
)


def asleep(batch: pa.RecordBatch, watermark_ms: int) -> np.ndarray:
    """Marks saved states that nothing can change now: their timer is not due, and the next row is another key's.

    The last state of a batch stays unmarked, as the next batch may start with its rows.
    """
    known = lambda flags: pc.fill_null(flags, False).to_numpy(zero_copy_only=False)
    keys = batch.column("key")
    alone = np.append(known(pc.not_equal(keys[:-1], keys[1:])), False)[: len(keys)]
    return known(batch.column("state").is_valid()) & alone & ~known(pc.less(batch.column("timer"), watermark_ms))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``key, held, rows``: a key's saved state comes first; its rows may take several pieces."""
    for batch in batches:
        keys, timers, saved = (c.to_pylist() for c in (batch.column("key"), batch.column("timer"), batch.column("state").is_valid()))
        states, rows = (list(zip(*(c.to_pylist() for c in batch.column(name).flatten()))) for name in ("state", "row"))
        at = 0
        for key, same in groupby(keys):
            end = at + sum(1 for _ in same)
            held = (states[at], timers[at]) if saved[at] else None
            yield key, held, rows[at + (held is not None) : end]
            at = end


def keyed_process(
    rows: DataFrame, held: DataFrame, key: str, watermark_ms: int, handler: Handler, output_schema: str, state_schema: str
) -> DataFrame:
    """Run ``handler`` on every key with new rows or a timer before the watermark.

    ``held`` is what the last call returned: ``key, timer, state, result``, with one
    row for the state of each key and one for each row that a handler reported.
    """
    schema = f"key {rows.schema[key].dataType.simpleString()}, timer long, state struct<{state_schema}>, result struct<{output_schema}>"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        unchanged: list[pa.RecordBatch] = []

        def handed_over() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*out), arrow.types)]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, schema=arrow)

        def awake() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                quiet = asleep(batch, watermark_ms)
                if quiet.any():
                    kept = batch.filter(pa.array(quiet))
                    states = [kept.column(c) for c in ("key", "timer", "state")]
                    unchanged.append(pa.RecordBatch.from_arrays([*states, pa.nulls(len(kept), arrow.types[-1])], schema=arrow))
                yield batch.filter(pa.array(~quiet))

        for name, pieces in groupby(_pieces(awake()), itemgetter(0)):
            while unchanged:
                yield unchanged.pop()
            _, saved, first = next(pieces)
            state, timer = saved or (None, None)
            more = next(pieces, None) if not first else None
            if first or more or (timer is not None and timer < watermark_ms):
                parts = chain([first], [more[2]] if more else [], (p[2] for p in pieces))
                reported, state, timer = handler(name, parts, state, watermark_ms)
                out.extend((name, None, None, r) for r in reported)
            out.append((name, timer, state, None))
            if len(out) >= ROWS_AT_ONCE:
                yield handed_over()
        yield from unchanged
        if out:
            yield handed_over()

    new = rows.select(F.col(key).alias("key"), F.struct(*[c for c in rows.columns if c != key]).alias("row"))
    both = held.where("state IS NOT NULL").drop("result").unionByName(new, allowMissingColumns=True)
    ordered = both.repartition("key").sortWithinPartitions("key", F.col("state").isNull())
    return ordered.mapInArrow(run, schema)


def periodic_click_report(delay_ms: int = 10_000) -> Handler:
    """Handler: a user's clicks so far, at timers armed by clicks that find none pending."""

    def handle(key: str, rows: Iterator[list[tuple]], state: tuple | None, watermark: int) -> tuple:
        count, timer, held = state or (0, None, [])
        new = [np.fromiter((t for (t,) in part), np.int64, len(part)) for part in rows]
        times, at, fired = np.sort(np.concatenate([np.array(held, np.int64), *new])), 0, []
        while True:
            if timer is None and at < len(times) and times[at] < watermark:
                timer = int(times[at]) + delay_ms
            if timer is None or timer >= watermark:
                break
            at += int(np.searchsorted(times[at:], timer, "right"))
            fired.append((key, timer, count + at))
            timer = None
        wake = timer if timer is not None or at == len(times) else int(times[at])
        return fired, (count + at, timer, times[at:]), wake

    return handle


def order_tracking(within_ms: int) -> Handler:
    """Handler: each creation of an order once, with its first payment in time or as timed out."""

    def handle(key: str, rows: Iterator[list[tuple]], state: tuple | None, watermark: int) -> tuple:
        users, creates, reported, pays = state or ([], [], [], [])
        known = set(zip(users, creates))
        for part in rows:
            for user, kind, ts in part:
                if kind == "pay" and ts not in pays:
                    pays.append(ts)
                elif kind == "create" and (user, ts) not in known:
                    known.add((user, ts))
                    users.append(user)
                    creates.append(ts)
                    reported.append(False)
        due, out = [], []
        for i, (user, create) in enumerate(zip(users, creates)):
            if reported[i]:
                continue
            deadline = create + within_ms
            pay = min((p for p in pays if create <= p < deadline), default=None)
            final = deadline if pay is None else pay
            if final < watermark:
                reported[i] = True
                out.append((key, user, create, deadline, "timeout" if pay is None else "paid", pay))
            else:
                due.append(final)
        return out, (users, creates, reported, pays), min(due, default=None)

    return handle


def payment_matching(tolerance_ms: int) -> Handler:
    """Handler: an order's earliest app and provider rows, matched or each on its own; repeats change nothing."""

    def rank(row: tuple) -> list[tuple]:
        return [(v is not None, v) if v is not None else (False,) for v in row]

    def handle(key: str, rows: Iterator[list[tuple]], state: tuple | None, watermark: int) -> tuple:
        held = state or (None, None, False, None, None, None, False)
        app, app_done, provider, provider_done = held[:2], held[2], held[3:6], held[6]
        for part in rows:
            for channel, status, ts, side in part:
                if side == "app" and not app_done and (app[0] is None or rank((ts, channel)) < rank(app)):
                    app = (ts, channel)
                elif side == "provider" and not provider_done and (
                    provider[0] is None or rank((ts, channel, status)) < rank(provider)
                ):
                    provider = (ts, channel, status)
        due, out = [], []
        waits = [app[0] is not None and not app_done, provider[0] is not None and not provider_done]
        if all(waits) and abs(app[0] - provider[0]) <= tolerance_ms:
            due.append(max(app[0], provider[0]))
            if due[0] < watermark:
                due, app_done, provider_done = [], True, True
                out.append((key, "matched", app[1], app[0], provider[1], provider[2], provider[0]))
        else:
            if waits[0] and app[0] + tolerance_ms < watermark:
                app_done = True
                out.append((key, "app_only", app[1], app[0], None, None, None))
            elif waits[0]:
                due.append(app[0] + tolerance_ms)
            if waits[1] and provider[0] + tolerance_ms < watermark:
                provider_done = True
                out.append((key, "provider_only", None, None, provider[1], provider[2], provider[0]))
            elif waits[1]:
                due.append(provider[0] + tolerance_ms)
        return out, (*app, app_done, *provider, provider_done), min(due, default=None)

    return handle


def start_keyed(
    stream: DataFrame, key: str, lateness: str, handler: Handler, output_schema: str, state_schema: str, output: str,
    checkpoint: str, name: str, trigger: dict | None = None, folders: dict[str, Column] | None = None,
) -> StreamingQuery:
    """Run ``handler`` per key and write what it reports into ``output``, one folder per batch and value of ``folders``.

    The watermark is the largest ``ts_ms`` so far less ``lateness``.  It and the
    keys' states live beside the checkpoint, and a repeated batch starts from the same ones.
    """
    lag_ms = pd.Timedelta(lateness) // pd.Timedelta(milliseconds=1)
    key_type = stream.schema[key].dataType.simpleString()
    states = Carried(f"{checkpoint}/keys", f"key {key_type}, timer long, state struct<{state_schema}>, result struct<{output_schema}>")

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _, watermark = move_clock(batch, batch_id, checkpoint, lag_ms)
        states.save(keyed_process(batch, states.before(spark, batch_id), key, watermark, handler, output_schema, state_schema), batch_id)
        reported = states.before(spark, batch_id + 1).where("result IS NOT NULL").select("result.*")
        write_for_batch(reported.withColumns(folders or {}), output, batch_id, tuple(folders or ()))

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.queryName(name).start()


def start_periodic_click_report(
    clicks: DataFrame, output: str, checkpoint: str, delay_ms: int = 10_000, lateness: str = "3 hours",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Stream the periodic click report into ``output``."""
    rows = clicks.where("user_id IS NOT NULL AND ts_ms IS NOT NULL").select("user_id", "ts_ms")
    return start_keyed(
        rows, "user_id", lateness, periodic_click_report(delay_ms), REPORT, REPORT_STATE, output, checkpoint, "periodic_click_report", trigger
    )
