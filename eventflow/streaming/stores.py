"""Serving stores kept current from one click stream.

Every micro-batch is written to each store by a function that the caller gives
for it.  A record of finished writes lets a repeated batch skip the stores that
already have it; a store whose write was cut short gets the same rows under the
same keys again.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.plans.exports import cells_of, documents_of, last_urls_of
from eventflow.streaming.batches import read_batches, write_for_batch
from eventflow.streaming.carried import start_carried

#: What each kind of store gets from a batch of clicks.
PAYLOADS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "database": lambda clicks: clicks.select("seq", "user_id", "url"),
    "hash": lambda clicks: last_urls_of(clicks).select("user_id", "url"),
    "index": documents_of,
    "cells": cells_of,
}

Write = Callable[[DataFrame, int], None]


def start_clicks_to_stores(
    clicks: DataFrame, stores: Mapping[str, Write], state: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write each batch of clicks to ``stores``, a writer for each of the ``PAYLOADS`` that is wanted.

    A writer takes the payload and the batch number.  Rows are appended to the
    database by ``seq``; the hash gets each user's last url, where null removes
    the user's field; the index gets a document per click; cells are put once
    per user and url.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        for store, write in stores.items():
            finished = f"{state}/{store}"
            if read_batches(batch.sparkSession, f"{finished}/batch_id={batch_id}", "n bigint") is None:
                write(PAYLOADS[store](batch), batch_id)
                note = batch.sparkSession.range(0, 1, numPartitions=1)  # else every core gets a task for the one row
                write_for_batch(note.select(F.col("id").alias("n")), finished, batch_id)

    return start_carried(clicks, step, checkpoint, "clicks_to_stores", trigger)
