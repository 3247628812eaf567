"""Writers: rolling text files, CSV tables, database tables, and external
stores reached through a per-task client.

External stores (key-value hashes, search indexes, wide-column stores,
message writers) get their rows in chunks, from one client per task.  Clients are created on the executors by a
factory the caller passes, so connection settings are options, never
constants.  Writes are keyed so a retried task overwrites instead of
duplicating.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Protocol

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_text_rolling(lines: DataFrame, path: str, max_file_bytes: int = 1 << 30, line_col: str = "line") -> None:
    """Write UTF-8, newline-terminated lines under ``path``, no file over ``max_file_bytes``.

    The longest line (a scalar aggregate) bounds how many lines fit in a
    file, which becomes ``maxRecordsPerFile``.
    """
    longest = lines.select(F.max(F.octet_length(F.col(line_col)) + 1).alias("m")).first()["m"] or 1
    per_file = max(int(max_file_bytes // longest), 1)
    lines.select(line_col).write.mode("append").option("maxRecordsPerFile", per_file).option("lineSep", "\n").text(path)


def write_csv_table(df: DataFrame, path: str, mode: str = "append") -> None:
    """Headerless CSV in the frame's column order, string spaces preserved."""
    (
        df.write.mode(mode)
        .option("header", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("quote", "\u0000")
        .option("escape", "\u0000")
        .option("emptyValue", "")
        .csv(path)
    )


#: How databases say that a table does not exist: SQL states, and the words of those without one.
MISSING_TABLE = ("42X05", "42S02", "42P01", "does not exist", "no such table")


def append_jdbc_once(
    df: DataFrame,
    url: str,
    table: str,
    key_col: str,
    properties: dict[str, str] | None = None,
    max_connections: int = 8,
) -> None:
    """Append rows to a database table, skipping rows whose key it already holds.

    A retried or replayed batch first anti-joins against the keys the table
    already has *within this batch's key range* (the range is pushed into
    the database query, so only that slice is read), so it never inserts a
    row twice, and rows already written are never updated or removed.  At
    most ``max_connections`` tasks write at once.
    """
    props = dict(properties or {})
    spark = df.sparkSession
    bounds = df.agg(F.min(key_col).alias("lo"), F.max(key_col).alias("hi")).first()
    if bounds["lo"] is None:
        return
    try:
        stored = spark.read.jdbc(url, table, properties=props)
        stored.schema  # resolves the table; raises when it does not exist yet
    except Exception as err:
        if not any(sign in str(err) for sign in MISSING_TABLE):
            raise
        stored = None
    fresh = df
    if stored is not None:
        # Spark pushes the range filter into the database query.
        present = stored.where(F.col(key_col).between(bounds["lo"], bounds["hi"])).select(key_col)
        fresh = df.join(present, on=key_col, how="left_anti")
    fresh.write.option("numPartitions", max_connections).jdbc(url, table, mode="append", properties=props)


class ChunkClient(Protocol):
    """A per-task client of an external store."""

    def send(self, batch_id: int, rows: list[dict]) -> None: ...

    def close(self) -> None: ...


ClientFactory = Callable[[int], ChunkClient]


def _settled(df: DataFrame) -> DataFrame:
    """The rows of each task in an order that a retry after a shuffle repeats."""
    return df.sortWithinPartitions(*[f.name for f in df.schema if not isinstance(f.dataType, T.MapType)])


def _chunks(rows: Iterable[dict], size: int) -> Iterator[list[dict]]:
    chunk: list[dict] = []
    for r in rows:
        chunk.append(r)
        if len(chunk) == size:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def write_batched(df: DataFrame, make_client: ClientFactory, batch_size: int = 10) -> None:
    """Hand every row to an external writer in chunks of ``batch_size``.

    One client per task; every chunk but the last of a task is full, and
    the remainder is flushed before the task ends.  Chunk ids are
    ``task << 32 | n`` and rows are sorted within each task, so a retried task
    resends the same rows under the same ids and an idempotent client keeps one
    copy.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        client = make_client(task)
        try:
            for n, chunk in enumerate(_chunks((r for b in batches for r in b.to_pylist()), batch_size)):
                client.send((task << 32) | n, chunk)
                yield pa.RecordBatch.from_arrays([pa.array([len(chunk)], pa.int32())], ["sent"])
        finally:
            client.close()

    _settled(df).mapInArrow(send, "sent int").write.format("noop").mode("overwrite").save()


def assign_batches(df: DataFrame, batch_size: int = 10) -> DataFrame:
    """Tag every row with the id of the chunk ``write_batched`` sends it in."""
    # The id holds the task above bit 33 and the row's number in the task below it.
    row = F.monotonically_increasing_id()
    chunk = F.floor(row.bitwiseAND((1 << 33) - 1) / batch_size)
    return _settled(df).withColumn("batch_id", F.shiftleft(F.shiftright(row, 33), 32) + chunk)


def upsert_key_value(df: DataFrame, key_col: str, value_col: str, make_client: ClientFactory, chunk: int = 500) -> None:
    """Set ``key -> value`` fields of one hash per row; a null value stands for removing the field.

    One row per key makes order irrelevant.
    """
    write_batched(df.select(key_col, value_col), make_client, chunk)


def index_documents(df: DataFrame, id_col: str, doc_col: str, make_client: ClientFactory, chunk: int = 500) -> None:
    """Index JSON documents under their ids; re-indexing replaces documents."""
    write_batched(df.select(id_col, doc_col), make_client, chunk)


def put_cells(df: DataFrame, make_client: ClientFactory, chunk: int = 500) -> None:
    """Put ``(row_key, family, qualifier, value)`` cells into a wide-column store."""
    write_batched(df.select("row_key", "family", "qualifier", "value"), make_client, chunk)


def stream_text_rolling(
    lines: DataFrame,
    path: str,
    checkpoint: str,
    max_file_bytes: int = 1 << 30,
    max_line_bytes: int = 1 << 16,
    roll_interval: str = "5 minutes",
    line_col: str = "line",
):
    """Write a stream of text lines into rolled files under ``path``.

    Spark's file sink records committed files in its own log, so each line
    is written exactly once across restarts.  A new file starts with every
    trigger (``roll_interval``) and whenever ``max_file_bytes`` would be
    exceeded by lines of at most ``max_line_bytes``.
    """
    per_file = max(max_file_bytes // max_line_bytes, 1)
    return (
        lines.select(line_col)
        .writeStream.format("text")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", per_file)
        .trigger(processingTime=roll_interval)
        .start()
    )
