"""State that one micro-batch hands to the next.

A job inside ``foreachBatch`` reads the state that the batch before it saved,
combines it with its rows and saves the result.  Two folders take turns, so a
repeated batch finds the state it first started from, storage does not grow
with the number of batches, and no batch reads more than one earlier state.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.operators.prefix import Agg, running, time_bucket
from eventflow.streaming.batches import read_batches, write_for_batch

#: Stands for a watermark before any row has a time.
NEVER = -(1 << 62)


@dataclass(frozen=True)
class Carried:
    """A table of state in a folder that belongs to one job."""

    path: str
    schema: str

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What the batch before ``batch_id`` saved; empty for the first batch."""
        if batch_id == 0:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.path}/turn-{(batch_id - 1) % 2}")

    def save(self, state: DataFrame, batch_id: int) -> None:
        state.write.mode("overwrite").parquet(f"{self.path}/turn-{batch_id % 2}")


@dataclass(frozen=True)
class Arrivals:
    """A micro-batch whose rows know the watermark they met."""

    rows: DataFrame  # with ``watermark_ms``, NEVER while no earlier row has a time
    before: int  # the watermark when the batch started
    after: int  # and when it ended


def move_clock(batch: DataFrame, batch_id: int, state: str, lag_ms: int) -> tuple[int, int]:
    """The watermark before and after a micro-batch: the largest ``ts_ms`` so far less ``lag_ms``."""
    clock = Carried(f"{state}/clock", "watermark_ms bigint")
    before = clock.before(batch.sparkSession, batch_id).agg(F.max("watermark_ms")).first()[0]
    before = NEVER if before is None else before
    latest = batch.agg(F.max("ts_ms")).first()[0]
    after = before if latest is None else max(before, latest - lag_ms)
    clock.save(batch.sparkSession.range(1).select(F.lit(after).cast("bigint").alias("watermark_ms")), batch_id)
    return before, after


def with_arrival_watermark(batch: DataFrame, batch_id: int, state: str, delay_ms: int) -> Arrivals:
    """Add the largest ``ts_ms`` of all earlier arrivals, in this batch or before it, less ``delay_ms`` and 1.

    Rows arrive in the order ``(arrival_ms, seq)``.  The watermark of the
    stream is one number per batch.
    """
    before, after = move_clock(batch, batch_id, state, delay_ms + 1)
    seen = running(batch, [], [F.asc("arrival_ms"), F.asc("seq")], time_bucket("arrival_ms", 60_000), [Agg("latest", "max", F.col("ts_ms"))], exclusive=True)
    return Arrivals(
        seen.withColumn("watermark_ms", F.greatest(F.lit(before).cast("bigint"), F.col("latest") - (delay_ms + 1))).drop("latest"), before, after
    )


def start_carried(
    stream: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str, name: str, trigger: dict | None = None
) -> StreamingQuery:
    """Run ``step`` on every micro-batch, which stays cached meanwhile."""

    def run(batch: DataFrame, batch_id: int) -> None:
        held = batch.persist()
        try:
            step(held, batch_id)
        finally:
            held.unpersist()

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint).queryName(name)
    return (writer.trigger(**trigger) if trigger else writer).start()


class RevisedTable:
    """A table that late rows may still change, stored by the hour of its ``hour`` column.

    A batch rewrites the hours that its rows fall into and leaves all others
    alone.  Each hour names the batch that wrote it last; a repeated batch
    starts from the versions before it.  Versions that were replaced are not read again.
    """

    def __init__(self, path: str, schema: str, state: str = ""):
        self.path, self.schema = path, f"{schema}, hour bigint"
        self.versions = Carried(f"{state}/versions", "hour bigint, version bigint")

    def revise(self, new: DataFrame, merge: Callable[[DataFrame], DataFrame], batch_id: int) -> None:
        """Replace the hours of ``new`` by ``merge`` of their rows and the new ones."""
        spark = new.sparkSession
        columns = [field.split()[0] for field in self.schema.split(", ")]
        held = self.versions.before(spark, batch_id)
        touched = new.select("hour").distinct()
        at = [f"{self.path}/batch_id={r.version}/hour={r.hour}" for r in held.join(touched, "hour").collect()]
        rows = new.select(*columns)
        if at:
            rows = rows.unionByName(spark.read.schema(self.schema).option("basePath", self.path).parquet(*at).select(*columns))
        write_for_batch(merge(rows), self.path, batch_id, ("hour",))
        latest = held.unionByName(touched.withColumn("version", F.lit(batch_id).cast("bigint")))
        self.versions.save(latest.groupBy("hour").agg(F.max("version").alias("version")), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows."""
        every = read_batches(spark, self.path, self.schema)
        latest = every.groupBy("hour").agg(F.max("batch_id").alias("batch_id"))
        return every.join(latest, ["hour", "batch_id"], "left_semi").drop("hour", "batch_id")
