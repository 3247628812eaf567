"""Running aggregates along an order, split so no key lands in one task.

A running aggregate ("the maximum so far", "the count so far", "the
previous row") over a key's rows in some order is usually written as a
window ``partitionBy(key).orderBy(order)``.  That window sends every row of
a key to one task, and a global running aggregate sends the whole table to
one task.  When one user holds a third of all clicks, that task is the job.

Few keys are that busy.  ``running`` counts each key's rows first, and a window
does for all keys with up to ``BUSY_ROWS`` rows.  The others, and global
sequences, are computed in two levels:

1. Their rows are cut into buckets that follow the order (for example arrival
   time in 60-second steps).  A window over ``(key, bucket)`` gives the
   running value inside each bucket; a hot key is spread over its buckets.
2. A grouped aggregate gives each ``(key, bucket)`` total; a window over
   those totals, ordered by bucket, gives the value of all earlier buckets.
   That table has one row per busy key and bucket, so it is small.

Joining the two on ``(key, bucket)`` and combining gives the exact running
value.  The join side with the row data keeps the hash partitioning of the
first window, so it is not shuffled again.  Running values that build on one
another share it too: ``in_buckets`` deals the rows out and ``running_in_buckets``
adds values to them, as often as needed.

Counts and totals read the input again, which is cheap for a table: few
columns, added up before the shuffle.  When the input is itself the result of
shuffles, ``read_once`` takes the totals from the shuffled rows instead, so a
chain of running aggregates does not double the work with every link.

Only aggregates that combine associatively are offered: ``sum``, ``count``,
``max`` and ``min`` (which covers "first" and "last" through ``min`` and
``max`` of structs that lead with the order columns).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KEY = "__run_key"
_BUCKET = "__run_bucket"
#: The columns by which ``in_buckets`` deals rows out.
DEALT = (_KEY, _BUCKET)
_NO_BUCKET = -(1 << 63)
#: A key with more rows is cut into buckets.
BUSY_ROWS = 200_000


@dataclass(frozen=True)
class Agg:
    """One running aggregate: output column, kind and input expression."""

    name: str
    kind: str  # "sum", "count", "max" or "min"
    expr: Column


def _window_fn(kind: str, expr: Column) -> Column:
    if kind == "sum":
        return F.sum(expr)
    if kind == "count":
        return F.count(expr)
    if kind == "max":
        return F.max(expr)
    if kind == "min":
        return F.min(expr)
    raise ValueError(f"unsupported running aggregate: {kind}")


def _combine(kind: str, prior: Column, current: Column) -> Column:
    if kind in ("sum", "count"):
        return F.coalesce(prior, F.lit(0)) + F.coalesce(current, F.lit(0))
    if kind == "max":
        return F.greatest(prior, current)
    return F.least(prior, current)


def _fold_prior(kind: str, expr: Column) -> Column:
    # Totals of earlier buckets fold with the same function, except that
    # counts of buckets are summed.
    return F.sum(expr) if kind == "count" else _window_fn(kind, expr)


def in_buckets(df: DataFrame, keys: list[str], bucket: Column, busy_rows: int = BUSY_ROWS) -> DataFrame:
    """Add the ``DEALT`` columns: the key, and the bucket of rows whose key has more than ``busy_rows`` rows.

    The bucket is null for all other keys.  With no ``keys``, or 0 ``busy_rows``, every row has one.
    """
    key = F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0)
    staged = df.withColumn(_KEY, key)
    # Rows without a place in the order have a bucket too.
    bucket = F.coalesce(bucket.cast("bigint"), F.lit(_NO_BUCKET))
    if not keys or not busy_rows:
        return staged.withColumn(_BUCKET, bucket)
    busy = staged.groupBy(_KEY).agg(F.count(F.lit(1)).alias("__rows")).where(F.col("__rows") > busy_rows)
    marked = staged.join(F.broadcast(busy), _KEY, "left")
    return marked.select(*df.columns, _KEY, F.when(F.col("__rows").isNotNull(), bucket).alias(_BUCKET))


def running_in_buckets(
    staged: DataFrame, order: list[Column], aggs: list[Agg], exclusive: bool = False, bucket_descending: bool = False, read_once: bool = False
) -> DataFrame:
    """Add running aggregates to rows from ``in_buckets``, which keep their ``DEALT`` columns; see ``running``."""
    upper = -1 if exclusive else Window.currentRow
    in_bucket = Window.partitionBy(_KEY, _BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
    with_local = staged.select(
        "*", *[_window_fn(a.kind, a.expr).over(in_bucket).alias(f"{a.name}__local") for a in aggs]
    )

    if read_once:
        # The last row of a bucket has seen all of it.
        so_far = Window.partitionBy(_KEY, _BUCKET).orderBy(*order)
        to_here = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        totals = staged.select(
            "*",
            F.lead(F.lit(True)).over(so_far).alias("__more"),
            *[_window_fn(a.kind, a.expr).over(to_here).alias(f"{a.name}__total") for a in aggs],
        ).where("__more IS NULL")
    else:
        totals = staged.where(F.col(_BUCKET).isNotNull()).groupBy(_KEY, _BUCKET).agg(
            *[_window_fn(a.kind, a.expr).alias(f"{a.name}__total") for a in aggs]
        )
    bucket_order = F.col(_BUCKET).desc() if bucket_descending else F.col(_BUCKET).asc()
    earlier = Window.partitionBy(_KEY).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    priors = totals.select(
        _KEY,
        _BUCKET,
        *[_fold_prior(a.kind, F.col(f"{a.name}__total")).over(earlier).alias(f"{a.name}__prior") for a in aggs],
    )

    joined = with_local.join(priors, on=[_KEY, _BUCKET], how="left")
    return joined.select(
        *[F.col(c) for c in staged.columns],
        *[_combine(a.kind, F.col(f"{a.name}__prior"), F.col(f"{a.name}__local")).alias(a.name) for a in aggs],
    )


def running(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    bucket: Column,
    aggs: list[Agg],
    exclusive: bool = False,
    bucket_descending: bool = False,
    read_once: bool = False,
    busy_rows: int = BUSY_ROWS,
) -> DataFrame:
    """Add running aggregates of each key's rows along ``order``.

    ``keys``: columns whose equal values form one sequence; nulls form their
    own sequence.  An empty list makes one global sequence.
    ``order``: a total order of each sequence (ascending or descending
    Column sort expressions).
    ``bucket``: an integer Column that never decreases along ``order`` (or
    never increases, with ``bucket_descending``).
    ``exclusive``: aggregate the rows strictly before each row instead of up
    to and including it; a row with no such rows gets null for ``max`` and
    ``min``, and 0 for ``count`` and ``sum``.
    ``read_once``: compute ``df`` once; for inputs dearer than a scan.
    ``busy_rows``: keys with more rows are cut into buckets; 0 cuts all of them without counting.
    """
    if read_once:
        # Both readings must ask for the same shuffle, or Spark runs two.  Ordering by every column keeps them all in both.
        order, busy_rows = [*order, *[F.col(c) for c in df.columns]], 0
    staged = in_buckets(df, keys, bucket, busy_rows)
    return running_in_buckets(staged, order, aggs, exclusive, bucket_descending, read_once).drop(*DEALT)


def row_position(df: DataFrame, keys: list[str], order: list[Column], bucket: Column, name: str = "n") -> DataFrame:
    """Number each key's rows 1, 2, ... along ``order`` (two-level count)."""
    return running(df, keys, order, bucket, [Agg(name, "count", F.lit(1))])


def time_bucket(ms: Column | str, width_ms: int) -> Column:
    """Bucket number of an epoch-millisecond column: ``floor(ms / width)``."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.floor(c / F.lit(width_ms)).cast("bigint")
