"""User-defined functions registered for SQL, and hooks for callers' logic.

Concrete functions are registered as SQL functions whose bodies are Spark
expressions, which the optimizer inlines, or, where such a body would be
slow, as Arrow-batched pandas functions.  Python hooks (``applyInPandas``, ``mapInPandas``) are offered for
callers' own logic, where Spark partitions and shuffles the work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.arith import div_trunc
from eventflow.functions.time import bucket_start

# h = 31 * h + c over the UTF-16 code units, modulo 2^32, read as signed.
STRING_HASH_BODY = """
CASE WHEN s IS NULL THEN CAST(NULL AS INT)
     WHEN s = '' THEN 0
     ELSE CAST(
       (aggregate(
          filter(split(hex(encode(s, 'UTF-16BE')), '(?<=\\\\G.{4})'), c -> c != ''),
          CAST(0 AS BIGINT),
          (acc, c) -> pmod(acc * 31 + CAST(conv(c, 16, 10) AS BIGINT), 4294967296)) + 2147483648) % 4294967296 - 2147483648
       AS INT)
END
"""


def register_string_hash(spark: SparkSession, name: str = "string_hash32") -> None:
    """Register ``name(s STRING) -> INT``, the 32-bit polynomial string hash.

    Registered as an Arrow-batched pandas function: a batch of strings is
    hashed with a handful of numpy operations, several times faster than
    evaluating the fold as a SQL lambda per character.
    """
    from eventflow.functions.text import string_hash32_values

    spark.udf.register(name, F.pandas_udf(string_hash32_values, "int"))


def register_string_hash_sql(spark: SparkSession, name: str = "string_hash32_sql") -> None:
    """Register the same hash as a SQL function with a pure expression body.

    It needs no Python workers (useful where none are available) but its
    per-character lambda is interpreted, so it is slower on large tables.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT RETURN {STRING_HASH_BODY}")


def register_split_table(spark: SparkSession, name: str = "split_words", separator: str = "?") -> None:
    """Register ``name(s STRING)``, an array of ``(pos, word, length)``, one per part of ``s``.

    Splits at every ``separator`` with Java rules (trailing empty parts
    dropped), length in UTF-16 units.  Use it laterally, which expands rows in
    place, without a join:
    ``SELECT ... FROM (SELECT *, name(url) AS parts FROM t) LATERAL VIEW inline(parts) w AS pos, word, length``.
    """
    sep = separator.replace("\\", "\\\\").replace("'", "\\'")
    part = rf"\\Q{sep}\\E"
    spark.sql(rf"""
      CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING)
      RETURNS ARRAY<STRUCT<pos: INT, word: STRING, length: INT>>
      RETURN transform(
        CASE WHEN s = '' THEN array('')
             WHEN s RLIKE '\\A(?:{part})+\\z' THEN array()
             ELSE split(regexp_replace(s, '(?:{part})+\\z', ''), '{part}', -1)
        END,
        (w, i) -> named_struct('pos', i + 1, 'word', w, 'length', CAST(octet_length(encode(w, 'UTF-16BE')) / 2 AS INT)))
    """)


def register_weighted_avg(spark: SparkSession, name: str = "weighted_avg_final") -> None:
    """Register the finishing step of the weighted average for SQL.

    The aggregate runs as two native sums (accumulated per task, merged
    after the shuffle); ``name(sum_vw, sum_w)`` turns them into the
    truncated average, null when the weights sum to zero.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(sum_vw DECIMAL(38,0), sum_w BIGINT) RETURNS BIGINT "
        "RETURN CAST(sum_vw div nullif(sum_w, 0) AS BIGINT)"
    )


def _weighted_avg_values(value: pd.Series, weight: pd.Series) -> int | None:
    # Exact integer arithmetic: Python ints do not overflow.
    keep = value.notna()
    total_w = int(weight[keep].sum())
    if total_w == 0:
        return None
    total = sum(int(v) * int(w) for v, w in zip(value[keep], weight[keep]))
    q = abs(total) // abs(total_w)
    return q if (total >= 0) == (total_w > 0) else -q


def register_weighted_avg_aggregate(spark: SparkSession, name: str = "weighted_avg") -> None:
    """Register ``name(value BIGINT, weight INT)`` as an aggregate for SQL.

    An Arrow grouped aggregate: each group's values reach one Python call,
    so it suits groups of moderate size.  For tables with very large groups,
    ``weighted_avg`` (native partial sums) is the scalable form.
    """
    spark.udf.register(name, F.pandas_udf(_weighted_avg_values, "bigint"))


def weighted_avg(value: Column, weight: Column) -> Column:
    """Truncated ``sum(value * weight) / sum(weight)`` over non-null values, exact.

    Sums are DECIMAL(38, 0), so epoch-millisecond sums of any realistic
    table cannot overflow; null when the weights sum to zero.
    """
    vw = F.sum(value.cast("decimal(38,0)") * weight)
    w = F.sum(F.when(value.isNotNull(), weight.cast("bigint")))
    return div_trunc(vw, w)


def map_with_setup(
    df: DataFrame,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    setup: Callable[[], object] | None = None,
    teardown: Callable[[object], None] | None = None,
) -> DataFrame:
    """Map batches of rows through ``fn`` with per-task setup and teardown.

    ``setup`` runs once before a task's first batch and ``teardown`` once
    after its last, also when ``fn`` raises.  ``fn`` receives each pandas
    batch with an extra ``task`` column holding the partition index.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        task = ctx.partitionId() if ctx is not None else 0
        handle = setup() if setup is not None else None
        try:
            for pdf in batches:
                yield fn(pdf.assign(task=task))
        finally:
            if teardown is not None:
                teardown(handle)

    return df.mapInPandas(run, schema=schema)


def window_aggregate(
    df: DataFrame, keys: list[str], ts_col: str, size_ms: int, aggs: list[Column]
) -> DataFrame:
    """Apply caller-supplied aggregate Columns per key and tumbling window.

    Aggregates given as Columns are incremental: Spark runs a partial
    aggregate per task and merges after the shuffle.
    """
    start = bucket_start(ts_col, size_ms)
    return (
        df.withColumn("window_start_ms", start)
        .groupBy(*keys, "window_start_ms")
        .agg(*aggs)
        .withColumn("window_end_ms", F.col("window_start_ms") + size_ms)
    )


def _complete_groups(keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame]):
    # Rows arrive sorted by the group keys.  Batches are cut so that fn
    # always receives whole groups: the trailing, possibly unfinished group
    # of a batch is carried into the next one.
    def same(a, b) -> bool:
        return all((x is None and y is None) or x == y for x, y in zip(a, b))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for pdf in batches:
            if carry is not None and len(carry):
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if not len(pdf):
                continue
            tail = tuple(pdf[k].iloc[-1] for k in keys)
            cut = len(pdf)
            while cut > 0 and same(tuple(pdf[k].iloc[cut - 1] for k in keys), tail):
                cut -= 1
            done, carry = pdf.iloc[:cut], pdf.iloc[cut:]
            if len(done):
                yield fn(done)
        if carry is not None and len(carry):
            yield fn(carry)

    return run


def apply_to_groups(
    df: DataFrame, keys: list[str], order: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Run ``fn`` over whole groups of rows, many groups per call.

    Rows are hash-partitioned by ``keys`` and sorted by ``keys`` then
    ``order``; ``fn`` receives a pandas DataFrame holding one or more
    *complete* groups (typically handled with ``pdf.groupby(keys)``).
    One Python call per batch instead of per group keeps the cost per group
    low when groups are small and many.
    """
    ordered = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return ordered.mapInPandas(_complete_groups(keys, fn), schema=schema)


def window_apply(
    df: DataFrame,
    keys: list[str],
    ts_col: str,
    size_ms: int,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    order: list[str] | None = None,
) -> DataFrame:
    """Apply ``fn`` to all rows of each key and tumbling window at once.

    ``fn`` receives complete (key, window) groups, with a
    ``window_start_ms`` column, sorted by ``order`` within each group.
    Groups are bounded by the window.
    """
    start = bucket_start(ts_col, size_ms)
    staged = df.withColumn("window_start_ms", start)
    return apply_to_groups(staged, [*keys, "window_start_ms"], order or [ts_col], fn, schema)
