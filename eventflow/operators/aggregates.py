"""Plain and running aggregates: word counts, per-key running values, change
feeds and the running leader.

Running values follow an explicit order (for example arrival order
``(arrival_ms, seq)``) and use the two-level running aggregate of
``eventflow.operators.prefix``, so hot keys and global sequences are spread
over buckets of that order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions.text import java_split
from eventflow.operators.prefix import Agg, running


def tokens(df: DataFrame, text_col: str, separator: str = " ", keep: list[str] | None = None) -> DataFrame:
    """One row per token of ``text_col`` split with Java rules, with ``pos`` from 1."""
    keep = keep or []
    return df.select(*keep, F.posexplode(java_split(text_col, separator)).alias("pos", "word")).withColumn(
        "pos", F.col("pos").cast("int") + 1
    )


def word_count(lines: DataFrame, text_col: str = "line", separator: str = " ") -> DataFrame:
    """Occurrences of each token over all lines: ``word``, ``cnt``."""
    words = lines.select(F.explode(java_split(text_col, separator)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def running_word_count(
    lines: DataFrame, id_col: str = "line_id", text_col: str = "line", bucket_size: int = 10_000
) -> DataFrame:
    """Per word occurrence, the count of that word so far along (line, position).

    Buckets are ranges of ``bucket_size`` line ids, so a frequent word is
    counted in many tasks.
    """
    occ = tokens(lines, text_col, keep=[id_col])
    order = [F.col(id_col).asc(), F.col("pos").asc()]
    bucket = F.floor(F.col(id_col) / bucket_size)
    return running(occ, ["word"], order, bucket, [Agg("cnt", "count", F.lit(1))])


def group_count(df: DataFrame, key: str, value: str) -> DataFrame:
    """Non-null ``value``s per ``key`` (SQL grouping: null keys form a group)."""
    return df.groupBy(key).agg(F.count(value).alias("cnt"))


def running_values(
    df: DataFrame, keys: list[str], order: list[Column], bucket: Column, aggs: list[Agg]
) -> DataFrame:
    """Running aggregates per key along ``order``; one output row per input row."""
    return running(df, keys, order, bucket, aggs)


def count_changelog(
    df: DataFrame, key: str, value: str, order: list[Column], bucket: Column, seq_col: str = "seq"
) -> DataFrame:
    """Change feed of ``count(value)`` per key as rows arrive in ``order``.

    The row that opens a key emits ``+I`` with the new count; a later row
    with a non-null value emits ``-U`` (old count) and ``+U`` (new count); a
    row that leaves the count unchanged emits nothing.
    """
    counted = running(
        df,
        [key],
        order,
        bucket,
        [Agg("__cnt", "count", F.col(value)), Agg("__pos", "count", F.lit(1))],
    )
    new_cnt = F.col("__cnt")
    changes = F.when(
        F.col("__pos") == 1,
        F.array(F.struct(F.lit("+I").alias("op"), new_cnt.alias("cnt"))),
    ).when(
        F.col(value).isNotNull(),
        F.array(
            F.struct(F.lit("-U").alias("op"), (new_cnt - 1).alias("cnt")),
            F.struct(F.lit("+U").alias("op"), new_cnt.alias("cnt")),
        ),
    )
    return counted.select(seq_col, key, F.explode(changes).alias("c")).select(
        seq_col, F.col("c.op").alias("op"), key, F.col("c.cnt").cast("bigint").alias("cnt")
    )


def running_leader(
    df: DataFrame, key: str, order_cols: list[str], bucket: Column, bucket_by_key: Column | None = None
) -> DataFrame:
    """After each row, the key with the highest running count so far.

    Each row carries its key's running count ``c``.  The leader is replaced
    whenever a row's ``c`` reaches the leader's count, so after row i the
    leader is the latest row j <= i whose ``c`` equals the largest ``c`` so
    far: the running maximum of ``(c, order...)``.  Both steps are two-level
    running aggregates.  Adds ``leader_key`` and ``leader_cnt``.
    """
    order = [F.col(c).asc() for c in order_cols]
    with_cnt = running(df, [key], order, bucket_by_key if bucket_by_key is not None else bucket, [Agg("__c", "count", F.lit(1))])
    cand = F.struct(F.col("__c").alias("c"), *[F.col(c) for c in order_cols], F.col(key).alias("k"))
    lead = running(with_cnt, [], order, bucket, [Agg("__lead", "max", cand)], read_once=True)
    return lead.withColumn("leader_key", F.col("__lead.k")).withColumn("leader_cnt", F.col("__lead.c")).drop(
        "__lead", "__c"
    )
