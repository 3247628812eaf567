"""Tables that all executors share, and expressions that several operators use."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters that part words: space and the controls U+0009 to U+000D.
BLANKS = r"[\x20\x09-\x0D]+"


def shared_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``.

    A session that runs in one process may lack the setting and then gets a
    temporary folder; on a cluster the setting is required, because executors
    do not see each other's disks.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
        path = tempfile.mkdtemp(prefix="corpus-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def written(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps start from these files, so a lost executor costs no more than
    the tasks it ran, and nothing upstream is computed twice.
    """
    path = f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, most: int = 1000) -> DataFrame:
    """Inner join of ``rows`` to ``groups``, which has one row per ``key`` and the number ``n`` of its rows.

    A key that holds over one in ``most`` of all rows would fill one task.
    There are fewer than ``most`` such keys, so their groups are broadcast and
    their rows stay where they are; only the others are shuffled.  Both tables
    are read twice and should be written ones.  ``n`` is dropped.
    """
    heavy = F.col("n") * most > rows.count()
    hot, rest = F.broadcast(groups.where(heavy).drop("n")), groups.where(~heavy).drop("n")
    others = rows.join(hot.select(key), key, "left_anti")
    return rows.join(hot, key).unionByName(others.join(rest, key))


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` as a long, and ``text``.

    Columns that already fit are passed on as they are, so that Spark sees equal
    reads of the texts in one query as equal and shuffles them once.
    """
    if dict(docs.dtypes)["doc_id"] != "bigint":
        docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    return docs.select("doc_id", "text")


def in_bulk(run: Callable, rows: int = 50_000) -> Callable:
    """``run``, a function for ``mapInArrow``, with its small batches joined to about ``rows`` rows."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in run(batches):
            held.append(batch)
            n += batch.num_rows
            if n >= rows:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, n = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return joined


def in_fold(doc_id: Column | str, fold: int, folds: int = 5) -> Column:
    """Whether the CRC-32 of the id, as text, leaves ``fold``; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string"))
                      % folds == fold, F.lit(False))


def uniform(*columns: Column) -> Column:
    """A number strictly between 0 and 1 that depends on the columns' values alone."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(1 << 52)
