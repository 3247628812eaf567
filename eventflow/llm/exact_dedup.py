"""Exact deduplication over an extendible-hash index kept in shared files.

Every document gets a 64-bit hash key and the SHA-256 digest of its text, with
each run of blanks replaced by one space.  The index holds one entry per
distinct text.  Its buckets own prefixes of the key: the directory starts with
one bucket and doubles, splitting only buckets that hold too many entries.  One
task writes each bucket and chains the texts that share a key.  A document asks
the directory for its bucket, finds its key there and follows the chain to its
own digest.  Every copy is then compared byte for byte with the document that
stays before it is dropped.

Copies are counted before the shuffle, so a text that fills a third of the
corpus costs one row per task; its documents look their entry up without being
shuffled, and their texts are compared in parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.shared import BLANKS, join_groups, written
from eventflow.sources.tables import read_table

#: Entries that a bucket of the index may hold before it splits.
BUCKET_ROWS = 20_000
#: Bits of the key that the directory can tell apart; it has at most 2 ** 16 slots.
MAX_DEPTH = 16
#: Documents whose texts are compared with one copy of the text that stays.
COMPARED_ROWS = 10_000


def normalized(text: Column) -> Column:
    """``text`` with every run of blanks as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def directory(entries: DataFrame, bucket_rows: int, max_depth: int) -> DataFrame:
    """The bucket that owns each ``max_depth``-bit slot of the key space.

    A slot belongs to the shortest prefix holding at most ``bucket_rows``
    entries, which is where repeated doubling of the directory stops.  At most
    ``2 ** max_depth`` rows.
    """
    slots = entries.groupBy("slot").agg(F.count("*").alias("n")).withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(max_depth))))
    prefix = F.expr(f"shiftright(slot, {max_depth} - depth)")
    held = F.sum("n").over(Window.partitionBy("depth", prefix))
    fits = slots.withColumn("fits", (held <= bucket_rows) | (F.col("depth") == max_depth)).where("fits")
    return fits.groupBy("slot").agg(F.min("depth").alias("depth")).select(
        "slot", F.concat_ws("-", "depth", prefix).alias("bucket")
    )


def build_index(signatures: DataFrame, bucket_rows: int = BUCKET_ROWS, max_depth: int = MAX_DEPTH) -> tuple[DataFrame, DataFrame]:
    """The directory (``slot, bucket``), and the index: ``bucket, key, n, chain``, one row per key.

    ``signatures`` has ``doc_id, key, slot, text_sha256``.  A chain lists
    ``text_sha256, keep_id, group_size`` for each distinct text of a key, and
    ``n`` counts the key's documents.
    """
    entries = written(signatures.groupBy("slot", "key", "text_sha256").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    ), "text-entries")
    slots = written(directory(entries, bucket_rows, max_depth), "text-directory")
    owned = entries.join(F.broadcast(slots), "slot").repartition("bucket").groupBy("bucket", "key").agg(
        F.sum("group_size").alias("n"), F.collect_list(F.struct("text_sha256", "keep_id", "group_size")).alias("chain")
    )
    return slots, written(owned, "text-index", "bucket")


def look_up(signatures: DataFrame, slots: DataFrame, index: DataFrame) -> DataFrame:
    """``signatures`` with ``keep_id`` and ``group_size`` from the chain of each one's key in its bucket."""
    place = F.struct("bucket", "key")
    asked = signatures.join(F.broadcast(slots), "slot").select("doc_id", "text_sha256", place.alias("place"))
    found = join_groups(asked, index.select(place.alias("place"), "n", "chain"), "place")
    entry = F.filter("chain", lambda e: e.text_sha256 == F.col("text_sha256"))[0]
    return found.withColumn("entry", entry).select("doc_id", "text_sha256", "entry.keep_id", "entry.group_size")


def find_copies(docs: DataFrame, bucket_rows: int = BUCKET_ROWS, max_depth: int = MAX_DEPTH) -> DataFrame:
    """For each document the one that stays of all equal texts.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per row
    of ``docs``.  Null texts equal empty ones.  Rows without an id are counted
    and dropped in favour of any row with one; if no copy has an id, all stay.
    Rows that repeat an id and its text are one document and are all kept or
    all dropped.  An empty table gives an empty result.
    """
    texts = docs.select("doc_id", normalized(F.col("text")).alias("norm"))
    signatures = written(texts.select(
        "doc_id", F.xxhash64("norm").alias("key"), F.sha2("norm", 256).alias("text_sha256")
    ).withColumn("slot", F.shiftrightunsigned("key", 64 - max_depth).cast("int")), "signatures")
    placed = written(look_up(signatures, *build_index(signatures, bucket_rows, max_depth)), "placed")
    single = placed.where("group_size = 1").withColumn("same", F.lit(True))
    copies = placed.where("group_size > 1")
    parts = F.ceil(F.col("group_size") / COMPARED_ROWS)
    members = docs.select("doc_id", "text").join(
        copies.select("doc_id", "keep_id", "group_size").distinct(), "doc_id"
    ).select("doc_id", "keep_id", normalized(F.col("text")).alias("norm"), parts.alias("parts"))
    keepers = members.where("doc_id = keep_id").dropDuplicates(["keep_id"]).select(
        "keep_id", F.col("norm").alias("keep_norm"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    )
    differing = members.withColumn("part", F.pmod("doc_id", "parts")).join(keepers, ["keep_id", "part"]).where(
        "norm != keep_norm"
    ).select("doc_id").distinct()
    compared = copies.join(differing.withColumn("differs", F.lit(True)), "doc_id", "left").withColumn(
        "same", F.col("differs").isNull()
    )
    keep = F.when(F.col("same"), F.col("keep_id")).otherwise(F.col("doc_id"))
    columns = ["doc_id", keep.alias("keep_id"), "group_size", keep.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256"]
    return single.select(*columns).unionByName(compared.select(*columns))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copies among all documents, with the document of each group that stays."""
    return find_copies(read_table(spark, base_dir, "documents"))


#: What ``exact_copies`` returns.
EXACT_COPIES_SQL = r"""
WITH n AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS norm FROM documents
), g AS (SELECT norm, min(doc_id) AS keep_id, count(*) AS group_size FROM n GROUP BY norm)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(norm) AS text_sha256 FROM n JOIN g USING (norm)
"""
