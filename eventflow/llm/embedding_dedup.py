"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation learnt on a bounded sample turns every vector into a balanced
binary code whose bits change little between similar vectors.  Codes are cut
into substrings, one table per substring; vectors that agree on a substring
meet there and are compared by the cosine of their original values.  A pair is
counted in the first table where it meets.

Equal vectors are one row from the start.  A substring shared by many is dealt into
blocks compared two at a time; each reports counts and a forest of links, so
output grows with the vectors and never with the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.components import connected
from eventflow.llm.shared import written
from eventflow.sources.tables import read_table

COSINE = 0.98
TABLES, BITS = 8, 8


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of unit length, shorter ones filled up with zeros."""
    lengths = np.asarray(pa.compute.list_value_length(column))
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    out /= np.maximum(np.abs(out).max(1, initial=0), 1e-300)[:, None]
    return out / np.sqrt((out * out).sum(1))[:, None]


def learn_rotation(sample: np.ndarray, bits: int, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Centre and projection such that the signs of ``(x - centre) @ projection`` are the code of ``x``."""
    width = sample.shape[1]
    centre = sample.mean(0) if len(sample) else np.zeros(width)
    _, _, axes = np.linalg.svd((sample - centre).T @ (sample - centre) + 1e-9 * np.eye(width))
    rng = np.random.default_rng(11)
    axes = np.vstack([axes, rng.standard_normal((max(0, bits - width), width))])[:bits].T
    rotation, _ = np.linalg.qr(rng.standard_normal((bits, bits)))
    seen = (sample - centre) @ axes
    for _ in range(rounds if len(sample) else 0):
        left, _, right = np.linalg.svd(seen.T @ np.where(seen @ rotation >= 0, 1.0, -1.0))
        rotation = left @ right
    return centre, axes @ rotation


def file_codes(unique: DataFrame, centre: np.ndarray, projection: np.ndarray) -> DataFrame:
    """One row per vector and table: ``table, part`` (the substring), ``code`` and the vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                rows = batch.slice(i, 1000)
                signs = (_matrix(rows.column("embedding"), len(centre)) - centre) @ projection >= 0
                parts = np.packbits(signs, axis=1)
                code = pa.array(np.ascontiguousarray(parts).view(np.int64)[:, 0])
                for table in range(TABLES):
                    yield pa.RecordBatch.from_arrays(
                        [*rows.columns, code, pa.array(np.full(len(parts), table, np.int32)), pa.array(parts[:, table].astype(np.int32))],
                        [*rows.schema.names, "code", "table", "part"],
                    )

    return unique.mapInArrow(run, "label long, embedding array<float>, rep long, copies long, code long, table int, part int")


def _linked(rows: pa.Table, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each row in one block pair, and the smallest row that it is connected to."""
    vectors = rows.column("embedding").combine_chunks()
    lengths = np.asarray(pa.compute.list_value_length(vectors))
    unit = _matrix(vectors, int(lengths.max()))
    parts = rows.column("code").to_numpy().copy().view(np.uint8).reshape(-1, TABLES)
    mine, copies, table = (rows.column(c).to_numpy() for c in ("mine", "copies", "table"))
    within = rows.column("low")[0].as_py() == rows.column("high")[0].as_py()
    links, root = np.zeros(len(unit), np.int64), np.arange(len(unit))
    pairs = []
    for at in range(0, len(unit), 1000):
        i, j = np.nonzero(unit[at : at + 1000] @ unit.T >= cosine)
        i += at
        valid = (i != j) & (lengths[i] == lengths[j]) & ((mine[i] == mine[j]) == within)
        i, j = i[valid], j[valid]
        first = ~(parts[i, : table[0]] == parts[j, : table[0]]).any(1)
        i, j = i[first], j[first]
        links += np.bincount(i, copies[j], len(unit)).astype(np.int64)
        np.minimum.at(root, i, root[j])
        pairs.append((i[root[i] != root[j]], j[root[i] != root[j]]))
    i, j = (np.concatenate([p[k] for p in pairs]) for k in (0, 1))
    while True:
        # Flatten all paths, then hook the larger root of each link below the smaller one.
        # Only roots may be hooked: any other row would lose the row that it points at.
        while (root != root[root]).any():
            root = root[root]
        apart = root[i] != root[j]
        i, j = i[apart], j[apart]
        if not len(i):
            break
        np.minimum.at(root, np.maximum(root[i], root[j]), np.minimum(root[i], root[j]))
    return links, root


def compare(blocks: DataFrame, cosine: float) -> DataFrame:
    """``rep, links, root``: how many vectors each one links to in a block pair, and one it is connected to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        held = pa.Table.from_batches(parts).sort_by("bucket")
        bucket = held.column("bucket").to_numpy()
        starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        for start, end in zip(starts, np.append(starts[1:], len(bucket))):
            rows = held.slice(start, end - start)
            links, root = _linked(rows, cosine)
            rep, some = rows.column("rep").to_numpy(), np.flatnonzero(links)
            if len(some):
                yield pa.RecordBatch.from_arrays([rep[some], links[some], rep[root[some]]], ["rep", "links", "root"])

    return blocks.mapInArrow(run, "rep long, links long, root long")


def near_vectors(
    vectors: DataFrame, cosine: float = COSINE, sample_rows: int = 20_000, block_rows: int = 4_000
) -> DataFrame:
    """Links and groups of similar vectors with equal labels: ``vec_id, n_links, component_id, kept``.

    Vectors link when their cosine is at least ``cosine``; ``component_id`` is
    the smallest ``vec_id`` reachable over links and ``kept`` marks that row.
    One row per row of ``vectors``.  Vectors that are null, zero or hold null or
    non-finite numbers, and those without a label or an id, link with nothing, as do
    vectors of different lengths.  The rotation is learnt on at most
    ``sample_rows`` vectors; all vectors are filed and compared.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<float>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False)
    )
    unique = written(rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")), "vectors")
    width = unique.agg(F.max(F.size("embedding"))).first()[0] or 1
    sample = unique.orderBy(F.xxhash64("rep")).limit(sample_rows).select("embedding").toArrow().column("embedding").combine_chunks()
    filed = written(file_codes(unique, *learn_rotation(_matrix(sample, width), TABLES * BITS)), "vector-tables")
    key = ["label", "table", "part"]
    met = filed.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1").select(*key, F.ceil(F.col("n") / block_rows).cast("int").alias("blocks"))
    dealt = filed.join(met, key).withColumn("mine", F.pmod(F.xxhash64("rep"), "blocks").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ).withColumn("low", F.least("mine", "other")).withColumn("high", F.greatest("mine", "other"))
    blocks = dealt.select(
        F.xxhash64(*key, "low", "high").alias("bucket"), "rep", "copies", "code", "table", "mine", "low", "high", "embedding"
    ).repartition("bucket")
    found = written(compare(blocks, cosine), "vector-links")
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    roots = connected(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    groups = unique.join(links, "rep", "left").join(roots.withColumnRenamed("node", "rep"), "rep", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "rep").alias("component_id")
    )
    result = ["vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")]
    alone = rows.where(~usable).withColumn("n_links", F.lit(0).cast("long")).withColumn("component_id", F.col("vec_id"))
    return rows.where(usable).join(groups, ["label", "embedding"]).select(*result).unionByName(alone.select(*result))


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """All embeddings with their links and groups."""
    return near_vectors(read_table(spark, base_dir, "embeddings"))
