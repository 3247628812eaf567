"""Whitening of embeddings by an incremental eigendecomposition.

Every task keeps the eigenvalues and eigenvectors of the scatter of the vectors
it has read, and applies new ones as centred rank-one updates: the roots of a
secular equation are the new eigenvalues.  Blocks of vectors are first folded into as
many rows as there are dimensions, with the same scatter.  The tasks' spectra
are merged in the same way, one eigenvector at a time.  A last pass over all
vectors (Rayleigh-Ritz) brings the components to full precision.

Vectors are handled as whole numbers, so counts and sums are exact and values
are centred before anything is multiplied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.sources.tables import read_table

#: A vector's entry ``c`` counts as the whole number ``floor(GRID * c) + OFFSET``.
GRID, OFFSET = 1024, 100_000
#: Entries from here on can't be summed exactly and count as not finite.
LARGEST = float(1 << 31)
_SPECTRUM = "part int, n long, sums array<long>, spectrum array<double>, axes array<double>"


def rank_one_update(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising eigenvalues and the eigenvectors of ``vectors @ diag(values) @ vectors.T + outer(row, row)``.

    Directions that ``row`` does not touch are deflated: they keep their
    eigenvalue.  Of directions with equal eigenvalues all but one are turned
    away from ``row`` first.
    """
    z, vectors, eps = row @ vectors, vectors.copy(), np.finfo(float).eps
    weight = z @ z
    small = 8 * eps * max(values[-1], weight)
    live = np.flatnonzero(np.abs(z) * np.sqrt(weight) > small)
    for a, b in zip(live[:-1], live[1:]):
        if values[b] - values[a] <= small:
            r = np.hypot(z[a], z[b])
            c, s = z[b] / r, z[a] / r
            vectors[:, [a, b]] = vectors[:, [a, b]] @ np.array([[c, s], [-s, c]])
            z[a], z[b] = 0.0, r
    live = live[z[live] != 0]
    if not len(live):
        return values, vectors
    d, y2 = values[live], z[live] ** 2
    k = np.arange(len(d))
    half = np.diff(d, append=d[-1] + 2 * y2.sum()) / 2
    # One root lies between each two eigenvalues.  It is sought as a distance from the nearer one.
    above = (1 + (y2[:, None] / (d[:, None] - d - half)).sum(0) < 0) & (k < k[-1])
    away = d[:, None] - d[k + above]
    low, high = np.where(above, -half, 0.0), np.where(above, 0.0, half)
    for _ in range(200):
        middle = (low + high) / 2
        if (high - low <= 2 * eps * np.abs(middle)).all():
            break
        with np.errstate(divide="ignore"):
            right = 1 + (y2[:, None] / (away - middle)).sum(0) < 0
        low, high = np.where(right, middle, low), np.where(right, high, middle)
    roots = away - middle
    # The update that has exactly these roots gives eigenvectors at right angles.
    between = d[:, None] - d
    between[k, k] = 1.0
    exact = np.sqrt(np.abs(np.prod(roots / between, axis=1))) * np.sign(z[live])
    turned = exact[:, None] / roots
    vectors[:, live] = vectors[:, live] @ (turned / np.sqrt((turned * turned).sum(0)))
    values = values.copy()
    values[live] = d[k + above] + middle
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """Count, exact sums and eigendecomposition of the centred scatter of some vectors."""

    def __init__(self, width: int):
        self.n, self.sums = 0, np.zeros(width, np.int64)
        self.values, self.vectors = np.zeros(width), np.eye(width)

    def absorb(self, n: int, sums: np.ndarray, rows: np.ndarray) -> None:
        """Add ``n`` vectors with these sums, whose centred scatter is ``rows.T @ rows``."""
        if self.n:
            rows = np.vstack([rows, (self.sums / self.n - sums / n) * np.sqrt(self.n / (self.n + n) * n)])
        for row in rows:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, row)
        self.n, self.sums = self.n + n, self.sums + sums

    def add(self, block: np.ndarray) -> None:
        """Add whole-number vectors."""
        sums = block.sum(0)
        self.absorb(len(block), sums, np.linalg.qr((len(block) * block - sums) / len(block), mode="r"))

    def row(self, part: int) -> pa.RecordBatch:
        fields = [part], [self.n], [self.sums], [self.values], [self.vectors.ravel()]
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *map(pa.array, fields[1:])], ["part", "n", "sums", "spectrum", "axes"])


def _blocks(batches: Iterator[pa.RecordBatch], width: int, rows: int = 8192) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and whole-number vectors, some thousand at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            entries = part.column("embedding").flatten().to_numpy().reshape(-1, width)
            yield part.column("vec_id"), np.floor(GRID * entries).astype(np.int64) + OFFSET


def spectrum_of(vectors: DataFrame, width: int) -> Spectrum:
    """The spectrum of all vectors, merged from those of the tasks in two steps."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Spectrum(width)
        for _, block in _blocks(batches, width):
            found.add(block)
        if found.n:
            yield found.row(TaskContext.get().partitionId())

    def merge(rows: pa.Table) -> pa.Table:
        found = Spectrum(width)
        for r in rows.sort_by("part").to_pylist():
            axes = np.array(r["axes"]).reshape(width, width).T
            some = np.array(r["spectrum"]) > 0
            found.absorb(r["n"], np.array(r["sums"]), axes[some] * np.sqrt(np.array(r["spectrum"])[some])[:, None])
        return pa.Table.from_batches([found.row(r["part"])])

    spectra = vectors.mapInArrow(read, _SPECTRUM)
    for fan_in in (64, 1 << 31):
        spectra = spectra.groupBy(F.floor(F.col("part") / fan_in)).applyInArrow(merge, _SPECTRUM)
    found, row = Spectrum(width), spectra.first()
    if row:
        found.n, found.sums = row.n, np.array(row.sums)
        found.values, found.vectors = np.array(row.spectrum), np.array(row.axes).reshape(width, width)
    return found


def _projector(n: int, sums: np.ndarray, axes: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Centred vectors along ``axes``."""
    return lambda block: (n * block - sums) / n @ axes


def covariance(vectors: DataFrame, n: int, sums: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Covariance of all vectors along ``axes``; each task sends one sum per pair of axes."""
    width, k = axes.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        project, total = _projector(n, sums, axes), np.zeros((k, k))
        for _, block in _blocks(batches, width):
            along = project(block)
            total += along.T @ along
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k * k)), pa.array(total.ravel())], ["place", "total"])

    found = np.zeros(k * k)
    for r in vectors.mapInArrow(run, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).collect():
        found[r.place] = r.total
    return found.reshape(k, k) / n


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Vectors along their main components, scaled to variance 1: one row per vector and component.

    Columns are ``vec_id, component`` (from 1, by falling variance), ``n`` (vectors that
    took part), ``deviation`` (sum over dimensions of the squares of ``n * x -``
    the sum of ``x``; null where a long can't hold it), ``whitened``,
    ``explained`` (the component's share of all variance) and
    ``identity_error`` (the largest entry by which the covariance of
    ``whitened``, measured over all vectors, is off the identity).

    Vectors that are null or hold null or non-finite entries are left out, and so are
    those whose length is not the commonest one.  Repeated vectors all count.
    Components without variance are left out; a table in which no vector
    differs from another gives no rows.
    """
    finite = F.forall("embedding", lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < LARGEST), F.lit(False)))
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(finite)
    result = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    commonest = usable.groupBy(F.size("embedding").alias("width")).count().where("width > 0").orderBy(F.desc("count"), F.desc("width")).first()
    if commonest is None:
        return vectors.sparkSession.createDataFrame([], result)
    width = commonest.width
    usable = usable.where(F.size("embedding") == width)

    rough = spectrum_of(usable, width)
    n, sums = rough.n, rough.sums
    variances, turns = np.linalg.eigh(covariance(usable, n, sums, rough.vectors))
    kept = [i for i in np.argsort(-variances)[:components] if variances[i] > 1e-12 * variances.sum()]
    if not kept:
        return vectors.sparkSession.createDataFrame([], result)
    axes = rough.vectors @ turns[:, kept] / np.sqrt(variances[kept])
    explained = variances[kept] / variances.sum()
    error = float(np.abs(covariance(usable, n, sums, axes) - np.eye(len(kept))).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        project, k = _projector(n, sums, axes), len(kept)
        for ids, block in _blocks(batches, width):
            off = n * block - sums
            too_large = (off.astype(float) ** 2).sum(1) >= 2.0**63
            each = lambda values: pa.array(np.repeat(values, k))
            yield pa.RecordBatch.from_arrays(
                [ids.take(each(np.arange(len(block)))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(block))),
                 each(np.full(len(block), n)), pa.array(np.repeat((off * off).sum(1), k), mask=np.repeat(too_large, k)),
                 pa.array(project(block).ravel()), pa.array(np.tile(explained, len(block))), each(np.full(len(block), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return usable.mapInArrow(run, result)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All usable embeddings along their eight main components."""
    return whiten(read_table(spark, base_dir, "embeddings"))
