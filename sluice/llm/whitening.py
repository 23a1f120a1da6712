"""Whitening of embeddings: centred rows, projected on principal components and scaled to unit deviation.

The components come from a Golub-Kahan-Lanczos bidiagonalisation of the centred
rows X. Products Xv and X'u alternate; each is one distributed pass that returns
a small matrix. Vectors go in blocks as wide as the number of components wanted,
so that equal deviations are all found. The left vectors u are as long as the
table, so they are not stored: each is kept as the p with u = Xp, and a task
recomputes its share. Every new vector, left or right, is orthogonalised against
all earlier ones, twice. The singular values and vectors of the small (block)
bidiagonal matrix give deviations and components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored
from .vectors import common_length, matrix, usable

COMPONENTS = 8
SEED = 7
# Residuals and deviations below this share of the whole deviation count as zero.
ZERO = 1e-13


@dataclass
class Components:
    """Principal components: one column of ``directions`` and one ``variances`` entry each, largest variance first."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.directions / np.sqrt(self.variances))


def _summed(rows: DataFrame, of_block: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of the small matrices ``of_block`` gives for blocks of vectors, over the whole table, flattened."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = of_block(matrix(batch.column(0))).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["i", "v"])

    sums = rows.select("vec").mapInArrow(part, f"i long, v {kind}").groupBy("i").agg(F.sum("v").alias("v")).toPandas()
    return sums.sort_values("i")["v"].to_numpy()


def _new_directions(rest: np.ndarray, known: np.ndarray, width: int, rng) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``width`` unit vectors orthogonal to ``known`` that span ``rest``, and the coefficients of ``rest`` in them.

    What ``rest`` does not fill is filled with random directions, which lets the
    search go on in a part of the space that the earlier vectors do not reach.
    """
    width = min(width, len(known) - known.shape[1])
    for _ in range(2):
        rest = rest - known @ (known.T @ rest)
    q, s, w = np.linalg.svd(rest, full_matrices=False)
    kept = min(width, int((s > ZERO).sum()))
    q, size = q[:, :kept], (s[:, None] * w)[:kept]
    fill = rng.standard_normal((len(known), width - kept))
    for _ in range(2):
        fill = np.linalg.qr(fill - known @ (known.T @ fill) - q @ (q.T @ fill))[0]
    return np.hstack([q, fill]), np.vstack([size, np.zeros((width - kept, rest.shape[1]))])


def principal_components(rows: DataFrame, count: int = COMPONENTS) -> Components | None:
    """The ``count`` largest principal components of a stored table with column ``vec``; fewer if no more vary, None if none do."""
    n = rows.count()
    if not n:
        return None
    whole = rows.schema["vec"].dataType.elementType.typeName() == "long"
    sums = _summed(rows, lambda x: x.sum(0), "long" if whole else "double")
    d = len(sums)
    centred = Components(n, sums, np.empty(0), np.empty(0), 0.0).centred
    total = float(_summed(rows, lambda x: np.square(centred(x)).sum(keepdims=True))[0])
    if total == 0:
        return None
    scaled = lambda x: centred(x) / np.sqrt(total)
    rng = np.random.default_rng(SEED)
    right = block = np.linalg.qr(rng.standard_normal((d, min(count, d))))[0]
    left, middle, random_block = np.empty((d, 0)), np.empty((0, 0)), False  # left: the p of the left vectors
    while True:
        # Xv, orthogonalised against all earlier left vectors. Rounding leaves the first pass a share of 1e-15 of noise.
        p, width, before = block, block.shape[1], left.shape[1]
        above, size = np.zeros((before, width)), np.eye(width)
        for noise in (1e-15, 1e-2):
            both = np.hstack([left, p])
            inner = _summed(rows, lambda x: (scaled(x) @ both).T @ (scaled(x) @ p)).reshape(-1, width)
            overlap = inner[:before]
            e, q = np.linalg.eigh(inner[before:] - overlap.T @ overlap)
            root = np.sqrt(np.where(e > noise, e, 0))
            above, size = above + overlap @ size, (root[:, None] * q.T) @ size
            p = (p - left @ overlap) @ (q * np.divide(1, root, out=np.zeros_like(root), where=root > 0))
        left = np.hstack([left, p])
        middle = np.block([[middle, above], [np.zeros((width, before)), size]])
        y, s, z = np.linalg.svd(middle)
        if right.shape[1] == d or (random_block and not size.any()):
            break
        # X'u, orthogonalised against all earlier right vectors
        back = _summed(rows, lambda x: scaled(x).T @ (scaled(x) @ p)).reshape(d, width)
        block, rest = _new_directions(back, right, width, rng)
        random_block = not rest.any()
        if not random_block and (np.linalg.norm(rest @ y[-width:, :count], axis=0) <= ZERO).all():
            break
        right = np.hstack([right, block])
    kept = s[:count] > 1e3 * ZERO
    return Components(n, sums, right @ z[:count][kept].T, total * s[:count][kept] ** 2 / n, total / n)


def whiten(rows: DataFrame, id_col: str, vec_col: str, count: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: ``component`` (from 1), ``whitened``, and measures of the whole fit.

    ``n`` vectors were fitted. ``explained`` is the component's share of the
    variance. ``deviation`` is n² times the squared distance from the mean, exact
    for whole numbers. ``identity_error`` is the largest entry of the whitened
    vectors' covariance minus the identity.

    Vectors that are null, empty or hold null or non-finite entries are left out,
    and so are those of another length than most. Components along which nothing
    varies are left out too; equal vectors thus give no rows. Ids may be null or
    repeat. Other columns are ignored.
    """
    whole = rows.schema[vec_col].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    vectors = rows.select(F.col(id_col).alias("id"), F.col(vec_col).cast("array<long>" if whole else "array<double>").alias("vec"))
    vectors = usable(vectors, "vec")
    vectors = stored(vectors.filter(F.size("vec") == common_length(vectors, "vec")))
    found = principal_components(vectors, count)
    id_type = rows.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, component int, n long, deviation {'decimal(38,0)' if whole else 'double'}, whitened double, explained double, identity_error double"
    if found is None:
        return rows.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    k = len(found.variances)
    covariance = _summed(vectors, lambda x: found.whitened(x).T @ found.whitened(x)).reshape(k, k) / found.n
    error = float(np.abs(covariance - np.eye(k)).max())
    explained = found.variances / found.total_variance

    def deviations(x: np.ndarray) -> pa.Array:
        far = found.n * x - found.sums
        if not whole:
            return pa.array(np.square(far).sum(1))
        if float(np.abs(far).max()) ** 2 * far.shape[1] < 2**62:
            return pa.array(np.square(far).sum(1)).cast(pa.decimal128(38, 0))
        return pa.array([Decimal(sum(int(v) ** 2 for v in row)) for row in far], pa.decimal128(38, 0))

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m = batch.num_rows
            if m:
                x = matrix(batch.column("vec"))
                each = pa.array(np.repeat(np.arange(m), k))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)), pa.array(np.full(m * k, found.n)),
                        deviations(x).take(each), pa.array(found.whitened(x).ravel()), pa.array(np.tile(explained, m)), pa.array(np.full(m * k, error)),
                    ],
                    ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return vectors.mapInArrow(projected, schema).withColumnRenamed("id", id_col)
