"""Whitening of embeddings: uncorrelated components of equal variance, strongest first.

The components come from shifted Cholesky QR. Each pass over the table sums the Gram matrix of the
centred rows, its Cholesky factor orthogonalises the rows by triangular solves in the next pass,
and the factors multiply up to the R of the table's QR decomposition. The first pass adds a small
shift to the diagonal, so that nearly dependent dimensions do no harm; further passes undo it. The
singular value decomposition of R, as small as the vectors' length squared, then gives the
components without ever squaring their condition number.

Components enter as fixed-point numbers, ``floor(scale * c) + offset``, so the sums that rows are
centred by are exact.

* A vector that is null, empty, or holds a null or non-finite entry is left out, and so is one whose
  length is not the most frequent one. A null id stays. Repeated rows each count and are returned.
* Components without variance can't be whitened and are left out: a table of equal vectors, or an
  empty one, has no components. Other columns of the table are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .vectors import fixed_point

ROUNDS = 5
#: Variances below this share of the whole are rounding errors.
LEAST_SHARE = 1e-13


@dataclass
class Whitening:
    """How vectors are whitened; every task gets a copy of this small object."""

    scale: int
    offset: int
    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def integers(self, column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """The usable rows' places, and their components less the whole part of the mean."""
        for rows, matrix in fixed_point(column, self.scale, self.offset):
            if matrix.shape[1] == len(self.sums):
                return rows, matrix - self.sums // max(self.rows, 1)
        return np.empty(0, np.int64), np.empty((0, len(self.sums)), np.int64)

    def centred(self, column: pa.ListArray) -> np.ndarray:
        return self.integers(column)[1] - self.sums % max(self.rows, 1) / max(self.rows, 1)

    def whitened(self, column: pa.ListArray) -> np.ndarray:
        return self.centred(column) @ (self.components / np.sqrt(self.variances))

    def deviations(self, column: pa.ListArray) -> pa.Array:
        """Each row's squared distance from the mean, times the squared number of rows; null beyond 63 bits."""
        matrix, rest = self.integers(column)[1], self.sums % max(self.rows, 1)
        rough = ((matrix * float(self.rows) - rest) ** 2).sum(1)
        exact = ((matrix * self.rows - rest) ** 2).sum(1)
        return pa.array(exact, pa.int64(), mask=rough > 9e18)


def solve_triangular(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of the upper triangular matrix, by substitution."""
    out = np.empty_like(rows)
    for j in range(len(upper)):
        out[:, j] = (rows[:, j] - out[:, :j] @ upper[:j, j]) / upper[j, j]
    return out


def _gram(vectors: DataFrame, transform: Callable[[pa.ListArray], np.ndarray], size: int) -> np.ndarray:
    """The summed Gram matrix of the transformed rows. One task hands on ``size`` rows of sums."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = transform(batch.column(0))
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"i": np.arange(size), "sums": list(total)})

    sums = vectors.mapInArrow(partial, "i long, sums array<double>").select("i", F.posexplode("sums").alias("j", "value"))
    summed = sums.groupBy("i", "j").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros((size, size))
    out[summed["i"].to_numpy(), summed["j"].to_numpy()] = summed["value"].to_numpy()
    return out


def _sums(vectors: DataFrame, scale: int, offset: int) -> tuple[int, np.ndarray]:
    """The number of usable vectors of the most frequent length, and their sum."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, matrix in fixed_point(batch.column(0), scale, offset):
                length = matrix.shape[1]
                totals[length] = totals.get(length, 0) + np.append(matrix.sum(0), len(matrix))
        for length, total in totals.items():
            yield pa.RecordBatch.from_pydict({"length": np.full(length + 1, length), "at": np.arange(length + 1), "value": total})

    summed = vectors.mapInArrow(partial, "length long, at long, value long").groupBy("length", "at").agg(F.sum("value").alias("value"))
    rows = F.max_by("value", "at").alias("rows")
    best = summed.groupBy("length").agg(rows, F.array_sort(F.collect_list(F.struct("at", "value"))).alias("sums"))
    row = best.orderBy(F.desc("rows"), F.desc("length")).first()
    return (row["rows"], np.array([x["value"] for x in row["sums"][:-1]], np.int64)) if row else (0, np.empty(0, np.int64))


def fit(table: DataFrame, components: int, scale: int, offset: int = 0, vector_col: str = "embedding") -> Whitening:
    """The whitening of the whole table, with the ``components`` of greatest variance."""
    vectors = table.select(F.col(vector_col).cast("array<double>"))
    rows, sums = _sums(vectors, scale, offset)
    size = len(sums)
    model = Whitening(scale, offset, rows, sums, np.empty((size, 0)), np.empty(0), 0.0)
    factors: list[np.ndarray] = []

    def orthogonal(column: pa.ListArray) -> np.ndarray:
        found = model.centred(column)
        for factor in factors:
            found = solve_triangular(found, factor)
        return found

    upper = np.eye(size)
    for turn in range(ROUNDS if rows else 0):
        gram = _gram(vectors, orthogonal, size)
        if not gram.any():
            return model
        shift = 11 * (rows + size + 1) * size * np.finfo(float).eps / 2 * np.trace(gram)
        try:
            factor = np.linalg.cholesky(gram + (0 if turn else shift) * np.eye(size)).T
        except np.linalg.LinAlgError:
            factor = np.linalg.cholesky(gram + shift * np.eye(size)).T
        upper = factor @ upper
        factors.append(factor)
        if np.abs(gram - np.eye(size)).max() < 0.1:
            break
    _, singular, directions = np.linalg.svd(upper)
    variances = singular**2 / max(rows, 1)
    model.total_variance = float(variances.sum())
    kept = np.flatnonzero(variances > LEAST_SHARE * model.total_variance)[:components]
    model.components, model.variances = directions[kept].T, variances[kept]
    return model


def identity_error(table: DataFrame, model: Whitening, vector_col: str = "embedding") -> float:
    """How far the whitened table's covariance is from the identity, by its worst entry."""
    size = len(model.variances)
    if not size:
        return 0.0
    gram = _gram(table.select(F.col(vector_col).cast("array<double>")), model.whitened, size)
    return float(np.abs(gram / model.rows - np.eye(size)).max())


def whiten(table: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The id column, ``whitened`` (one number for each component) and ``deviation`` of every usable row."""

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, _ = model.integers(batch.column(1))
            found = model.whitened(batch.column(1))
            offsets = pa.array(np.arange(len(rows) + 1) * len(model.variances), pa.int32())
            columns = [batch.column(0).take(pa.array(rows)), pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))]
            yield pa.RecordBatch.from_arrays([*columns, model.deviations(batch.column(1))], ["id", "whitened", "deviation"])

    chosen = table.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(transform, f"id {kind}, whitened array<double>, deviation long").withColumnRenamed("id", id_col)
