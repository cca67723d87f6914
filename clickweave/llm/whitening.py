"""Whitening of embeddings by an incremental eigendecomposition.

Every task keeps the eigenvalues and eigenvectors of the scatter matrix of the vectors it has seen.  A further vector
changes that matrix by a rank-one term, so the new eigenvalues are the roots of a secular equation; directions that the
vector does not touch are deflated, that is left as they are.  The spectra of tasks are combined the same way, one
eigenvector after the other.  A last pass projects all vectors on the directions found and solves the small projected
problem (Rayleigh-Ritz), which removes the rounding errors that the updates left.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.sources.store import Workspace

STEPS = 256
#: Spectra that one task or the driver combines; each has a few tens of kilobytes for common lengths.
TOGETHER = 16
_EPS = np.finfo(float).eps


def _deflate_equal(values: np.ndarray, vectors: np.ndarray, z: np.ndarray, close: float) -> None:
    """Rotate the eigenvectors of equal eigenvalues, in place, so that at most one of them has a part in ``z``."""
    for i in np.flatnonzero(np.diff(values) <= close).tolist():
        length = np.hypot(z[i], z[i + 1])
        if z[i] and length:
            c, s = z[i + 1] / length, z[i] / length
            vectors[:, i : i + 2] = vectors[:, i : i + 2] @ np.array([[c, s], [-s, c]])
            z[i], z[i + 1] = 0.0, length


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(weights / (poles - x)), and what each root minus each pole is (rows: roots).

    There is one root above each pole.  It is sought as the distance from the nearer of the two poles around it, so that
    small distances keep all their digits.
    """
    upper = np.append(poles[1:], poles[-1] + weights.sum())
    half = (upper - poles) / 2
    right = 1 + (weights / (poles - (poles + half)[:, None])).sum(1) < 0
    right[-1] = False
    origin = np.where(right, upper, poles)
    from_origin = poles - origin[:, None]
    low, high = np.where(right, -half, 0), np.where(right, 0, half)
    high[-1] *= 2 * (1 + 4 * _EPS)
    at = (low + high) / 2
    for _ in range(80):
        parts = weights / (from_origin - at[:, None])
        value, slope = 1 + parts.sum(1), (parts * parts / weights).sum(1)
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        with np.errstate(divide="ignore", invalid="ignore"):
            new = at - at * value / (value + at * slope)  # Newton for the function times the distance, which has no pole there
        new = np.where((new > low) & (new < high), new, (low + high) / 2)
        done = np.abs(new - at) <= 8 * _EPS * np.abs(new)
        at = np.where(new == 0, at, new)
        if done.all():
            break
    return origin + at, at[:, None] - from_origin


def rank_one_update(values: np.ndarray, vectors: np.ndarray, vector: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Ascending eigenvalues, and eigenvectors as columns, after ``weight * outer(vector, vector)`` is added (weight >= 0)."""
    z = np.sqrt(weight) * (vector @ vectors)
    size = z @ z
    if not size > 0:
        return values, vectors
    vectors = vectors.copy()
    close = 8 * _EPS * max(values[-1], size)
    _deflate_equal(values, vectors, z, close)
    touched = np.flatnonzero(np.abs(z) * np.sqrt(size) > close)
    if not len(touched):
        return values, vectors
    poles, z = values[touched], z[touched]
    roots, gaps = _secular_roots(poles, z * z)
    # The vector for which these roots are exact; it gives eigenvectors that are orthogonal to the last digits.
    between = poles[:, None] - poles
    np.fill_diagonal(between, 1)
    exact = np.copysign(np.sqrt(np.abs((gaps / between).prod(0))), z)
    turn = exact[:, None] / gaps.T
    turn /= np.sqrt((turn * turn).sum(0))
    values = values.copy()
    values[touched], vectors[:, touched] = roots, vectors[:, touched] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """Number, mean and scatter matrix of vectors, the latter as eigenvalues and eigenvectors."""

    def __init__(self, length: int):
        self.n, self.mean, self.values, self.vectors = 0, np.zeros(length), np.zeros(length), np.eye(length)

    def _shift(self, n: int, mean: np.ndarray) -> None:
        away = mean - self.mean
        self.values, self.vectors = rank_one_update(self.values, self.vectors, away, self.n * n / (self.n + n))
        self.n += n
        self.mean = self.mean + away * (n / self.n)

    def add(self, vector: np.ndarray) -> None:
        self._shift(1, vector)

    def merge(self, other: Spectrum) -> None:
        for value, vector in zip(other.values.tolist(), other.vectors.T, strict=True):
            self.values, self.vectors = rank_one_update(self.values, self.vectors, vector, max(value, 0.0))
        if other.n:
            self._shift(other.n, other.mean)

    def row(self, part: int) -> pa.RecordBatch:
        columns = [pa.array([part], pa.int32()), pa.array([self.n], pa.int64()), *(pa.array([a.ravel()], pa.list_(pa.float64())) for a in (self.mean, self.values, self.vectors))]
        return pa.RecordBatch.from_arrays(columns, ["part", "n", "mean", "eigenvalues", "eigenvectors"])

    @staticmethod
    def of(n: int, mean: list[float], values: list[float], vectors: list[float]) -> Spectrum:
        made = Spectrum(len(mean))
        made.n, made.mean, made.values, made.vectors = n, np.array(mean), np.array(values), np.array(vectors).reshape(len(mean), -1)
        return made


_SPECTRUM = "part int, n long, mean array<double>, eigenvalues array<double>, eigenvectors array<double>"


def _integers(column: pa.Array, length: int) -> np.ndarray:
    """The rows of a binary column of 64-bit integers as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), "<i8").reshape(-1, length)


def _rounded(rows: DataFrame, length: int) -> DataFrame:
    """``id`` and ``x``, the vector in whole steps, for each usable vector."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            keep = pc.fill_null(pc.equal(pc.list_value_length(column), length), False)
            ids, column = batch.column(0).filter(keep), column.filter(keep)
            steps = np.floor(column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, length) * STEPS)  # NULL becomes NaN
            good = (np.abs(steps) < 2.0**53).all(1)
            x = steps[good].astype("<i8")
            yield pa.RecordBatch.from_arrays([ids.filter(pa.array(good)), pa.array([row.tobytes() for row in x], pa.binary())], ["id", "x"])

    return rows.mapInArrow(read, "id long, x binary")


def _spectrum(fit: DataFrame, length: int, space: Workspace) -> Spectrum:
    """The spectrum of all vectors of ``fit``, built by tasks and combined in groups."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Spectrum(length)
        for batch in batches:
            for vector in _integers(batch.column(0), length).astype(float):
                seen.add(vector)
        if seen.n:
            yield seen.row(TaskContext.get().partitionId())

    def combine(table: pa.Table) -> pa.Table:
        total = Spectrum(length)
        for row in table.sort_by("part").to_pylist():
            total.merge(Spectrum.of(row["n"], row["mean"], row["eigenvalues"], row["eigenvectors"]))
        return pa.Table.from_batches([total.row(table["part"][0].as_py() // TOGETHER)])

    found, level = space.save(fit.mapInArrow(build, _SPECTRUM), "spectra-0"), 0
    while found.count() > TOGETHER:
        level += 1
        found = space.save(found.groupBy(F.floor(F.col("part") / TOGETHER)).applyInArrow(combine, _SPECTRUM), f"spectra-{level}")
    total = Spectrum(length)
    for row in found.orderBy("part").collect():  # TOGETHER rows at most
        total.merge(Spectrum.of(*row[1:]))
    return total


def _covariance(fit: DataFrame, center: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Covariance of the vectors of ``fit``, centred and then multiplied by ``basis`` (directions as columns)."""
    length, width = basis.shape

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros((width, width + 1))
        for batch in batches:
            y = (_integers(batch.column(0), length) - center) @ basis
            n += len(y)
            total += np.column_stack([y.T @ y, y.sum(0)])
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64()), pa.array([total.ravel()], pa.list_(pa.float64()))], ["n", "total"])

    sums = fit.mapInArrow(project, "n long, total array<double>").select("n", F.posexplode("total")).groupBy("pos").agg(F.sum("n"), F.sum("col")).orderBy("pos").collect()
    total = np.array([r[2] for r in sums]).reshape(width, width + 1) / sums[0][1]
    return total[:, :-1] - np.outer(total[:, -1], total[:, -1])


def whiten(rows: DataFrame, components: int = 4, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Project each vector on the leading eigenvectors of the covariance, scaled to variance 1.

    Entries are taken in whole steps of 1/256, and every distinct vector counts once for the covariance.  Returns one row
    for each vector and component (from 1, by falling eigenvalue): ``id_column`` (a long), component, n (distinct vectors),
    deviation (sum of the squares of n times the distance from the mean, an exact decimal), whitened, explained (the
    component's share of the variance) and identity_error (how far the covariance of ``whitened`` is from the identity at
    most).  Left out are vectors that are NULL, hold a NULL or non-finite entry or one beyond 2**45, or do not have the
    most common length.  Directions without variance are no components, so equal vectors give no rows.  NULL and repeated
    ids are returned as they are.
    """
    space = Workspace(rows.sparkSession, "whitening")
    rows = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    schema = f"`{id_column}` long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    usual = rows.where(F.size("vector") > 0).groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    vectors = _rounded(rows, usual["length"]) if usual else None
    fit = space.save(vectors.select("x").distinct(), "distinct-vectors") if usual else None
    if fit is None or fit.isEmpty():
        return rows.sparkSession.createDataFrame([], schema)
    length = usual["length"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _integers(batch.column(0), length)
            yield pa.RecordBatch.from_arrays([pa.array([len(x)], pa.int64()), pa.array([x.sum(0)], pa.list_(pa.int64()))], ["n", "sums"])

    sums = fit.mapInArrow(add, "n long, sums array<long>").select("n", F.posexplode("sums")).groupBy("pos").agg(F.sum("n").alias("n"), F.sum("col").alias("sum")).orderBy("pos").collect()
    n, sums = sums[0]["n"], np.array([r["sum"] for r in sums])
    center = sums / n

    basis = np.linalg.qr(_spectrum(fit, length, space).vectors)[0]
    values, turn = np.linalg.eigh(_covariance(fit, center, basis))
    trace, order = values.sum(), np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > 64 * _EPS * max(values[-1], 0)]
    if not len(order):
        return rows.sparkSession.createDataFrame([], schema)
    scaled = basis @ turn[:, order] / np.sqrt(values[order])
    error = float(np.abs(_covariance(fit, center, scaled) - np.eye(len(order))).max())
    shares, k = values[order] / trace, len(order)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _integers(batch.column(1), length)
            if not len(x):
                continue
            away = x * n - sums if int(np.abs(x).max()) * n < 2**62 else x.astype(object) * n - sums.astype(object)
            if int(np.abs(away).max()) ** 2 * length >= 2**63:
                away = away.astype(object)
            deviation = pa.array((away * away).sum(1).tolist()).cast(pa.decimal128(38, 0)) if away.dtype != object else pa.array(_decimals((away * away).sum(1)), pa.decimal128(38, 0))
            each = np.repeat(np.arange(len(x)), k)
            columns = [batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(len(each), n)), deviation.take(pa.array(each))]
            values_ = [((x - center) @ scaled).ravel(), np.tile(shares, len(x)), np.full(len(each), error)]
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, values_)], [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, schema)


def _decimals(values: np.ndarray) -> list[Decimal | None]:
    """Whole numbers of any size; None beyond 38 digits."""
    return [Decimal(v) if v < 10**38 else None for v in values.tolist()]
