"""Whitening of integer vectors by a covariance that is exact up to its last step.

The variance of a sum holds the covariance of its parts: 2 cov(a, b) = var(a + b) - var(a) - var(b). So it is enough
to add up squares, of every dimension and of the sum of every two, all in whole numbers. Values are centred on the
whole number nearest to their mean before they are squared, and what remains of the mean is taken off exactly at the
end. Only the finished covariance is rounded, and its eigenvectors give the whitening.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_features.llm.tables import stored

_WHOLE = pa.decimal128(38, 0)


@dataclass(frozen=True)
class Whitening:
    """What ``fit_whitening`` found: ``axes`` holds a unit eigenvector per row, by falling ``variances``."""

    n: int
    sums: tuple[int, ...]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def centre(self) -> np.ndarray:
        """The whole number nearest to each dimension's mean."""
        return _whole([_nearest(s, self.n) for s in self.sums])

    def rest(self) -> list[int]:
        """``sums`` less ``n`` times the centre."""
        return [s - self.n * _nearest(s, self.n) for s in self.sums]

    def project(self, centred: np.ndarray) -> np.ndarray:
        """Whitened values of vectors that are already less ``centre``."""
        off = np.array([r / self.n for r in self.rest()])
        return (centred.astype(np.float64) - off) @ self.axes.T / np.sqrt(self.variances)


def _nearest(total: int, n: int) -> int:
    return (2 * total + n) // (2 * n)


def _whole(values: list[int]) -> np.ndarray:
    """Whole numbers as int64, or as Python's own where they are too large."""
    small = all(abs(v) < 1 << 62 for v in values)
    return np.array(values, dtype=np.int64 if small else object)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _exact(x: np.ndarray, terms: int, factor: int = 2) -> np.ndarray:
    """``x`` in a type in which ``terms`` products of values ``factor`` times as large add up without overflow."""
    largest = max(abs(int(x.max())), abs(int(x.min()))) if x.size else 0
    return x if x.dtype == object or terms * (factor * largest) ** 2 < 1 << 62 else x.astype(object)


def _less(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """``x - centre`` without overflow."""
    return x - centre if np.abs(x).max(initial=0) < 1 << 61 and centre.dtype != object else x.astype(object) - centre


def _totals(vectors: DataFrame, parts: Callable[[np.ndarray], np.ndarray], label: str) -> list[int]:
    """Add up ``parts`` (whole numbers, as many for every batch) over all vectors; each task sends its sums once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = parts(_matrix(batch.column(0))).astype(object)
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array([Decimal(int(v)) for v in total], _WHOLE)], names=["at", label])

    sums = vectors.mapInArrow(run, f"at int, {label} decimal(38,0)").groupBy("at").agg(F.sum(label).alias(label))
    return [int(r[label]) for r in sums.orderBy("at").collect()]


def _squares(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Sums, then squares of every dimension and of the sum of every two, in the order of the upper triangle."""
    y = _less(x, centre)
    y = _exact(y, len(y))
    out = [y.sum(axis=0)]
    for i in range(y.shape[1]):
        pair = y[:, i:] + y[:, i : i + 1]
        pair[:, 0] = y[:, i]
        out.append((pair * pair).sum(axis=0))
    return np.concatenate(out)


def fit_whitening(vectors: DataFrame, components: int, column: str = "vector") -> Whitening | None:
    """Fit on the distinct vectors of ``column`` (array<long>, without NULLs); None without any.

    Vectors of another length than the most common one (the longer, if two are as common) are left out. At most
    ``components`` axes are kept, and only those along which the vectors vary. What reaches the driver grows with the
    square of the dimensions, never with the rows.
    """
    distinct = stored(vectors.select(F.col(f"`{column}`").alias("vector")).where("size(vector) > 0").distinct(), "distinct-vectors")
    size = F.size("vector").alias("size")
    common = distinct.groupBy(size).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if common is None:
        return None
    n, d = common["n"], common["size"]
    fit = distinct.where(F.size("vector") == d)
    sums = _totals(fit, lambda x: _exact(x, len(x), 1).sum(axis=0), "total")
    centre = _whole([_nearest(s, n) for s in sums])
    found = _totals(fit, lambda x: _squares(x, centre), "total")
    rest, squares = found[:d], iter(found[d:])
    scatter = {(i, j): next(squares) for i in range(d) for j in range(i, d)}
    # n * n times the variance of a dimension, and of the sum of two
    spread = [n * scatter[i, i] - rest[i] ** 2 for i in range(d)]
    covariance = np.empty((d, d))
    for i in range(d):
        covariance[i, i] = spread[i] / n**2
        for j in range(i + 1, d):
            both = n * scatter[i, j] - (rest[i] + rest[j]) ** 2
            covariance[i, j] = covariance[j, i] = (both - spread[i] - spread[j]) / (2 * n**2)
    values, axes = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > max(values.max(), 0) * 1e-12]
    model = Whitening(n, tuple(sums), axes[:, order].T, values[order], float(np.trace(covariance)), 0.0)
    return Whitening(**{**model.__dict__, "identity_error": _identity_error(fit, model)})


def _identity_error(fit: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity: its largest absolute difference."""
    k, centre = len(model.variances), model.centre

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for batch in batches:
            w = model.project(_less(_matrix(batch.column(0)), centre))
            total += np.vstack([w.T @ w, w.sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["at", "total"])

    rows = fit.mapInArrow(run, "at int, total double").groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").collect()
    total = np.array([r["total"] for r in rows]).reshape(k + 1, k) / model.n
    return float(np.abs(total[:k] - np.outer(total[k], total[k]) - np.eye(k)).max(initial=0))


def whiten(vectors: DataFrame, model: Whitening | None, id_column: str = "id", column: str = "vector") -> DataFrame:
    """One row per vector: ``id_column``, deviation and whitened (its coordinate along each axis, with unit variance).

    ``deviation`` is the exact sum over all dimensions of (n * x - sum)², n times n times its squared distance from
    the mean. Vectors whose length isn't the model's are left out, and without a model all are.
    """
    kind = vectors.schema[id_column].dataType.simpleString()
    rows = vectors.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{column}`").alias("vector"))
    rows = rows.where(F.size("vector") == len(model.sums)) if model else rows.where("false")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            y, n, rest = _less(_matrix(batch.column(1)), model.centre), model.n, _whole(model.rest())
            square = (_exact(y, y.shape[1], 1) ** 2).sum(axis=1)
            room = y.dtype != object and rest.dtype != object and int(np.abs(y).max()) * int(np.abs(rest).max(initial=0)) * y.shape[1] < 1 << 62
            cross = y @ rest if room else y.astype(object) @ rest.astype(object)
            own = sum(int(r) ** 2 for r in rest)
            deviation = [Decimal(n * n * int(s) - 2 * n * int(c) + own) for s, c in zip(square, cross, strict=True)]
            w = model.project(y)
            offsets = np.arange(len(y) + 1, dtype=np.int32) * w.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(deviation, _WHOLE), pa.ListArray.from_arrays(pa.array(offsets), pa.array(w.ravel()))], names=["id", "deviation", "whitened"],
            )

    return rows.mapInArrow(run, f"id {kind}, deviation decimal(38,0), whitened array<double>").withColumnRenamed("id", id_column)
