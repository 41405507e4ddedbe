"""Whitening of embeddings: principal components by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows X are never multiplied into a matrix of all pairs of dimensions.
Each step makes one pass over them for the two products Xv and Xᵀ(Xv), and gains
one column of a small bidiagonal matrix, whose singular values and vectors give
the deviations and components. A left vector has one entry a row, too many to keep,
so it is known by the direction z that gives it as Xz; its products with all
earlier ones follow from Xᵀ(Xz), which each pass returns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEAST_SPREAD = 1e-7  # of the largest deviation; directions with less have no component


class Whitening(NamedTuple):
    """``components`` are unit columns by falling ``deviations``; ``variance`` is that of all dimensions."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    variance: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.count) @ self.components / self.deviations


def is_finite(vector: str) -> Column:
    """Whether a vector is there and all of its entries are finite numbers."""
    good = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, good), F.lit(False))


def of_one_length(rows: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector has the commonest length, the longest of equally common ones."""
    rows = rows.where(F.size(vector) > 0)
    counts = rows.groupBy(F.size(vector).alias("n")).count()
    length = counts.orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size(vector) == (length.n if length else 0))


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def add_up(rows: DataFrame, vector: str, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``measure(matrix)``, an array, over all rows; one small array a task is exchanged."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = measure(as_matrix(batch.column(vector)))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["at", "value"])

    sums = rows.select(vector).mapInArrow(partial, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([value for _, value in sorted(sums.collect())])


def fit_whitening(rows: DataFrame, vector: str, n_components: int, steps: int | None = None, seed: int = 1) -> Whitening:
    """Fit on a stored table of whole-number vectors of one length.

    ``steps`` passes are made; without it as many as there are dimensions, which finds
    every component, equal deviations included. Fewer do for the first components of
    long vectors. Directions in which the vectors hardly differ get no component.
    """
    counted = add_up(rows, vector, lambda x: np.append(len(x), x.sum(axis=0)), "long")
    if not len(counted):
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    count, sums = int(counted[0]), counted[1:]
    size, mean = len(sums), sums / count

    def products(direction: np.ndarray) -> tuple[float, np.ndarray]:
        """The squared length of X times the direction, and Xᵀ times that product."""

        def both(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            left = centred @ direction
            return np.append(left @ left, left @ centred)

        found = add_up(rows, vector, both, "double")
        return float(found[0]), found[1:]

    variance = float(add_up(rows, vector, lambda x: np.array([((x - mean) ** 2).sum()]), "double")[0]) / count
    random = np.random.default_rng(seed)
    right = np.zeros((0, size))  # orthonormal right vectors
    origins, images = np.zeros((0, size)), np.zeros((0, size))  # z and Xᵀ(Xz) of each left vector
    upper = np.zeros((size + 1, size + 1))  # the bidiagonal matrix, up to rounding
    following = random.standard_normal(size)
    smallest = LEAST_SPREAD / 100 * np.sqrt(variance * count)
    for step in range(min(steps or size, size) if variance else 0):
        for _ in range(2):  # twice, against rounding
            following = following - right.T @ (right @ following)
        right = np.vstack([right, following / np.linalg.norm(following)])
        direction = right[-1]
        for _ in range(2):
            shares = images @ direction
            upper[:step, step] += shares
            direction = direction - shares @ origins
        square, image = products(direction)
        length = np.sqrt(square)
        if length <= smallest:  # nothing new in this direction: go on with another
            origins, images = np.vstack([origins, np.zeros(size)]), np.vstack([images, np.zeros(size)])
            following = random.standard_normal(size)
            continue
        upper[step, step] = length
        origins, images = np.vstack([origins, direction / length]), np.vstack([images, image / length])
        following = images[-1] - right.T @ (right @ images[-1])
        if np.linalg.norm(following) <= smallest:
            following = random.standard_normal(size)
    _, lengths, turned = np.linalg.svd(upper[: len(right), : len(right)])
    kept = np.flatnonzero(lengths > LEAST_SPREAD * lengths[:1].sum())[:n_components]
    return Whitening(count, sums, (turned[kept] @ right).T, lengths[kept] / np.sqrt(count), variance)


def whitened_error(rows: DataFrame, vector: str, model: Whitening) -> float:
    """The largest difference between the whitened rows' covariance and the identity."""
    size = len(model.deviations)
    if not size:
        return 0.0

    def moments(x: np.ndarray) -> np.ndarray:
        y = model.apply(x)
        return np.append(y.sum(axis=0), y.T @ y)

    found = add_up(rows, vector, moments, "double") / model.count
    mean, products = found[:size], found[size:].reshape(size, size)
    return float(np.abs(products - np.outer(mean, mean) - np.eye(size)).max())


def whiten(rows: DataFrame, key: str, vector: str, model: Whitening) -> DataFrame:
    """The key and ``whitened``, the vector's centred components over their deviations."""

    def apply(batches):
        for batch in batches:
            found = model.apply(as_matrix(batch.column(vector))) if batch.num_rows else np.zeros((0, 1))
            bounds = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.ListArray.from_arrays(bounds, found.ravel())], [key, "whitened"])

    schema = T.StructType([rows.schema[key], T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    return rows.select(key, vector).mapInArrow(apply, schema)
