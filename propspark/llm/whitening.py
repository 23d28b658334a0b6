"""Leading principal components of embeddings, scaled to unit variance.

Spark gathers the sums and the covariance of the distinct vectors.  The
eigenvalues are then found by slicing the spectrum: by Sylvester's law an LDLᵀ
factorisation of the covariance, shifted by s, has as many positive pivots as
there are eigenvalues above s.  Bisecting on such counts isolates an
eigenvalue, Rayleigh quotient iteration converges to it cubically, and counts
on both sides of the result certify its number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propspark.llm.text import stored

COMPONENTS = 4
# Vectors become whole numbers of this many steps per unit, so that sums are exact.
STEPS = 256
# Rounding errors of a double, with room for the sums that lie behind a matrix entry.
_EPS = 64 * np.finfo(float).eps


def positive_pivots(matrix: np.ndarray) -> int:
    """How many eigenvalues of a symmetric matrix are positive, from its LDLᵀ factorisation.

    Pivots are single entries or, where those are too small, blocks of two
    with one positive and one negative eigenvalue (Bunch and Kaufman).
    """
    rest, found, enough = matrix.astype(float), 0, (1 + 17**0.5) / 8
    while len(rest):
        pivot, size = 0, abs(rest[0, 0])
        if len(rest) > 1:
            column = np.abs(rest[1:, 0])
            other = int(column.argmax()) + 1
            most = column[other - 1]
            if size < enough * most:
                row = np.abs(rest[other])
                diagonal, row[other] = row[other], 0
                if size * row.max() < enough * most**2:
                    pivot = other if diagonal >= enough * row.max() else -1
        picked = [0, other] if pivot < 0 else [pivot]
        block, sides = rest[np.ix_(picked, picked)], np.delete(rest[:, picked], picked, axis=0)
        found += 1 if pivot < 0 else int(block[0, 0] > 0)
        rest = np.delete(np.delete(rest, picked, axis=0), picked, axis=1)
        if block.any():
            rest = rest - sides @ np.linalg.solve(block, sides.T)
    return found


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` largest positive eigenvalues, falling, and their unit eigenvectors as columns.

    Eigenvalues that are zero up to rounding are left out.  Vectors of equal
    eigenvalues are an orthonormal basis of their common space.
    """
    size = len(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    noise = _EPS * size * scale
    above = lambda shift: positive_pivots(matrix - shift * np.eye(size))
    values, vectors = [], np.zeros((size, 0))
    for number in range(1, min(count, above(noise) if scale else 0) + 1):
        low, high = noise, values[-1] + noise if values else scale + noise
        single = False
        while True:
            while not single and high - low > noise:
                middle = (low + high) / 2
                n = above(middle)
                low, high = (middle, high) if n >= number else (low, middle)
                single = above(low) == number and above(high) == number - 1
            value, vector = _rayleigh(matrix, (low + high) / 2, vectors)
            # An eigenvalue of this number has fewer than that many above it, and enough from it on.
            if above(value + noise) < number <= above(value - noise):
                break
            if high - low <= noise:
                raise ArithmeticError(f"eigenvalue {number} lies between {low} and {high}, but the iteration left that range")
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle) >= number else (low, middle)
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def _solve_shifted(matrix: np.ndarray, shift: float, vector: np.ndarray) -> np.ndarray:
    """Solve with ``matrix`` less ``shift``, which moves off by a few last bits where it equals an eigenvalue."""
    away = 0.0
    while True:
        try:
            return np.linalg.solve(matrix - (shift + away) * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            away = 2 * away or _EPS * (float(np.abs(matrix).max()) or 1.0)


def _rayleigh(matrix: np.ndarray, shift: float, found: np.ndarray) -> tuple[float, np.ndarray]:
    """The eigenpair that Rayleigh quotient iteration reaches from ``shift``, at right angles to ``found``."""
    vector = np.random.default_rng(len(matrix)).standard_normal(len(matrix))
    for step in range(50):
        turned = _solve_shifted(matrix, shift, vector)
        turned -= found @ (found.T @ turned)
        turned /= np.linalg.norm(turned)
        settled = min(np.abs(turned - vector).max(), np.abs(turned + vector).max()) < 1e-14
        vector = turned
        # Two steps at the first shift turn the vector towards the eigenvalue next to it.
        if step:
            shift = vector @ matrix @ vector
        if settled:
            break
    return float(vector @ matrix @ vector), vector


def whole_steps(vector: Column) -> Column:
    """Entries as whole numbers of ``1 / STEPS``; null for a null vector and for null or non-finite entries."""
    odd = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(vector.isNotNull() & ~odd, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("bigint")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(column)).reshape(-1, width)


def _totals(vectors: DataFrame, width: int) -> tuple[int, np.ndarray]:
    """The number of vectors and their exact sum."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.append(_matrix(batch.column("x"), width).sum(axis=0), len(batch))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(width + 1)), pa.array(sums)], ["i", "s"])

    rows = vectors.mapInArrow(add, "i bigint, s bigint").groupBy("i").agg(F.sum("s").alias("s")).orderBy("i").toArrow()
    sums = np.asarray(rows["s"])
    return int(sums[-1]), sums[:-1]


def _covariance(vectors: DataFrame, n: int, sums: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Covariance of the centred vectors along ``axes``; every task adds up its own share."""
    centre, k = sums / n, axes.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            along = (_matrix(batch.column("x"), len(centre)) - centre) @ axes
            total += along.T @ along
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k * k)), pa.array(total.ravel())], ["i", "s"])

    rows = vectors.mapInArrow(add, "i bigint, s double").groupBy("i").agg(F.sum("s").alias("s")).orderBy("i").toArrow()
    total = np.asarray(rows["s"]).reshape(k, k) / n
    return (total + total.T) / 2


def whiten(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: ``vec, component, n, deviation, whitened, explained, identity_error``.

    Components are fitted on the distinct vectors, so copies don't weigh more.
    ``n`` is their number, ``deviation`` the exact sum over dimensions of the
    squared n-fold distance from the mean (null beyond 64 bits), ``explained``
    the component's share of the variance, and ``identity_error`` how far the
    whitened vectors' covariance is from the identity at most.  Rows without a
    vector, with null or non-finite entries or with fewer entries than the
    longest vector are left out.  So are components without variance; a table
    without any gives no rows.
    """
    spelled = table.select(F.col(id_col).alias("vec"), whole_steps(F.col(vector_col)).alias("x")).where("x is not null")
    schema = f"vec {spelled.schema['vec'].dataType.simpleString()}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    distinct = stored(spelled.select("x").distinct(), "distinct-vectors")
    width = distinct.agg(F.max(F.size("x"))).first()[0]
    if not width:
        return table.sparkSession.createDataFrame([], schema)
    whole = distinct.where(F.size("x") == width)
    n, sums = _totals(whole, width)
    covariance = _covariance(whole, n, sums, np.eye(width))
    values, vectors = leading_eigenpairs(covariance, components)
    axes = vectors / np.sqrt(values)
    if not len(values):
        return table.sparkSession.createDataFrame([], schema)
    error = float(np.abs(_covariance(whole, n, sums, axes) - np.eye(len(values))).max())
    explained = values / np.trace(covariance)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            x = _matrix(batch.column("x"), width)
            away = (x - sums / n) @ axes
            fits = ((n * x.astype(float) - sums) ** 2).sum(axis=1) < 2.0**62
            deviation = pa.array(((n * x - sums) ** 2).sum(axis=1), mask=~fits)
            each = pa.array(np.repeat(np.arange(len(batch)), k))
            columns = [
                batch.column("vec").take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))), pa.array(np.full(len(each), n)),
                deviation.take(each), pa.array(away.ravel()), pa.array(np.tile(explained, len(batch))), pa.array(np.full(len(each), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return spelled.where(F.size("x") == width).mapInArrow(project, schema)
