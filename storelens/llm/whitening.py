"""Whiten embeddings: project them on their leading components and scale each to variance one.

Two passes over the vectors give exact sums and the covariance of the centred
vectors; each task adds up its own rows, and Spark adds up the tasks. The
components come from that one small matrix, by spectrum slicing: the signs of an
LDL' factorisation of the matrix minus a shift tell how many eigenvalues lie
above the shift. Halving intervals by these counts isolates every leading
eigenvalue; Rayleigh quotient iteration then converges on it, three times as many
digits a step, and two more counts certify that it is the one with that number.

Vectors are compared as integers: each entry c becomes floor(64 * c). Their work
grows with rows times dimensions squared, and nothing but a few matrices of
dimensions by dimensions leaves the tasks.

Defined results: vectors that are null, or hold null, non-finite or unusably
large entries (2**40 and more), take no part; shorter vectors count as padded
with zeros; repeated rows and ids each count; components without variance are
left out, so a table of equal vectors gives no rows; ``deviation`` is null where
it exceeds a long; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.storage import stored

SCALE = 64
MOST_COMPONENTS = 32
_PIVOT_RATIO = (1 + 17**0.5) / 8  # bounds the growth of entries with pivots of one and two rows
_BLOCK_ROWS = 4096


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of an LDL' factorisation."""
    rest = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(rest):
        size = np.abs(rest)
        alone = int(size.diagonal().argmax())
        largest = size[alone, alone]
        np.fill_diagonal(size, 0)
        i, j = divmod(int(size.argmax()), len(rest))
        if largest == size[i, j] == 0:
            break
        if largest >= _PIVOT_RATIO * size[i, j]:
            pivot = [alone]
            positive += int(rest[alone, alone] > 0)
        else:
            # Two rows whose shared entry outweighs the diagonal have one eigenvalue of either sign.
            pivot = [i, j]
            positive += 1
        others = np.delete(np.arange(len(rest)), pivot)
        beside = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - beside @ np.linalg.solve(rest[np.ix_(pivot, pivot)], beside.T)
    return positive


def _refined(matrix: np.ndarray, shift: float, found: np.ndarray, scale: float, random: np.random.Generator) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, at right angles to the vectors ``found``."""

    def clean(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - found.T @ (found @ v)
        return v / np.linalg.norm(v)

    vector, value, best = clean(random.normal(size=len(matrix))), shift, np.inf
    identity = np.eye(len(matrix))
    for step in range(50):
        try:
            vector = clean(np.linalg.solve(matrix - value * identity, vector))
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            vector = clean(np.linalg.solve(matrix - (value + scale * 1e-15) * identity, vector))
        image = matrix @ vector
        quotient = float(vector @ image)
        error = float(np.linalg.norm(image - quotient * vector))
        if step < 2:  # settle near the shift before following the quotient
            continue
        value = quotient
        if error <= scale * 1e-15 or error >= best:
            break
        best = error
    return float(vector @ matrix @ vector), vector


def leading_components(matrix: np.ndarray, most: int = MOST_COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as rows.

    Eigenvalues that are zero but for rounding are left out.
    """
    scale = float(np.trace(matrix))
    if not scale > 0:
        return np.empty(0), np.empty((0, len(matrix)))
    margin = scale * len(matrix) * 1e-14
    known = {0.0: eigenvalues_above(matrix, margin), scale * (1 + 1e-9): 0}
    random = np.random.default_rng(1)
    values, vectors = np.empty(0), np.empty((0, len(matrix)))
    for number in range(1, min(most, known[0.0]) + 1):
        while True:
            low = max(s for s, above in known.items() if above >= number)
            high = min(s for s, above in known.items() if above < number)
            middle = (low + high) / 2
            alone = known[low] == number and known[high] == number - 1
            if alone or high - low <= margin:
                value, vector = _refined(matrix, middle, vectors, scale, random)
                certified = eigenvalues_above(matrix, value - margin) >= number > eigenvalues_above(matrix, value + margin)
                if certified or high - low <= margin:
                    break
            known[middle] = eigenvalues_above(matrix, middle)
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors


@dataclass(frozen=True)
class Whitening:
    """Number of vectors fitted, exact sums per dimension, total variance, eigenvalues and eigenvectors (as rows)."""

    n: int
    sums: tuple[int, ...]
    variance: float
    values: np.ndarray
    vectors: np.ndarray

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """``rows`` minus the mean; its whole part is taken off exactly first."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        part = np.array([s % self.n / self.n for s in self.sums])
        return (rows - whole) - part

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.vectors.T / np.sqrt(self.values)


def integer_vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """(vec_id, vector of longs) of every row whose vector can take part."""
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float(2**40)))
    whole = F.transform("vector", lambda x: F.floor(x * SCALE).cast("long"))
    typed = rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    return typed.where(F.col("vector").isNotNull() & usable).select("vec_id", whole.alias("vector"))


def _blocks(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and zero-padded vectors, in blocks of bounded size."""
    for batch in batches:
        for at in range(0, batch.num_rows, _BLOCK_ROWS):
            part = batch.slice(at, _BLOCK_ROWS)
            vectors = part.column("vector")
            lengths = np.diff(vectors.offsets.to_numpy())
            matrix = np.zeros((len(part), dims), np.int64)
            matrix[np.arange(dims) < lengths[:, None]] = vectors.flatten().to_numpy()
            yield part.column("vec_id"), matrix


def _summed_products(vectors: DataFrame, dims: int, size: int, transformed: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of the outer product of the transformed vector (of ``size`` entries) with itself."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for _, matrix in _blocks(batches, dims):
            rows = transformed(matrix)
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"cell": np.arange(size * size), "value": total.ravel()})

    summed = vectors.mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.zeros(size * size)
    for row in summed.collect():
        total[row["cell"]] = row["value"]
    return total.reshape(size, size)


def fit_whitening(vectors: DataFrame, most: int = MOST_COMPONENTS) -> Whitening | None:
    """Fit on the rows of ``integer_vectors``; None without rows or without variance."""
    size = vectors.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("dims")).first()
    n, dims = size.n, size.dims or 0
    if not n or not dims:
        return None

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, matrix in _blocks(batches, dims):
            yield pa.RecordBatch.from_pydict({"dim": np.arange(dims), "total": matrix.sum(0)})

    added = vectors.mapInArrow(add, "dim long, total long").groupBy("dim").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    totals = {r.dim: int(r.total) for r in added.collect()}
    plain = Whitening(n, tuple(totals[d] for d in range(dims)), 0.0, np.empty(0), np.empty((0, dims)))
    covariance = _summed_products(vectors, dims, dims, plain.centred) / n
    values, found = leading_components((covariance + covariance.T) / 2, most)
    if not len(values):
        return None
    return Whitening(n, plain.sums, float(np.trace(covariance)), values, found)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest difference between the whitened vectors' covariance and the identity matrix."""
    k = len(model.values)
    covariance = _summed_products(vectors, len(model.sums), k, model.whitened) / model.n
    return float(np.abs(covariance - np.eye(k)).max())


def whiten(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", most: int = MOST_COMPONENTS) -> DataFrame:
    """One row per usable vector and component: (vec_id, component, n, deviation, whitened, explained, identity_error).

    ``deviation`` is the exact sum over dimensions of (n * x - sum of x) squared.
    """
    vectors = stored(integer_vectors(rows, vec_id, vector), "vectors")
    model = fit_whitening(vectors, most)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)
    error, k = identity_error(vectors, model), len(model.values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, explained = np.array(model.sums, dtype=object), model.values / model.variance
        for ids, matrix in _blocks(batches, len(model.sums)):
            # Floating point tells which rows stay far from the largest long; whole numbers are exact there.
            rough = (model.n**2 * model.centred(matrix) ** 2).sum(1)
            fits = rough < 2.0**62
            apart = np.zeros((len(matrix), len(sums)), np.int64)
            if fits.any():
                apart[fits] = matrix[fits] * model.n - sums.astype(np.int64)
            deviation = pa.array((apart**2).sum(1), mask=~fits)
            each = np.repeat(np.arange(len(matrix)), k)
            columns = {
                "vec_id": ids.take(pa.array(each)),
                "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(matrix)),
                "n": np.full(len(each), model.n),
                "deviation": deviation.take(pa.array(each)),
                "whitened": model.whitened(matrix).ravel(),
                "explained": np.tile(explained, len(matrix)),
                "identity_error": np.full(len(each), error),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return vectors.mapInArrow(project, schema)
