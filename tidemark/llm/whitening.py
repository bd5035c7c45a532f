"""Whitening of embeddings with components found by contour integration (FEAST).

Spark sums the covariance of all vectors; its size is that of one vector squared.
An interval of eigenvalues is cut out of it by a contour integral: the resolvent
``(z - V)^-1``, integrated round the interval, projects any vectors onto the
eigenvectors whose eigenvalues lie inside. A few quadrature points give a good
approximate projection, Rayleigh-Ritz finds the eigenvectors in its range, and
repeating the two sharpens them. The inertia of ``V`` shifted to the interval's
ends tells how many eigenvalues lie between, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidemark.session import ship_functions

#: A component ``c`` of a vector counts as the whole number ``floor(SCALE * c) + OFFSET``.
SCALE, OFFSET = 1024, 100_000
#: Quadrature points on the upper half of a contour, and eigenvalues that one contour holds unless they lie too close.
POINTS, HELD = 8, 16
#: Repeats of projection and Rayleigh-Ritz, and the residual at which they end, relative to the largest eigenvalue.
ROUNDS, TOLERANCE = 60, 1e-12
#: How far beyond a contour, in its radii from the centre, eigenvectors still get into the projection.
WIDER = 1.5
#: Directions with less than this share of the variance have none, up to rounding.
FLAT = 1e-12


def eigenvalues_below(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues of a symmetric matrix lie below ``bound``: the negative pivots of the shifted matrix.

    The largest remaining entry is the pivot, alone if it is on the diagonal, else with its row and column as a
    block of two, which holds one eigenvalue of each sign.
    """
    rest = matrix - bound * np.eye(len(matrix))
    below = 0
    while len(rest):
        diagonal = np.abs(np.diagonal(rest))
        at = [int(diagonal.argmax())]
        off = np.abs(np.triu(rest, 1))
        if off.size and off.max() * (1 + 17 ** 0.5) / 8 > diagonal[at[0]]:
            at = [int(index) for index in np.unravel_index(off.argmax(), off.shape)]
            below += 1
        elif diagonal[at[0]] == 0:
            break
        else:
            below += int(rest[at[0], at[0]] < 0)
        others = np.delete(np.arange(len(rest)), at)
        side = rest[np.ix_(others, at)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(at, at)], side.T)
        rest = (rest + rest.T) / 2
    return below


def eigenpairs_between(matrix: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues between ``low`` and ``high``, rising, and their unit eigenvectors as columns."""
    size = len(matrix)
    centre, radius = (low + high) / 2, (high - low) / 2
    count = eigenvalues_below(matrix, high) - eigenvalues_below(matrix, low)
    # The projection fades with the distance from the contour; the basis has room for all that it lets through.
    room = eigenvalues_below(matrix, centre + WIDER * radius) - eigenvalues_below(matrix, centre - WIDER * radius)
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = radius * np.exp(1j * np.pi * (nodes + 1) / 2)
    basis = np.random.default_rng(0).standard_normal((size, min(size, room + 2)))
    settled = False
    for _ in range(ROUNDS):
        projected = np.zeros_like(basis)
        for turn, weight in zip(turns, weights):
            shifted = (centre + turn) * np.eye(size) - matrix
            projected += weight / 2 * (turn * np.linalg.solve(shifted, basis.astype(complex))).real
        orthogonal, _ = np.linalg.qr(projected)
        values, inner = np.linalg.eigh(orthogonal.T @ matrix @ orthogonal)
        basis = orthogonal @ inner
        inside = np.flatnonzero((values > low) & (values < high))
        wrong = np.linalg.norm(matrix @ basis[:, inside] - basis[:, inside] * values[inside], axis=0)
        was_settled, settled = settled, len(inside) == count and bool((wrong <= TOLERANCE * high).all())
        if settled and was_settled:
            return values[inside], basis[:, inside]
    raise ArithmeticError(f"{len(inside)} of {count} eigenvalues between {low} and {high} were found well enough")


def bound_above(matrix: np.ndarray, low: float, high: float, count: int, near: float) -> float:
    """A bound between ``low`` and ``high`` that ``count`` eigenvalues exceed, or more where several are ``near`` equal."""
    while high - low > near and len(matrix) - eigenvalues_below(matrix, low) != count:
        middle = (low + high) / 2
        if len(matrix) - eigenvalues_below(matrix, middle) >= count:
            low = middle
        else:
            high = middle
    return low


def leading_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a covariance, falling, and their eigenvectors; fewer if it has lower rank."""
    size, total = len(matrix), float(np.trace(matrix))
    floor = FLAT * total
    wanted = min(wanted, size - eigenvalues_below(matrix, floor)) if total > 0 else 0
    values, vectors, found = [np.empty(0)], [np.empty((size, 0))], 0
    high = min(total, np.abs(matrix).sum(axis=1).max()) * (1 + 1e-6)
    while found < wanted:
        low = bound_above(matrix, floor, high, min(wanted, found + HELD), floor)
        inner_values, inner_vectors = eigenpairs_between(matrix, low, high)
        values.append(inner_values[::-1])
        vectors.append(inner_vectors[:, ::-1])
        found, high = found + len(inner_values), low
    return np.concatenate(values)[:wanted], np.hstack(vectors)[:, :wanted]


def usable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """Keys and vectors of the rows that take part.

    Null vectors do not, nor those with entries that are null, not finite or beyond 2**40 in size, nor those of
    another length than most have (of equally common lengths, the greatest).
    """
    entries = F.col(vector).cast("array<double>")
    sound = rows.select(F.col(key).alias("key"), entries.alias("vector")).where(
        F.forall("vector", lambda entry: F.coalesce(F.abs(entry) < 2.0 ** 40, F.lit(False))) & (F.size("vector") > 0))
    usual = sound.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return sound.where(F.size("vector") == (usual["length"] if usual else 0))


def _whole_numbers(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch as rows of whole numbers."""
    entries = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
    return np.floor(entries.reshape(batch.num_rows, -1) * SCALE).astype(np.int64) + OFFSET


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """How many vectors there are, and the exact sum of each dimension."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sums = _whole_numbers(batch).sum(axis=0)
                yield pa.record_batch({"dimension": pa.array(range(len(sums)), pa.int32()), "total": pa.array(sums),
                                       "held": pa.array([batch.num_rows] * len(sums), pa.int64())})

    found = vectors.mapInArrow(add, "dimension int, total long, held long").groupBy("dimension").agg(
        F.sum("total").alias("total"), F.sum("held").alias("held")).orderBy("dimension").collect()
    return (found[0]["held"], np.array([row["total"] for row in found])) if found else (0, np.empty(0, np.int64))


def _products(vectors: DataFrame, shift: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """The sum over all vectors ``v`` of the products of every two entries of ``(v - shift) @ projection``.

    Tasks send one matrix each. Where shift and projection are whole numbers, so are the products, and their sum is the
    same in any order.
    """
    size = projection.shape[1]
    first, second = np.triu_indices(size)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                moved = (_whole_numbers(batch) - shift) @ projection
                total += moved.T @ moved
        yield pa.record_batch({"i": pa.array(first.astype(np.int32)), "j": pa.array(second.astype(np.int32)),
                               "total": pa.array(total[first, second])})

    products = np.zeros((size, size))
    for row in vectors.mapInArrow(multiply, "i int, j int, total double").groupBy("i", "j").agg(
            F.sum("total").alias("total")).collect():
        products[row["i"], row["j"]] = products[row["j"], row["i"]] = row["total"]
    return products


def whiten(rows: DataFrame, key: str, vector: str, components: int) -> DataFrame:
    """Every usable vector's coordinates on the leading ``components``, one row for each, scaled to unit variance.

    ``n`` is the number of vectors and ``deviation`` the exact sum of the squares of ``n`` times a vector less the sum of
    all, null if it exceeds a long. ``explained`` is the component's share of the variance, and ``identity_error`` the
    largest entry in which the covariance of the result differs from the identity. Components without variance are left
    out, so equal vectors give no rows, and neither does an empty table. Repeated rows count each time and are all
    returned. See ``usable_vectors`` for the rows that take part.
    """
    ship_functions()
    vectors = usable_vectors(rows, key, vector)
    n, sums = _sums(vectors)
    schema = StructType([StructField(key, rows.schema[key].dataType)]).add("component", "integer").add("n", "long").add(
        "deviation", "long").add("whitened", "double").add("explained", "double").add("identity_error", "double")
    if not n:
        return rows.sparkSession.createDataFrame([], schema)
    near_mean = sums // n
    rest = (sums - n * near_mean) / n
    covariance = _products(vectors, near_mean, np.eye(len(sums))) / n - np.outer(rest, rest)
    values, directions = leading_components(covariance, components)
    if not len(values):
        return rows.sparkSession.createDataFrame([], schema)
    mean, scaled = sums / n, directions / np.sqrt(values)
    error = float(np.abs(_products(vectors, mean, scaled) / n - np.eye(len(values))).max())
    explained = values / np.trace(covariance)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(values)
        for batch in batches:
            if batch.num_rows:
                numbers = _whole_numbers(batch)
                away = n * numbers - sums
                fits = (away.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
                deviation = pa.array((away ** 2).sum(axis=1), mask=~fits)
                each = np.repeat(np.arange(batch.num_rows), count)
                yield pa.record_batch([
                    batch.column("key").take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows)),
                    pa.array(np.full(len(each), n)), deviation.take(pa.array(each)), pa.array(((numbers - mean) @ scaled).ravel()),
                    pa.array(np.tile(explained, batch.num_rows)), pa.array(np.full(len(each), error))], names=schema.names)

    return vectors.mapInArrow(project, schema)
