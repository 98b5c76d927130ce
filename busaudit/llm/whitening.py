"""Whiten embeddings along their leading principal components.

Entries are rounded to whole 256ths, so sums over any number of vectors are exact
and do not depend on how Spark splits the work. The covariance covers each
distinct vector once. Its leading eigenvalues are found by spectrum slicing: the
signs of the pivots of an LDL' factorisation of ``covariance - shift * identity``
count the eigenvalues above the shift, halving intervals until each holds one;
Rayleigh quotient iteration then converges inside the interval, and two more
counts certify the eigenvalue's number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from busaudit.llm.storage import written

#: Steps in one unit of an embedding entry.
SCALE = 256
#: Principal components that are kept.
COMPONENTS = 4
#: Scaled entries below this fit a long, and so do their differences.
TOO_LARGE = float(1 << 54)
#: Balance of single and double pivots that bounds the growth of rounding errors.
PIVOT_RATIO = (1 + 17**0.5) / 8
#: Largest whole number up to which all doubles are exact.
EXACT = 1 << 53


# --- eigenvalues ---------------------------------------------------------------------


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``.

    Factorises ``matrix - shift * identity`` as LDL' with single and double
    pivots; by Sylvester's law the pivots have the signs of the eigenvalues.
    """
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        beside = np.abs(np.triu(rest, 1))
        single = int(diagonal.argmax())
        pair = np.unravel_index(int(beside.argmax()), beside.shape)
        if diagonal[single] >= PIVOT_RATIO * beside[pair]:
            if not diagonal[single]:
                break
            chosen = [single]
            above += int(rest[single, single] > 0)
        else:
            # Such a pivot has one positive and one negative eigenvalue.
            chosen = list(pair)
            above += 1
        kept = np.delete(np.arange(len(rest)), chosen)
        columns = rest[np.ix_(kept, chosen)]
        rest = rest[np.ix_(kept, kept)] - columns @ np.linalg.solve(rest[np.ix_(chosen, chosen)], columns.T)
    return above


def _refined(matrix: np.ndarray, near: float, found: list[np.ndarray], within: float, steps: int = 12) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``near`` and its unit vector, orthogonal to those found.

    Two steps of inverse iteration at ``near`` give the direction; from there on
    the shift is the vector's own Rayleigh quotient.
    """
    size = len(matrix)
    basis = np.array(found).reshape(-1, size)
    vector = np.cos(np.arange(1, size + 1, dtype=float) ** 2)
    shift, best = near, (np.inf, near, vector)
    for step in range(steps):
        vector = vector - basis.T @ (basis @ vector)
        vector /= np.linalg.norm(vector)
        quotient = float(vector @ matrix @ vector)
        miss = float(np.linalg.norm(matrix @ vector - quotient * vector))
        if miss < best[0]:
            best = (miss, quotient, vector)
        elif step > 3 and best[0] <= within:
            break
        shift = near if step < 2 else quotient
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(size), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (shift + within) * np.eye(size), vector)
    return best[1:]


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance, falling, with unit vectors as rows.

    Eigenvalues that differ by rounding only have no order of their own; they get
    orthogonal vectors of their common space.
    """
    size = len(matrix)
    bound = float(np.abs(matrix).sum(axis=1).max())
    if not bound:
        return np.zeros(count), np.eye(size)[:count]
    blur = 8 * size * np.finfo(float).eps * bound
    values: list[float] = []
    vectors: list[np.ndarray] = []
    for number in range(1, count + 1):
        low, high = -bound, 2 * bound
        at_low, at_high = size, 0
        while True:
            if at_low == number and at_high == number - 1 or high - low <= blur:
                value, vector = _refined(matrix, (low + high) / 2, vectors, blur)
                certain = count_above(matrix, value - blur) >= number > count_above(matrix, value + blur)
                if certain or high - low <= blur:
                    break
            middle = (low + high) / 2
            above = count_above(matrix, middle)
            if above >= number:
                low, at_low = middle, above
            else:
                high, at_high = middle, above
        values.append(max(value, 0.0))
        vectors.append(vector * np.sign(vector[np.abs(vector).argmax()]))
    return np.array(values), np.array(vectors)


# --- exact sums ----------------------------------------------------------------------


def usable(vector: Column) -> Column:
    """Whether a vector has entries and all are finite and small enough for a long."""
    fits = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < TOO_LARGE, F.lit(False)))
    return F.coalesce(fits & (F.size(vector) > 0), F.lit(False))


def scaled(vector: Column) -> Column:
    """The vector's entries in whole 256ths, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE).cast("long"))


def _rows(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _largest(rows: np.ndarray) -> int:
    return max(abs(int(rows.max())), abs(int(rows.min()))) if rows.size else 0


def _safe(rows: np.ndarray, bound: int) -> np.ndarray:
    """The rows as they are, or as Python numbers where ``bound`` exceeds a long."""
    return rows if bound < 1 << 63 else rows.astype(object)


def _products(rows: np.ndarray) -> np.ndarray:
    """``rows' * rows`` in whole numbers, by floating point where that is exact."""
    if _largest(rows) ** 2 * len(rows) < EXACT:
        return (rows.astype(float).T @ rows.astype(float)).astype(np.int64).astype(object)
    return rows.astype(object).T @ rows.astype(object)


def _totals(rows: np.ndarray) -> np.ndarray:
    """The sum of each entry, then the number of rows, as one line."""
    sums = _safe(rows, _largest(rows) * len(rows)).sum(axis=0)
    return np.array([[*sums.tolist(), len(rows)]], object)


def _summed(fit: DataFrame, size: int, lines: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Add up a matrix of whole numbers over all vectors.

    ``lines`` gives the matrix of some vectors. Each task sends its sum line by
    line as decimal text and Spark adds equal lines, so what one task or the
    driver holds depends on the vectors' length, not on their number.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = lines(_rows(batch.column(0), size)).astype(object)
                total = part if total is None else total + part
        if total is not None:
            text = [" ".join(map(str, line)) for line in total]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(text)), pa.int32()), pa.array(text)], ["line", "sums"])

    def added(table: pa.Table) -> pa.Table:
        total = sum(np.array([int(v) for v in text.split()], object) for text in table["sums"].to_pylist())
        return pa.table({"line": table["line"][:1], "sums": [" ".join(map(str, total))]})

    sums = fit.mapInArrow(partial, "line int, sums string").groupBy("line").applyInArrow(added, "line int, sums string")
    return np.array([[int(v) for v in row.sums.split()] for row in sorted(sums.collect())], object)


# --- the operator --------------------------------------------------------------------


@dataclass(frozen=True)
class Whitening:
    """What is learned from all distinct vectors: their number ``n``, the sum of each
    entry, and the leading eigenvectors (rows) and eigenvalues of their covariance."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    values: np.ndarray
    #: The share of the whole variance that each component explains.
    explained: list[float | None]
    #: Largest difference between the whitened vectors' covariance and the identity.
    identity_error: float | None

    def apply(self, rows: np.ndarray) -> tuple[np.ndarray, list[int | None]]:
        """Whitened coordinates of scaled vectors and their squared deviation from the mean."""
        bound = self.n * _largest(rows) + _largest(self.sums)
        rows = _safe(rows, bound**2 * len(self.sums))
        apart = rows * self.n - self.sums.astype(rows.dtype)
        coordinates = (apart / self.n).astype(float) @ self.vectors.T
        with np.errstate(divide="ignore", invalid="ignore"):
            coordinates = np.where(self.values > 0, coordinates / np.sqrt(self.values), np.nan)
        return coordinates, [v if v < 1 << 63 else None for v in (apart * apart).sum(axis=1).tolist()]


def usual_length(vectors: DataFrame, column: str) -> int:
    """The length that most usable vectors have (of equally frequent ones the largest); 0 if there are none."""
    lengths = vectors.where(usable(F.col(column))).groupBy(F.size(column).alias("length")).count()
    first = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return first.length if first else 0


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening of a column of vectors; None if no vector is usable.

    Each distinct scaled vector counts once, however many rows repeat it.
    """
    size = usual_length(vectors, column)
    if not size:
        return None
    x = scaled(F.col(column))
    fit = written(vectors.where(usable(F.col(column)) & (F.size(column) == size)).select(x.alias("x")).distinct())
    counted = _summed(fit, size, _totals)[0]
    sums, n = counted[:-1], int(counted[-1])
    # Products are taken around the mean, rounded to a whole number; the
    # rest of the mean is taken out exactly.
    centre = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    products = _summed(fit, size, lambda rows: _products(rows - centre))
    rest = sums - n * centre.astype(object)
    covariance = ((n * products - np.outer(rest, rest)) / n**2).astype(float)
    values, directions = leading_eigenpairs(covariance, min(components, size))
    # An eigenvalue within rounding of zero stands for no variance at all.
    trace = float(np.trace(covariance))
    values = np.where(values > 8 * size * np.finfo(float).eps * trace, values, 0.0)
    explained = [float(v) / trace if trace else None for v in values]
    model = Whitening(n, sums, directions, values, explained, None)
    return Whitening(n, sums, directions, values, explained, _identity_error(fit, model, size))


def _identity_error(fit: DataFrame, model: Whitening, size: int) -> float | None:
    """Measure the covariance of the whitened vectors and compare it with the identity."""
    kept = np.flatnonzero(model.values > 0)
    if not len(kept):
        return None

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                y = model.apply(_rows(batch.column(0), size))[0][:, kept]
                # The first line holds sums, the others sums of products.
                table = np.vstack([y.sum(axis=0), y.T @ y])
                places = [pa.array(a.ravel(), pa.int32()) for a in np.indices(table.shape)]
                yield pa.RecordBatch.from_arrays([*places, pa.array(table.ravel())], ["i", "j", "part"])

    cells = fit.mapInArrow(partial, "i int, j int, part double").groupBy("i", "j").agg(F.sum("part").alias("part"))
    table = np.zeros((len(kept) + 1, len(kept)))
    for row in cells.collect():
        table[row.i, row.j] = row.part / model.n
    return float(np.abs(table[1:] - np.outer(table[0], table[0]) - np.eye(len(kept))).max())


def whitened(vectors: DataFrame, model: Whitening | None, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Each usable vector's ``key``, ``whitened`` coordinates and ``deviation``.

    Vectors that are null, empty, hold a null, infinite, undefined or huge entry, or
    are not as long as those learned from, are left out. A component without
    variance gives null; ``deviation`` is null where it exceeds a long. Repeated rows
    are each returned. Other columns of the input are not read.
    """
    size = len(model.sums) if model else 0
    rows = vectors.where(usable(F.col(column)) & (F.size(column) == size)).select(
        F.col(key), scaled(F.col(column)).alias("x")
    )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                coordinates, deviation = model.apply(_rows(batch.column(1), size))
                entries = pa.array(coordinates.ravel(), from_pandas=True)
                offsets = pa.array(np.arange(len(coordinates) + 1) * coordinates.shape[1], pa.int32())
                columns = [batch.column(0), pa.ListArray.from_arrays(offsets, entries), pa.array(deviation, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, [key, "whitened", "deviation"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInArrow(apply, f"`{key}` {kind}, whitened array<double>, deviation long")


def whitening_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per embedding and leading component, with the fit's size and quality."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    model = fit_whitening(vectors)
    explained = model.explained if model else []
    share = F.array(*[F.lit(v).cast("double") for v in explained]).cast("array<double>")
    return whitened(vectors, model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).cast("int").alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(share, F.col("place")).alias("explained"),
        F.lit(model.identity_error if model else None).cast("double").alias("identity_error"),
    )
