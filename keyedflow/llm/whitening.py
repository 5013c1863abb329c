"""Whitening embeddings along the leading directions of their spread.

Entries are rounded down to steps of 1/256, so equal vectors are equal whole
numbers ``x`` and each different vector counts once in the mean and the
covariance.  The leading eigenvalues of the covariance are found by spectrum
slicing: the signs of the pivots of an LDL' factorisation of ``V - s`` tell how
many eigenvalues lie below ``s``, which isolates the one with a given number;
Rayleigh quotient iteration then sharpens its eigenvector, and two more counts
certify that it has that number.

* Rows whose vector is null or has null or non-finite entries are left out.
* A vector shorter than the longest one counts as filled up with zeros.
* Repeated vectors each get their rows but count once in the fit.
* Equal eigenvalues get any orthonormal directions, the same for all rows.
* Directions without spread give no rows, so neither does an empty table or
  one with a single different vector.
* Columns other than the id and the vector are ignored.

Only sums over dimensions and pairs of dimensions reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.tables import kept, read

STEPS_PER_UNIT = 256
COMPONENTS = 4
EPS = float(np.finfo(float).eps)
LONG = 2.0 ** 63


def count_below(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues of a symmetric matrix below ``shift``.

    It is the number of negative pivots of LDL' with complete pivoting; a pair
    of rows taken as one 2 x 2 pivot always has one eigenvalue of each sign.
    """
    rest = matrix - shift * np.eye(len(matrix))
    below = 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        p = int(diagonal.argmax())
        off = np.abs(rest - np.diag(np.diag(rest)))
        largest = off.max()
        if max(diagonal[p], largest) == 0:
            break
        if diagonal[p] >= 0.64 * largest:
            below += rest[p, p] < 0
            others = np.arange(len(rest)) != p
            column = rest[others, p]
            rest = rest[np.ix_(others, others)] - np.outer(column, column / rest[p, p])
        else:
            pair = np.unravel_index(int(off.argmax()), off.shape)
            below += 1
            others = ~np.isin(np.arange(len(rest)), pair)
            columns = rest[np.ix_(others, pair)]
            rest = rest[np.ix_(others, others)] - columns @ np.linalg.solve(rest[np.ix_(pair, pair)], columns.T)
    return below


def _sharpen(matrix: np.ndarray, start: float, known: np.ndarray, scale: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from a shift, at right angles to the ``known`` vectors."""
    size = len(matrix)

    def unit(vector: np.ndarray) -> np.ndarray:
        for _ in range(2):
            vector = vector - known.T @ (known @ vector)
        return vector / np.linalg.norm(vector)

    vector = unit(np.random.default_rng(size).normal(size=size))
    shift, best = start, (np.inf, start, vector)
    for turn in range(12):
        try:
            vector = unit(np.linalg.solve(matrix - shift * np.eye(size), vector))
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            shift += EPS * scale
            continue
        value = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - value * vector))
        if error < best[0]:
            best = (error, value, vector)
        elif turn > 3:
            break
        if turn:  # the first solve only turns the random start towards the shift
            shift = value
    return best[1], best[2]


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues above rounding errors, falling, and their unit eigenvectors as rows."""
    size = len(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0.0))  # no eigenvalue is larger
    values, vectors = np.zeros(0), np.zeros((0, size))
    floor = size * EPS * scale
    for number in range(1, min(most, size) + 1):
        low, high = floor, scale * (1 + 4 * EPS)
        if scale == 0 or size - count_below(matrix, floor) < number:
            break
        wanted = 0.05
        while True:
            while high - low > max(wanted * high, 8 * EPS * scale):
                middle = (low + high) / 2
                if size - count_below(matrix, middle) >= number:
                    low = middle
                else:
                    high = middle
            value, vector = _sharpen(matrix, (low + high) / 2, vectors, scale)
            margin = 64 * EPS * scale
            certain = (size - count_below(matrix, value - margin) >= number
                       > size - count_below(matrix, value + margin))
            if certain or high - low <= 8 * EPS * scale:
                break
            wanted /= 64
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors


def steps(vector: str) -> Column:
    """Entries as whole numbers of steps; null for vectors that are left out."""
    entries = F.transform(F.col(f"`{vector}`"), lambda c: c.cast("double"))
    broken = F.exists(entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(~broken, F.transform(entries, lambda c: F.floor(c * STEPS_PER_UNIT)))


def matrix_of(column: pa.Array, size: int) -> np.ndarray:
    """A list column as rows of ``size`` whole numbers, filled up with zeros."""
    lengths = np.diff(np.asarray(column.offsets))
    out = np.zeros((len(lengths), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def sums_over(table: DataFrame, size: int, part) -> np.ndarray:
    """Sum over all vectors ``x`` of the matrices that ``part`` gives for batches of them."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, len(batch), 4096):
                here = part(matrix_of(batch.column(0).slice(start, 4096), size))
                total = here if total is None else total + here
        if total is not None:
            rows, columns = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_pydict({"i": pa.array(rows), "j": pa.array(columns),
                                              "v": pa.array(total.reshape(-1))})

    kind = "long" if part(np.zeros((1, size), np.int64)).dtype == np.int64 else "double"
    found = (table.select("x").mapInArrow(add, f"i long, j long, v {kind}")
             .groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas())
    out = np.zeros(part(np.zeros((1, size), np.int64)).shape, np.int64 if kind == "long" else float)
    out[found["i"], found["j"]] = found["v"]
    return out


@dataclass
class Whitening:
    """Mean, directions and spread of a fit list, and how well they whiten it."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Coordinates of vectors along the directions, each with variance 1 over the fit list."""
        return (x - self.sums / self.n) @ self.vectors.T / np.sqrt(self.values)

    def deviation(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distance from the mean times n squared, and whether it fits a long.

        Whole numbers wrap round alike, so the sum is exact whenever it fits.
        """
        with np.errstate(over="ignore"):
            exact = ((self.n * x - self.sums) ** 2).sum(axis=1)
        return exact, ((self.n * x.astype(float) - self.sums) ** 2).sum(axis=1) < LONG * (1 - 1e-9)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the column ``x`` of a table, each different vector once; None without spread."""
    size = vectors.agg(F.max(F.size("x"))).first()[0]
    if not size:
        return None
    filled = F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("x")))
    distinct = kept(vectors.select(filled.alias("x")).distinct(), "vectors")
    n = distinct.count()
    sums = sums_over(distinct, size, lambda x: x.sum(axis=0, keepdims=True))[0]
    mean = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    covariance = sums_over(distinct, size, products) / n
    values, directions = leading_eigenpairs((covariance + covariance.T) / 2, components)
    if not len(values):
        return None
    fitted = Whitening(n, sums, values, directions, values / np.trace(covariance))

    def moments(x: np.ndarray) -> np.ndarray:
        found = fitted.apply(x)
        return np.vstack([found.T @ found, found.sum(axis=0)])

    total = sums_over(distinct, size, moments) / n
    spread = total[:-1] - np.outer(total[-1], total[-1])
    fitted.identity_error = float(np.abs(spread - np.eye(len(values))).max())
    return fitted


WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


def whitened(embeddings: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per vector and leading component, with the vector's whitened coordinate.

    ``deviation`` is null where it doesn't fit a long.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), steps(vector).alias("x")
                             ).filter("x is not null")
    fitted = fit_whitening(rows, components)
    if fitted is None:
        return embeddings.sparkSession.createDataFrame([], WHITENED)
    count = len(fitted.values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix_of(batch.column("x"), len(fitted.sums))
            deviation, fits = fitted.deviation(x)
            ids = np.repeat(np.arange(len(batch)), count)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").take(pa.array(ids)),
                "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch))),
                "n": pa.array(np.full(len(ids), fitted.n)),
                "deviation": pa.array(deviation[ids], mask=~fits[ids]),
                "whitened": pa.array(fitted.apply(x).reshape(-1)),
                "explained": pa.array(np.tile(fitted.explained, len(batch))),
                "identity_error": pa.array(np.full(len(ids), fitted.identity_error))})

    return rows.mapInArrow(project, WHITENED)


def whitened_embeddings_query(spark: SparkSession, tables: str) -> DataFrame:
    """All embeddings along the four leading directions of their spread."""
    return whitened(read(spark, tables, "embeddings"))
