"""Whitening vectors with exact arithmetic.

Components are rounded down to whole numbers, so the scatter matrix of the
distinct vectors is a matrix of integers, added up exactly in Spark. Its
characteristic polynomial is computed modulo many primes, one Spark row each, by
reduction to Hessenberg form, and put together by the Chinese remainder theorem.
All roots of that polynomial are real, so the signs of its coefficients after a
shift tell exactly how many roots lie beyond, which isolates each root to any
precision. An eigenvector then follows from a linear system that its root makes
singular.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal, localcontext
from itertools import accumulate, count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import materialize
from .topk import scaled

# Exact sums leave the tasks in digits of this many bits.
DIGIT = 30
# Bits after the point of a root, and decimal digits of the linear systems.
ROOT_BITS = 128
PRECISION = 100


class Whitening(NamedTuple):
    """``n`` vectors with the given sums per dimension, and their components as columns, by falling eigenvalue."""

    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray

    def apply(self, rows: np.ndarray) -> np.ndarray:
        mean = np.array([s / self.n for s in self.sums])
        return (rows - mean) @ self.components / np.sqrt(self.eigenvalues)

    def deviation(self, rows: np.ndarray) -> list[int | None]:
        """Squared distance from the mean times n squared; None beyond 64 bits."""
        top = max([int(np.abs(rows).max(initial=0)) * self.n, *map(abs, self.sums)])
        kind = np.int64 if 4 * top * top * len(self.sums) < 1 << 63 else object
        found = ((rows.astype(kind) * self.n - np.array(self.sums, kind)) ** 2).sum(axis=1)
        return [x if x < 1 << 63 else None for x in found.tolist()]


def _rows(column: pa.Array) -> np.ndarray:
    """Vectors of equal width as a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _gram(rows: np.ndarray) -> np.ndarray:
    """Sums of products of all pairs of columns, as Python's integers."""
    most = len(rows) * int(np.abs(rows).max(initial=0)) ** 2
    if most < 1 << 53:
        return (rows.astype(np.float64).T @ rows.astype(np.float64)).astype(np.int64).astype(object)
    return (rows.T @ rows if most < 1 << 63 else rows.astype(object).T @ rows.astype(object)).astype(object)


def exact_moments(vectors: DataFrame, width: int) -> np.ndarray:
    """Sums of products of all pairs of components, the last component being a constant 1."""
    upper = [(i, j) for i in range(width + 1) for j in range(i, width + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), object)
        for batch in batches:
            rows = _rows(batch.column(0))
            total += _gram(np.column_stack([rows, np.ones(len(rows), np.int64)]))
        digits = []
        for i, j in upper:
            sign, rest = (1, total[i, j]) if total[i, j] > 0 else (-1, -total[i, j])
            for place in range(math.ceil(rest.bit_length() / DIGIT)):
                digits.append((i, j, place, sign * (rest >> place * DIGIT & (1 << DIGIT) - 1)))
        if digits:
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*digits)], ["i", "j", "place", "digit"])

    sums = vectors.mapInArrow(run, "i long, j long, place long, digit long").groupBy("i", "j", "place").agg(F.sum("digit").alias("digit"))
    moments = np.zeros((width + 1, width + 1), object)
    for i, j, place, digit in sums.collect():
        moments[i, j] += digit << place * DIGIT
    return moments + np.triu(moments, 1).T


def primes_beyond(bound: int) -> list[int]:
    """Primes of 31 bits, from the largest, whose product exceeds ``bound``."""
    def is_prime(n: int) -> bool:
        # These four bases decide all numbers below 3 * 10^9.
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        return all(pow(b, odd, n) == 1 or any(pow(b, odd << k, n) == n - 1 for k in range(twos)) for b in (2, 3, 5, 7))

    found, product = [], 1
    for n in count((1 << 31) - 1, -2):
        if product > bound:
            return found
        if is_prime(n):
            found.append(n)
            product *= n


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo a prime of 31 bits, from the constant one."""
    h, size = (matrix % p).astype(np.int64), len(matrix)
    for k in range(1, size - 1):
        filled = np.flatnonzero(h[k:, k - 1])
        if not len(filled):
            continue
        swap = [k, k + filled[0]]
        h[swap] = h[swap[::-1]]
        h[:, swap] = h[:, swap[::-1]]
        factor = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - factor[:, None] * h[k]) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factor % p).sum(axis=1)) % p

    # Row k is the polynomial of the first k rows and columns.
    found = np.zeros((size + 1, size + 1), np.int64)
    found[0, 0] = 1
    for k in range(size):
        below = list(accumulate((int(h[i + 1, i]) for i in range(k - 1, -1, -1)), lambda a, b: a * b % p, initial=1))[::-1]
        weights = h[:k + 1, k] * np.array(below) % p
        found[k + 1, 1:] = found[k, :-1]
        found[k + 1] = (found[k + 1] - (weights[:, None] * found[:k + 1] % p).sum(axis=0)) % p
    return found[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, from the constant one, for a matrix without negative eigenvalues."""
    size = len(matrix)
    # The coefficients are largest when all eigenvalues are equal.
    primes = primes_beyond(2 * (int(matrix.trace()) // size + 2) ** size)
    sent = spark.sparkContext.broadcast(matrix)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(rest=[polynomial_modulo(sent.value, int(p)) for p in batch["prime"]])

    rests = spark.createDataFrame(pd.DataFrame({"prime": primes})).repartition(min(len(primes), spark.sparkContext.defaultParallelism)) \
        .mapInPandas(run, "prime long, rest array<long>").collect()
    product = math.prod(primes)
    total = [0] * (size + 1)
    for p, rest in rests:
        unit = product // p * pow(product // p, -1, p)
        total = [t + unit * r for t, r in zip(total, rest)]
    return [(t + product // 2) % product - product // 2 for t in total]


def roots_above(polynomial: list[int], a: int) -> int:
    """How many roots exceed ``a``, if all are real: the sign changes among the coefficients in x - a."""
    rest, signs = polynomial[::-1], []
    while rest:
        *rest, last = accumulate(rest, lambda value, c: value * a + c)
        if last:
            signs.append(last > 0)
    return sum(x != y for x, y in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], most: int) -> list[int]:
    """The largest roots above 0, repeated ones as often as they occur, in units of 2^-ROOT_BITS, rounded up."""
    size = len(polynomial) - 1
    fine = [c << ROOT_BITS * (size - k) for k, c in enumerate(polynomial)]
    top = -fine[-2] + 1
    positive, found = roots_above(fine, 0), []
    for k in range(1, min(most, positive) + 1):
        low, high, beyond_low, beyond_high = 0, top, positive, 0
        while high - low > 1:
            middle = (low + high) // 2
            if beyond_low - beyond_high > 1:
                beyond = roots_above(fine, middle)
            else:  # A single root is left, so the sign tells its side.
                value = 0
                for c in reversed(fine):
                    value = value * middle + c
                beyond = beyond_high if value == 0 or (value > 0) == (beyond_high % 2 == 0) else beyond_low
            if beyond >= k:
                low, beyond_low = middle, beyond
            else:
                high, beyond_high = middle, beyond
        found.append(high)
    return found


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solves a linear system of decimals, however close to singular it is."""
    rows, size = np.column_stack([matrix, right]), len(matrix)
    tiny = Decimal(10) ** -PRECISION * max(1, abs(matrix).max())
    for k in range(size):
        pivot = k + int(np.argmax(abs(rows[k:, k])))
        rows[[k, pivot]] = rows[[pivot, k]]
        rows[k, k] = rows[k, k] or tiny
        rows[k + 1:, k:] -= np.outer(rows[k + 1:, k] / rows[k, k], rows[k, k:])
    found = rows[:, -1]
    for k in reversed(range(size)):
        found[k] = found[k] / rows[k, k]
        found[:k] -= rows[:k, k] * found[k]
    return found


def eigenvectors(matrix: np.ndarray, roots: list[int]) -> np.ndarray:
    """Unit eigenvectors of a symmetric matrix of integers as columns, orthogonal also where roots repeat."""
    with localcontext(prec=PRECISION):
        found: list[np.ndarray] = []

        def normal(v: np.ndarray) -> np.ndarray:
            for other in found:
                v = v - other * (other @ v)
            return v / (v @ v).sqrt()

        exact, starts = np.vectorize(Decimal, otypes=[object])(matrix), np.random.default_rng(0).standard_normal((len(roots), len(matrix)))
        for root, start in zip(roots, starts):
            singular = exact - np.diag([Decimal(root) / (1 << ROOT_BITS)] * len(matrix))
            vector = normal(np.array([Decimal(x) for x in start]))
            for _ in range(2):
                vector = normal(_solve(singular, vector))
            found.append(vector)
        return np.array(found, np.float64).T


def fit(vectors: DataFrame, width: int, components: int) -> Whitening | None:
    """The whitening of distinct ``vector`` rows of whole numbers; None if they don't vary."""
    moments = exact_moments(vectors, width)
    n, sums = moments[-1, -1], moments[-1, :-1]
    scatter = n * moments[:-1, :-1] - np.outer(sums, sums)
    if not width or not scatter.any():
        return None
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), components)
    return Whitening(n, sums.tolist(), eigenvectors(scatter, roots), np.array([r / (n * n << ROOT_BITS) for r in roots]),
                     np.array([r / (int(scatter.trace()) << ROOT_BITS) for r in roots]))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    size = len(model.eigenvalues)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = model.apply(_rows(batch.column(0)))
            total += rows.T @ rows
        yield pa.record_batch([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "total"])

    found = np.zeros(size * size)
    for cell, total in vectors.mapInArrow(run, "cell long, total double").groupBy("cell").agg(F.sum("total")).collect():
        found[cell] = total / model.n
    return float(np.abs(found - np.eye(size).ravel()).max())


def whiten(vectors: DataFrame, components: int = 16, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component: ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    Vectors count in multiples of 1/``scale``, rounded down, and each distinct one
    counts once for the fit, ``n`` in all. Components are numbered from 1 by falling
    eigenvalue; those along which the vectors don't vary are left out, so one
    vector alone, or an empty table, gives no rows. ``deviation`` is the squared
    distance from the mean, times ``n`` squared, and NULL beyond 64 bits;
    ``explained`` is the component's share of the variance. Vectors that are NULL or
    hold a NULL or non-finite component take no part, nor do rows without an id;
    shorter vectors count as ending in zeros. Repeated rows are whitened each.

    The polynomial's cost grows with the fourth power of the width: seconds for 64
    components, and hours of one core, spread over the cluster, for 1000.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rounded = scaled(vectors, id_col, vector_col, scale)
    width = rounded.agg(F.max(F.size("vector"))).first()[0] or 0
    stored = materialize(rounded.select("vec_id", F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), width - F.size("vector"))).alias("vector")))
    distinct = materialize(stored.select("vector").distinct())
    model = fit(distinct, width, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    error, size = identity_error(distinct, model), len(model.eigenvalues)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _rows(batch.column(1))
            yield pa.RecordBatch.from_pandas(pd.DataFrame({
                "vec_id": np.repeat(batch.column(0).to_numpy(), size), "component": np.tile(np.arange(1, size + 1, dtype=np.int32), len(rows)),
                "n": model.n, "deviation": pd.array(model.deviation(rows), "Int64").repeat(size), "whitened": model.apply(rows).ravel(),
                "explained": np.tile(model.explained, len(rows)), "identity_error": error}), preserve_index=False)

    return stored.mapInArrow(run, schema)
