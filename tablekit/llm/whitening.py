"""Whitening of embedding vectors on exactly computed principal components.

Vectors are rounded down to integers, so their scatter matrix is exact whatever the order
in which tasks add it up. Its characteristic polynomial is found modulo many primes, one
task for some of them each, from an upper Hessenberg form, and put together by Chinese
remaindering. All its roots are real, so counting sign changes tells how many lie above a
bound; halving the bounds encloses each wanted eigenvalue. The components are then the
null spaces of the shifted matrix, by inverse iteration in long decimals.

Only the scatter matrix, whose size is that of a vector squared, reaches the driver.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import isqrt, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.shared import stored
from tablekit.sources.tables import read_input

SCALE = 256  # integers are the rounded-down multiples of 1/SCALE
ROOT_BITS = 96  # binary places to which eigenvalues of the integer scatter are enclosed
DIGITS = 90  # decimal digits of the inverse iteration, besides those of the matrix
SUMS = "i int, j int, value decimal(38,0)"


@dataclass(frozen=True)
class Whitening:
    """Components (as rows) of ``rows`` distinct integer vectors with the given ``sums``."""

    rows: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def integer_vectors(df: DataFrame, column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """Rows of ``df`` whose vector can be used, with its integers as ``x``.

    A null or empty vector and one that holds a null or a number that is not finite is left
    out, and so are vectors of another length than most have (of the larger if two are as
    common). A column named ``x`` gives way.
    """
    numbers = F.col(column).cast("array<double>")
    usable = (F.size(numbers) > 0) & F.forall(numbers, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    found = df.where(usable)
    lengths = found.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1)
    size = lengths.select("size").scalar()
    return found.where(F.size(column) == size).withColumn("x", F.transform(numbers, lambda c: F.floor(c * scale)))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of vectors of one length as a matrix, a vector in each row."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _exact_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` as Python integers."""
    largest = max(int(x.max()), -int(x.min()))
    if largest ** 2 * len(x) < 1 << 53:  # then doubles hold every sum exactly
        return (x.T.astype(np.float64) @ x.astype(np.float64)).astype(np.int64).astype(object)
    whole = x.astype(object)
    return whole.T @ whole


def _scatter_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's sums of products (i >= j), of entries (j = -1) and its rows (i = j = -1)."""
    products = sums = 0
    rows = 0
    for batch in batches:
        if batch.num_rows:
            x = _matrix(batch.column(0))
            products, sums, rows = products + _exact_products(x), sums + x.astype(object).sum(axis=0), rows + len(x)
    if rows:
        i, j = np.tril_indices(len(sums))
        values = [*products[i, j], *sums, rows]
        numbers = np.arange(len(sums))
        yield pa.record_batch([pa.array(np.concatenate([i, numbers, [-1]]), pa.int32()),
                               pa.array(np.concatenate([j, np.full(len(sums) + 1, -1)]), pa.int32()),
                               pa.array(map(decimal.Decimal, values), pa.decimal128(38, 0))], ["i", "j", "value"])


def primes_below(bound: int) -> Iterator[int]:
    """Primes below ``bound`` (at most 2^32), largest first."""
    for n in range(bound - 1 - bound % 2, 2, -2):
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        # These three bases settle every number below 4,759,123,141.
        if all(n == a or pow(a, odd, n) == 1 or any(pow(a, odd << k, n) == n - 1 for k in range(twos)) for a in (2, 7, 61)):
            yield n


def characteristic_residues(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients, constant first, of det(xI - matrix) modulo the prime ``p`` < 2^31."""
    h = (matrix % p).astype(np.int64)
    size = len(h)
    for k in range(size - 2):  # clear column k below its subdiagonal by a similarity
        below = np.flatnonzero(h[k + 1:, k])
        if not len(below):
            continue
        if below[0]:
            swap = [k + 1 + below[0], k + 1]
            h[swap[::-1]] = h[swap]
            h[:, swap[::-1]] = h[:, swap]
        factors = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factors[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factors % p).sum(axis=1)) % p
    leading = np.zeros((size + 1, size + 1), dtype=np.int64)  # polynomial of each leading block
    leading[0, 0] = 1
    for k in range(size):
        leading[k + 1, 1:] = leading[k, :-1]
        leading[k + 1] = (leading[k + 1] - h[k, k] * leading[k]) % p
        below = 1
        for i in range(k - 1, -1, -1):
            below = below * int(h[i + 1, i]) % p
            leading[k + 1] = (leading[k + 1] - (below * int(h[i, k]) % p) * leading[i]) % p
    return leading[size].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, constant first, of det(xI - matrix) for a positive semidefinite
    matrix of integers. Tasks share the primes between them."""
    trace = int(matrix.trace())
    # The coefficients are sums of products of eigenvalues, so (1 + trace / size)^size bounds them.
    bits = len(matrix) * log2(1 + trace / len(matrix)) + 2
    source = primes_below(1 << 31)
    primes = [next(source) for _ in range(int(bits / 30.9) + 1)]

    def residues(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = [primes[i] for i in batch.column(0).to_pylist()]
            yield pa.record_batch([pa.array(chosen, pa.int64()),
                                   pa.array([characteristic_residues(matrix, p) for p in chosen], pa.list_(pa.int64()))],
                                  ["prime", "coefficients"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    found = spark.range(0, len(primes), 1, tasks).mapInArrow(residues, "prime long, coefficients array<long>").collect()
    modulus = 1
    for row in found:
        modulus *= row.prime
    shares = [(modulus // row.prime) * pow(modulus // row.prime, -1, row.prime) for row in found]
    totals = [sum(s * c for s, c in zip(shares, column)) % modulus for column in zip(*(row.coefficients for row in found))]
    return [t - modulus if 2 * t > modulus else t for t in totals]


def largest_roots(polynomial: list[int], count: int, bits: int = ROOT_BITS) -> list[int]:
    """The ``count`` largest roots, each as often as it occurs, in units of 2^-bits and
    rounded up, of a monic polynomial whose roots are all real and not negative."""
    degree = len(polynomial) - 1
    scaled = [c << bits * (degree - i) for i, c in enumerate(polynomial)]

    @lru_cache(maxsize=None)
    def above(bound: int) -> int:
        """Number of roots above ``bound``: the sign changes once it is moved to zero."""
        moved = list(scaled)
        for first in range(degree):
            for i in range(degree - 1, first - 1, -1):
                moved[i] += bound * moved[i + 1]
        signs = [c > 0 for c in moved if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    roots = []
    for place in range(min(count, degree)):
        low, high = -1, -scaled[-2]  # the sum of all roots
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if above(middle) <= place else (middle, high)
        roots.append(high)
    return roots


def null_vectors(matrix: np.ndarray, roots: list[int], bits: int = ROOT_BITS) -> np.ndarray:
    """A unit eigenvector of the symmetric integer ``matrix`` for each eigenvalue, at right
    angles to those before it, also where an eigenvalue occurs more than once."""
    size = len(matrix)
    number = decimal.Decimal
    with decimal.localcontext() as context:
        context.prec = DIGITS + 2 * len(str(matrix.trace()))
        whole = np.array([[number(int(c)) for c in row] for row in matrix], dtype=object)
        found: list[np.ndarray] = []
        for place, root in enumerate(roots):
            shifted = whole.copy()
            shifted[np.arange(size), np.arange(size)] -= number(root) / number(1 << bits)
            vector = np.array([number((7 * i * i + 3 * i + 11 * place) % 101 + 1) for i in range(size)], dtype=object)
            for _ in range(3):
                vector = _solved(shifted, vector)
                for other in found:
                    vector = vector - other * (vector @ other)
                vector = vector / (vector @ vector).sqrt()
            found.append(vector)
        return np.array(found, dtype=np.float64).reshape(-1, size)


def _solved(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solution of a nearly singular system; a pivot of zero counts as a tiny one."""
    rows = np.column_stack([matrix, right])
    tiny = decimal.Decimal(10) ** -(decimal.getcontext().prec // 2)
    for k in range(len(matrix)):
        pivot = k + int(np.argmax(np.abs(rows[k:, k])))
        rows[[k, pivot]] = rows[[pivot, k]]
        rows[k, k] = rows[k, k] or tiny
        rows[k + 1:, k:] = rows[k + 1:, k:] - np.outer(rows[k + 1:, k] / rows[k, k], rows[k, k:])
    result = rows[:, -1].copy()
    for k in range(len(matrix) - 1, -1, -1):
        result[k] = (result[k] - rows[k, k + 1:-1] @ result[k + 1:]) / rows[k, k]
    return result


def fit(vectors: DataFrame, components: int = 4) -> Whitening:
    """Mean and leading components of ``vectors``, one column of integer vectors of equal
    length. Directions without variance are no components, so fewer may be found; without
    rows there are none."""
    totals = (vectors.mapInArrow(_scatter_sums, SUMS).groupBy("i", "j").agg(F.sum("value").alias("value"))).collect()
    values = {(r.i, r.j): int(r.value) for r in totals}
    rows = values.pop((-1, -1), 0)
    sums = tuple(values[i, -1] for i in range(sum(j == -1 for _, j in values)))
    size = len(sums)
    scatter = np.zeros((size, size), dtype=object)  # rows^2 times the covariance
    for i in range(size):
        for j in range(i + 1):
            scatter[i, j] = scatter[j, i] = rows * values[i, j] - sums[i] * sums[j]
    trace = int(scatter.trace()) if size else 0
    if not trace:
        return Whitening(rows, sums, np.zeros((0, size)), np.zeros(0), np.zeros(0))
    roots = [r for r in largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), components) if r]
    units = 1 << ROOT_BITS
    return Whitening(rows, sums, null_vectors(scatter, roots), np.array([r / (units * rows ** 2) for r in roots]),
                     np.array([r / (units * trace) for r in roots]))


def _centred(x: np.ndarray, model: Whitening) -> np.ndarray:
    """``rows * x - sums``, exactly."""
    largest = max(int(x.max(initial=0)), -int(x.min(initial=0)))
    fits = model.rows * largest + max(map(abs, model.sums)) < isqrt((1 << 63) // len(model.sums))
    kind = np.int64 if fits else object
    return x.astype(kind) * model.rows - np.array(model.sums, dtype=kind)


def _projected(centred: np.ndarray, model: Whitening) -> np.ndarray:
    return centred.astype(np.float64) / model.rows @ model.components.T / np.sqrt(model.variances)


def whitened(x: Column | str, model: Whitening) -> Column:
    """For a column of integer vectors: ``values``, its coordinates on the components, each
    of unit variance, and ``deviation``, the exact sum of squares of ``rows * x - sums``."""
    kind = pa.struct([("values", pa.list_(pa.float64())), ("deviation", pa.decimal128(38, 0))])

    @F.arrow_udf("struct<values: array<double>, deviation: decimal(38,0)>")
    def convert(column: pa.Array) -> pa.Array:
        if not len(column):
            return pa.array([], kind)
        centred = _centred(_matrix(column), model)
        values = _projected(centred, model)
        bounds = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
        deviations = pa.array(map(decimal.Decimal, (centred ** 2).sum(axis=1).tolist()), pa.decimal128(38, 0))
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(bounds, values.ravel()), deviations], fields=list(kind))

    return convert(x)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest absolute entry of the covariance of the whitened ``vectors`` less the
    identity, measured on all of them."""
    size = len(model.components)

    def moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            if batch.num_rows:
                values = _projected(_centred(_matrix(batch.column(0)), model), model)
                values = np.column_stack([values, np.ones(len(values))])
                total += values.T @ values
        i, j = np.indices(total.shape)
        yield pa.record_batch([pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()), pa.array(total.ravel())],
                              ["i", "j", "value"])

    total = np.zeros((size + 1, size + 1))
    for r in vectors.mapInArrow(moments, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).collect():
        total[r.i, r.j] = r.value / model.rows
    return float(np.abs(total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1]) - np.eye(size)).max(initial=0.0))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates of every vector on the four leading components of all distinct ones."""
    vectors = integer_vectors(read_input(spark, root, "embeddings", ["vec_id", "embedding"])).select("vec_id", "x")
    distinct = stored(vectors.select("x").distinct(), "distinct-vectors")
    model = fit(distinct)
    error = identity_error(distinct, model)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    each = vectors.select("vec_id", whitened("x", model).alias("w")).select(
        "vec_id", "w.deviation", F.posexplode("w.values").alias("at", "whitened"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"),
                       F.col("deviation").cast("long").alias("deviation"), "whitened",
                       F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
