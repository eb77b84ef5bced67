"""Whiten embedding vectors with components that are exact to double precision, however close their variances lie.

Vectors become integers on a fixed grid, so counts, sums and the scatter matrix are exact sums that Spark adds up in any
order. From the scatter matrix on, everything rests on its characteristic polynomial:

1. Modulo many primes, each in a row of its own, the matrix is brought to Hessenberg form, which gives the polynomial
   there. Chinese remaindering joins the parts to the exact integer coefficients.
2. All roots are real, so the sign changes of the coefficients, once the polynomial is shifted to a point, count
   exactly the roots above that point (rule of signs). Bisection isolates each root to ``BITS`` bits.
3. Inverse iteration in long decimals finds the null space that belongs to each root, and in it the component.

The driver holds only the scatter matrix and the polynomial, whose sizes depend on the vectors' length alone. The work on
them grows with about the fourth power of that length, which suits some hundred dimensions.
"""

from __future__ import annotations

import decimal
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm.columns import column, map_batches

#: Grid steps in a vector's unit of length, and bits to which roots are isolated.
GRID, BITS = 64, 128
#: Digits of the decimals in which null spaces are found: enough for ``BITS`` bits and the same again.
_DIGITS = 80
#: Integers below this bound are exact as doubles.
_EXACT = 1 << 53


@dataclass
class Whitening:
    """``count`` vectors with the exact ``sums`` of their grid entries; ``components`` (one a column) and variances."""

    count: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    trace: float

    @property
    def explained(self) -> list[float | None]:
        """Each component's share of the whole variance; None if all vectors are equal."""
        return [float(v) / self.trace if self.trace else None for v in self.variances]


def usable(vector: Column) -> Column:
    """Whether a vector is there and has only finite entries."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf))
    return F.coalesce(vector.isNotNull() & F.forall(vector, number), F.lit(False))


def on_grid(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors of ``size`` entries as rows of whole grid steps."""
    entries = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(GRID * entries).astype(np.int64).reshape(len(vectors), size)


def _scatter(vectors: DataFrame, size: int, largest: int) -> tuple[int, list[int], list[list[int]]]:
    """Count, sums and sums of products of the grid entries, all exact."""
    cells = [(i, j) for i in range(size + 1) for j in range(i, size + 1)]
    rows_at_once = _EXACT // max(1, largest) ** 2

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            grid = on_grid(batch["vector"], size)
            own = np.hstack([np.ones((len(grid), 1), np.int64), grid])
            own = own.astype(np.float64) if rows_at_once else own.astype(object)
            for at in range(0, len(own), rows_at_once or len(own)):
                part = own[at : at + (rows_at_once or len(own))]
                products = part.T @ part
                total += products.astype(np.int64).astype(object) if rows_at_once else products
        values = [decimal.Decimal(total[cell]) for cell in cells]
        yield pa.record_batch([pa.array(range(len(cells)), pa.int32()), pa.array(values, pa.decimal128(28, 0))], names=["cell", "value"])

    parts = vectors.mapInArrow(add_up, "cell int, value decimal(28,0)").groupBy("cell").agg(F.sum("value").alias("value"))
    found = {cells[row.cell]: int(row.value) for row in parts.collect()}
    whole = [[found[min(i, j), max(i, j)] for j in range(size + 1)] for i in range(size + 1)]
    return whole[0][0], whole[0][1:], [row[1:] for row in whole[1:]]


def is_prime(n: int) -> bool:
    """Miller-Rabin with bases that decide every odd number from 63 to 2**32."""
    twos = (n - 1 & 1 - n).bit_length() - 1
    for base in (2, 7, 61):
        x = pow(base, n - 1 >> twos, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes(above: int) -> list[int]:
    """The largest primes under 2**31, as many as have a product larger than ``above``."""
    out, product, n = [], 1, (1 << 31) - 1
    while product <= above:
        if is_prime(n):
            out.append(n)
            product *= n
        n -= 2
    return out


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of det(x - matrix) modulo ``p``, lowest first."""
    h, size = matrix.copy(), len(matrix)
    for k in range(1, size - 1):
        pivots = np.flatnonzero(h[k:, k - 1])
        if not len(pivots):
            continue
        at = k + pivots[0]
        h[[k, at]] = h[[at, k]]
        h[:, [k, at]] = h[:, [at, k]]
        factors = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - factors[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factors % p).sum(1)) % p
    leading = np.zeros((size + 1, size + 1), np.int64)  # row k: the polynomial of the first k rows and columns
    leading[0, 0] = 1
    for k in range(size):
        # Each earlier polynomial counts by its entry in column k times the entries below the diagonal in between.
        below = [1, *accumulate((int(h[i, i - 1]) for i in range(k, 0, -1)), lambda a, b: a * b % p)][::-1]
        weights = h[: k + 1, k] * np.array(below) % p
        leading[k + 1, 1:] = leading[k, :-1]
        leading[k + 1] = (leading[k + 1] - (weights[:, None] * leading[: k + 1] % p).sum(0)) % p
    return leading[size].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """The exact coefficients of det(x - matrix), lowest first, for a symmetric matrix without negative eigenvalues."""
    size = len(matrix)
    mean = -(-sum(matrix[k][k] for k in range(size)) // size)
    # Up to sign, a coefficient is a sum of products of k eigenvalues, at most that of k equal ones.
    moduli = primes(max(math.comb(size, k) * mean**k for k in range(size + 1)))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact = np.array(matrix, object)
        for batch in batches:
            found = [polynomial_modulo((exact % p).astype(np.int64), p) for p in batch["p"].to_pylist()]
            yield pa.record_batch([batch["p"], pa.array(found, pa.list_(pa.int64()))], names=["p", "residues"])

    rows = spark.createDataFrame([(p,) for p in moduli], "p long").mapInArrow(work, "p long, residues array<long>").collect()
    product, out = math.prod(moduli), [0] * (size + 1)
    for row in rows:
        rest = product // row.p
        unit = rest * pow(rest, -1, row.p)
        out = [a + unit * r for a, r in zip(out, row.residues, strict=True)]
    return [(-1) ** (size - k) * ((-1) ** (size - k) * a % product) for k, a in enumerate(out)]


def roots_above(coefficients: list[int], point: int) -> int:
    """How many roots lie above ``point`` (0 or more), counted with their multiplicity, if all roots are real."""
    powers = accumulate([1] + [max(point, 1)] * (len(coefficients) - 1), lambda a, b: a * b)
    row = [a * b for a, b in zip(coefficients, powers, strict=True)][::-1]
    if point:
        shifted = []
        while row:
            row = list(accumulate(row))
            shifted.append(row.pop())
        row = shifted
    signs = [a > 0 for a in row if a]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def isolated_root(coefficients: list[int], rank: int) -> tuple[int, int, int]:
    """The root with the given rank (1: largest) as the least whole number not below it; roots above that number, and
    roots up to 1 below it."""
    low, high = -1, 1
    while roots_above(coefficients, high) >= rank:
        low, high = high, 2 * high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if roots_above(coefficients, middle) >= rank else (low, middle)
    above = roots_above(coefficients, high)
    return high, above, (roots_above(coefficients, low) if low >= 0 else len(coefficients) - 1) - above


def null_space(matrix: list[list[int]], root: decimal.Decimal, many: int) -> np.ndarray:
    """``many`` orthonormal columns that ``matrix - root`` sends to almost nothing, by inverse iteration."""
    size = len(matrix)
    with decimal.localcontext(prec=_DIGITS):
        start = np.random.default_rng(size).integers(1, 1000, (size, many))
        left = np.array([[decimal.Decimal(x) for x in row] for row in matrix], object)
        left[np.diag_indices(size)] -= root
        right = np.array([[decimal.Decimal(int(x)) for x in row] for row in start], object)
        both = np.hstack([left, right])
        for k in range(size):
            at = k + max(range(size - k), key=lambda i: abs(both[k + i, k]))
            both[[k, at]] = both[[at, k]]
            both[k, k] = both[k, k] or decimal.Decimal(10) ** -_DIGITS
            both[k + 1 :, k:] -= (both[k + 1 :, k] / both[k, k])[:, None] * both[k, k:]
        found = both[:, size:]
        for k in range(size - 1, -1, -1):
            found[k] = (found[k] - both[k, k + 1 : size] @ found[k + 1 :]) / both[k, k] if k + 1 < size else found[k] / both[k, k]
        scale = [max(abs(x) for x in found[:, c]) for c in range(many)]
        return np.linalg.qr((found / np.array(scale, object)).astype(np.float64))[0]


def components(spark: SparkSession, matrix: list[list[int]], most: int) -> tuple[np.ndarray, list[decimal.Decimal]]:
    """Unit eigenvectors (one a column) and eigenvalues of a symmetric integer matrix without negative eigenvalues."""
    size = len(matrix)
    plain = characteristic_polynomial(spark, matrix)
    shift = max(0, BITS - sum(matrix[k][k] for k in range(size)).bit_length())
    finer = [a << shift * (size - k) for k, a in enumerate(plain)]  # the same roots in steps of 2**-shift

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rank in batch["rank"].to_pylist():
                step, above, many = isolated_root(finer, rank)
                with decimal.localcontext(prec=_DIGITS):
                    # A rational eigenvalue is a whole number, so half a step beside the root none is hit.
                    near = (decimal.Decimal(step) - decimal.Decimal("0.5")) / (1 << shift)
                    own = null_space(matrix, near, many)[:, rank - above - 1]
                    value = str(decimal.Decimal(step) / (1 << shift))
                yield pa.record_batch([pa.array([rank], pa.int32()), pa.array([value]), pa.array([own.tolist()])], names=["rank", "value", "entries"])

    ranks = spark.createDataFrame([(k,) for k in range(1, min(most, size) + 1)], "rank int")
    rows = ranks.repartition(min(most, size), "rank").mapInArrow(work, "rank int, value string, entries array<double>").collect()
    rows.sort(key=lambda row: row.rank)
    return np.array([row.entries for row in rows]).T, [decimal.Decimal(row.value) for row in rows]


def fit(vectors: DataFrame, most: int = 32, vector_column: str = "embedding") -> Whitening | None:
    """Learn the whitening of all usable vectors; None if there are none."""
    vector = column(vector_column)
    rows = vectors.where(usable(vector)).select(vector.cast("array<double>").alias("vector"))
    sizes = rows.select(F.size("vector").alias("size"), F.array_max(F.transform("vector", F.abs)).alias("largest"))
    seen = sizes.agg(F.min("size").alias("least"), F.max("size").alias("size"), F.max("largest").alias("largest")).first()
    if seen.size is None:
        return None
    if seen.least != seen.size or not seen.size:
        raise ValueError(f"vectors must have one length of at least 1, but have from {seen.least} to {seen.size} entries")
    count, sums, products = _scatter(rows, seen.size, math.floor(GRID * seen.largest) + 1)
    scatter = [[count * products[i][j] - sums[i] * sums[j] for j in range(seen.size)] for i in range(seen.size)]
    own, values = components(vectors.sparkSession, scatter, most)
    variances = np.array([float(value / count**2) for value in values])
    return Whitening(count, sums, own, variances, sum(scatter[k][k] for k in range(seen.size)) / count**2)


def whiten(vectors: DataFrame, model: Whitening | None, vector_column: str = "embedding") -> DataFrame:
    """Add ``whitened`` (the vector's coordinates, each of variance 1 and uncorrelated) and ``deviation`` to usable rows.

    ``deviation`` is the exact sum of squares of count * entry - sum; one beyond 64 bits stops the run with an error. Rows
    without a usable vector go; repeated rows stay. A component without variance has null coordinates. Both columns replace
    any of the same names. Without a model (no usable vector) no rows are left.
    """
    vectors = vectors.drop("whitened", "deviation")
    names = [column(c) for c in vectors.columns]
    out = T.StructType([*vectors.schema.fields, T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.LongType())])
    if model is None:
        return vectors.sparkSession.createDataFrame([], out)
    count, sums = model.count, np.array(model.sums, object)
    known = model.variances > 0
    project = model.components[:, known] / np.sqrt(model.variances[known])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid = on_grid(batch["__vector"], len(sums))
            largest = count * int(np.abs(grid).max(initial=0)) + max(map(abs, model.sums))
            small = len(sums) * largest**2 < 1 << 63
            away = count * grid - sums.astype(np.int64) if small else count * grid.astype(object) - sums
            white = np.full((len(grid), len(known)), np.nan)
            white[:, known] = (away / count).astype(np.float64) @ project
            entries = pa.array(white.ravel(), from_pandas=True)
            ends = pa.array(np.arange(len(grid) + 1) * len(known), pa.int32())
            deviation = pa.array((away * away).sum(1), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.ListArray.from_arrays(ends, entries), deviation], names=out.names)

    vector = column(vector_column)
    rows = vectors.where(usable(vector)).select(*names, vector.cast("array<double>").alias("__vector"))
    return map_batches(rows, work, out)


def identity_error(whitened: DataFrame) -> float | None:
    """The largest absolute entry of the whitened rows' covariance minus the identity, measured on all of them."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                rows = np.array(batch["whitened"].to_pylist(), np.float64)
                rows = np.hstack([np.ones((len(rows), 1)), rows[:, ~np.isnan(rows[0])]])
                total = rows.T @ rows + (0 if total is None else total)
        if total is not None:
            yield pa.record_batch([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["cell", "value"])

    parts = whitened.select("whitened").mapInArrow(add_up, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    values = [row.value for row in parts.orderBy("cell").collect()]
    if len(values) < 4:
        return None
    total = np.array(values).reshape(math.isqrt(len(values)), -1) / values[0]
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(len(total) - 1)).max())
