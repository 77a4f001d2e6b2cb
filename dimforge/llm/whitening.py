"""Whitening of vectors by principal components that come from exact arithmetic.

Vectors are rounded down to integers, so their scatter matrix is one of whole
numbers and sums over any number of tasks are exact. Its characteristic
polynomial is found modulo many primes, each by reduction to Hessenberg form in
a task of its own, and put together by the Chinese remainder theorem. The
polynomial has only real roots, which the sign changes of its shifted
coefficients count exactly; halving intervals isolates the largest ones. Each
component then solves the almost singular system of its root.

The work outside the sums depends on the number of dimensions alone: about two
seconds for 64, and it grows with their fourth power.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.llm.storage import stored

# Digits behind the binary point of a root, and decimal digits of the components' arithmetic.
ROOT_BITS, DIGITS = 64, 90
PRIME_BITS = 31


def primes(n: int) -> list[int]:
    """The n largest primes below 2 ** 31."""
    top, width, limit = 1 << PRIME_BITS, 64 * (n + 8), 46341
    small = np.ones(limit, bool)
    small[:2] = False
    for i in range(2, math.isqrt(limit) + 1):
        small[i * i::i] = False
    whole = np.ones(width, bool)
    for p in np.flatnonzero(small).tolist():
        whole[(width - top) % p::p] = False
    return (top - width + np.flatnonzero(whole)[::-1][:n]).tolist()


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo the prime p, lowest power first."""
    h, d = (matrix % p).astype(np.int64), len(matrix)
    for m in range(1, d - 1):
        found = np.flatnonzero(h[m:, m - 1])
        if not len(found):
            continue
        i = m + found[0]
        h[[i, m]], h[:, [i, m]] = h[[m, i]], h[:, [m, i]]
        factor = h[m + 1:, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1:] = (h[m + 1:] - factor[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1:] * factor % p).sum(axis=1)) % p
    leading = np.zeros((d + 1, d + 1), np.int64)
    leading[0, 0] = 1
    for k in range(d):
        below, weights = 1, np.zeros(k + 1, np.int64)
        for i in range(k, -1, -1):
            weights[i] = h[i, k] * below % p
            below = below * int(h[i, i - 1]) % p if i else 0
        leading[k + 1, 1:] = leading[k, :-1]
        leading[k + 1] = (leading[k + 1] - (leading[:k + 1] * weights[:, None] % p).sum(axis=0)) % p
    return leading[d]


def characteristic_polynomial(df: DataFrame, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(x - matrix), lowest power first, for a matrix of whole numbers without negative roots.

    The session of ``df`` runs the primes side by side."""
    bits = len(matrix) * (1 + int(np.trace(matrix))).bit_length() + 2
    moduli = primes(bits // (PRIME_BITS - 1) + 1)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch["id"].to_pylist():
                yield pa.record_batch({"prime": [moduli[i]], "coefficients": [polynomial_modulo(matrix, moduli[i])]})

    value, modulus = np.zeros(len(matrix) + 1, object), 1
    for p, rest in df.sparkSession.range(len(moduli)).mapInArrow(reduce, "prime long, coefficients array<long>").collect():
        value = value + modulus * ((np.array(rest, object) - value) * pow(modulus, -1, p) % p)
        modulus *= p
    return [int(c) - modulus if 2 * c > modulus else int(c) for c in value]


def roots_above(coefficients: list[int], t: int) -> int:
    """How many roots exceed t, for a polynomial whose roots are all real."""
    c = list(coefficients)
    for i in range(len(c) - 1):
        for j in range(len(c) - 2, i - 1, -1):
            c[j] += t * c[j + 1]
    signs = [x > 0 for x in c if x]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(coefficients: list[int], k: int) -> list[int]:
    """The k largest positive roots, falling, repeated ones as often as they occur, in units of 2 ** -ROOT_BITS.

    All roots must be real and none negative."""
    zeros = next(i for i, c in enumerate(coefficients) if c)
    rest = coefficients[zeros:]
    degree = len(rest) - 1
    if not degree:
        return []
    scaled = [c << ROOT_BITS * (degree - i) for i, c in enumerate(rest)]
    # The roots' sum bounds each of them.
    waiting, found = [(0, -scaled[-2] + 1, degree, 0)], []
    while waiting and len(found) < k:
        low, high, over_low, over_high = waiting.pop()
        if over_low == over_high:
            continue
        if high - low == 1:
            found += [high] * (over_low - over_high)
        elif over_low - over_high == 1:
            found.append(_simple_root(scaled, low, high))
        else:
            middle = (low + high) // 2
            over_middle = roots_above(scaled, middle)
            waiting += [(low, middle, over_low, over_middle), (middle, high, over_middle, over_high)]
    return found[:k]


def _simple_root(coefficients: list[int], low: int, high: int) -> int:
    """The only root above low and up to high, rounded up, by the polynomial's sign."""

    def sign(t: int) -> int:
        value = 0
        for c in reversed(coefficients):
            value = value * t + c
        return (value > 0) - (value < 0)

    above = sign(high)
    if not above:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        here = sign(middle)
        if not here:
            return middle
        low, high = (low, middle) if here == above else (middle, high)
    return high


def unit_component(matrix: np.ndarray, root: int, earlier: list[np.ndarray], seed: int) -> np.ndarray:
    """A unit vector that ``matrix`` multiplies by the root, at right angles to the earlier ones."""
    with localcontext() as context:
        context.prec = DIGITS
        to_decimal = np.frompyfunc(Decimal, 1, 1)
        shifted = to_decimal(matrix)
        shifted[np.diag_indices(len(matrix))] -= Decimal(root) / (1 << ROOT_BITS)
        v = to_decimal(np.random.default_rng(seed).integers(-1000, 1000, len(matrix)).astype(object))
        for _ in range(2):
            v = _solved(shifted, v)
            v = v / np.abs(v).max()
            for e in earlier:
                v = v - e * (e @ v)
            v = v / (v @ v).sqrt()
        return v


def _solved(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solution of a linear system by elimination; a pivot of zero counts as a tiny one."""
    a, d = np.column_stack([matrix, right]), len(right)
    for i in range(d):
        best = i + int(np.argmax(np.abs(a[i:, i])))
        a[[i, best]] = a[[best, i]]
        if not a[i, i]:
            a[i, i] = Decimal(10) ** -(DIGITS // 2)
        a[i + 1:, i:] = a[i + 1:, i:] - np.outer(a[i + 1:, i] / a[i, i], a[i, i:])
    x = np.zeros(d, object)
    for i in range(d - 1, -1, -1):
        x[i] = (a[i, d] - (a[i, i + 1:d] @ x[i + 1:] if i + 1 < d else 0)) / a[i, i]
    return x


def _rows(column: pa.Array) -> np.ndarray:
    """A list column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _whole_products(u: np.ndarray) -> np.ndarray:
    """Sums of products of all column pairs of a matrix of whole numbers, exactly."""
    if len(u) * float(np.abs(u.astype(float)).max()) ** 2 < 2**53:
        return (u.astype(float).T @ u.astype(float)).astype(np.int64).astype(object)
    return u.astype(object).T @ u.astype(object)


def products(vectors: DataFrame, width: int) -> np.ndarray:
    """Exact sums of products of all column pairs over the column ``u``, with a last column of ones added."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), object)
        for batch in batches:
            if batch.num_rows:
                total = total + _whole_products(np.column_stack([_rows(batch["u"]), np.ones(batch.num_rows, np.int64)]))
        i, j = np.triu_indices(width + 1)
        yield pa.record_batch({"i": i.astype(np.int32), "j": j.astype(np.int32), "total": pa.array(map(Decimal, total[i, j]), pa.decimal128(38))})

    out = np.zeros((width + 1, width + 1), object)
    for i, j, total in vectors.mapInArrow(add, "i int, j int, total decimal(38, 0)").groupBy("i", "j").agg(F.sum("total")).collect():
        out[i, j] = out[j, i] = int(total)
    return out


def whole_numbers(vector: Column, scale: int) -> Column:
    """Every entry times the scale, rounded down; null where the vector or an entry is null or not finite."""
    entry = lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))) & ~F.isnan(x)
    return F.when(F.forall(vector, entry), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def whiten(df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 16, scale: int = 64) -> DataFrame:
    """Each vector on the leading principal components, scaled to unit variance there.

    Entries count in steps of 1/scale. The components come from the distinct
    vectors, so copies carry no extra weight; every row is projected, copies
    too. Columns: the id, ``component`` (from 1, by falling variance), ``n``
    (distinct vectors), ``deviation`` (squared distance from the mean in steps,
    times n squared, exact; null beyond 64 bits), ``whitened``, ``explained``
    (the component's share of all variance) and ``identity_error`` (how far the
    covariance of the whitened distinct vectors is from the identity, at most).

    Vectors that are null, empty or hold null or non-finite entries give no
    rows, nor do those of another length than the most frequent one (the longer
    of equally frequent ones). Only components with variance count: without any,
    as in an empty table or with one distinct vector, the result is empty.
    """
    source = df.select(F.col(id_column).alias("id"), whole_numbers(F.col(vector_column), scale).alias("u"))
    id_type = source.schema["id"].dataType.simpleString()
    columns = f"`{id_column}` {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    common = source.where(F.size("u") > 0).groupBy(F.size("u").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return df.sparkSession.createDataFrame([], columns)
    width = common["width"]
    usable = source.where(F.size("u") == width)
    distinct = stored(usable.select("u").distinct(), "distinct_vectors")

    sums = products(distinct, width)
    n, totals = int(sums[width, width]), sums[width, :width]
    scatter = n * sums[:width, :width] - np.outer(totals, totals)
    roots = largest_roots(characteristic_polynomial(df, scatter), components)
    if not roots:
        return df.sparkSession.createDataFrame([], columns)
    units: list[np.ndarray] = []
    for k, root in enumerate(roots):
        units.append(unit_component(scatter, root, units, k))
    # The scatter matrix is n squared times the covariance.
    variances = np.array([root / (n * n << ROOT_BITS) for root in roots])
    explained = np.array([root / (int(np.trace(scatter)) << ROOT_BITS) for root in roots])
    axes = np.array(units).astype(float).T / np.sqrt(variances)

    def centred(u: np.ndarray) -> np.ndarray:
        """n times each vector less the sum of all, exactly."""
        fits = n * (float(np.abs(u.astype(float)).max()) + max(map(abs, totals)) / n) * math.sqrt(width) < 2**31
        return u * n - totals.astype(np.int64) if fits else u.astype(object) * n - totals

    def covariance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(roots), len(roots)))
        for batch in batches:
            if batch.num_rows:
                w = (centred(_rows(batch["u"])) / n).astype(float) @ axes
                total += w.T @ w
        i, j = np.indices(total.shape)
        yield pa.record_batch({"i": i.ravel().astype(np.int32), "j": j.ravel().astype(np.int32), "total": total.ravel()})

    measured = distinct.mapInArrow(covariance, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
    error = measured.agg(F.max(F.abs(F.col("total") / n - (F.col("i") == F.col("j")).cast("double")))).first()[0]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            steps = centred(_rows(batch["u"]))
            far = (steps * steps).sum(axis=1).tolist()
            rows, k = batch.num_rows, len(roots)
            yield pa.RecordBatch.from_arrays([
                batch["id"].take(pa.array(np.repeat(np.arange(rows), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * k, n)), pa.array([x if x < 2**63 else None for x in far for _ in range(k)], pa.int64()),
                pa.array(((steps / n).astype(float) @ axes).ravel()), pa.array(np.tile(explained, rows)), pa.array(np.full(rows * k, error)),
            ], [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(project, columns)
