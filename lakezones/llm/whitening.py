"""Whitening of embeddings from exact, bit-sliced cross-products.

Entries become integers (``SCALE`` steps a unit), and every distinct vector
counts once.  Tasks slice those integers: bit b of one dimension, taken over
many rows, is packed into 64-bit words.  The product of two dimensions, summed
over rows, is then a weighted sum of popcounts: bits b and c are both set in
``popcount(plane_b AND plane_c)`` rows, and each of them adds 2^(b + c).  Sums
of integers do not depend on how rows were dealt to tasks, so the covariance
is exact until its one division, just before it is decomposed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.session import cut_lineage

#: Steps of a unit that entries are rounded down to.
SCALE = 256
COMPONENTS = 4
#: Largest integer entry; products of these still sum exactly in 38 digits.
LARGEST = 1 << 50


class Whitening(NamedTuple):
    """Fit of all distinct vectors of one length."""
    n: int
    sums: np.ndarray  # of each dimension, as integers
    axes: np.ndarray  # a unit eigenvector per column
    variances: np.ndarray
    explained: np.ndarray  # share of all variance


def integer_vectors(vectors: DataFrame, column: str, id_column: str) -> DataFrame:
    """``x``, the vectors as integers, with their ``id``.

    A vector that is null or empty, or has an entry that is null, not finite
    or beyond ``LARGEST`` steps, gives no row.
    """
    steps = F.transform(F.col(f"`{column}`"), lambda c: c.cast("double") * SCALE)
    usable = F.forall("steps", lambda s: F.coalesce(F.abs(s) <= LARGEST, F.lit(False)))  # NaN is larger than any number
    return (vectors.select(F.col(f"`{id_column}`").alias("id"), steps.alias("steps")).filter((F.size("steps") > 0) & usable)
            .select("id", F.transform("steps", lambda s: F.floor(s)).alias("x")))


def _by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows of each vector length, and their vectors as a matrix."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy()
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, flat[starts[rows][:, None] + np.arange(length)]


def cross_products(x: np.ndarray) -> np.ndarray:
    """Sums over rows of the products of all pairs of columns, as Python integers.

    Column 0 of the result is that of a dimension that is 1 in every row, so
    it holds the number of rows and the sum of each column.
    """
    low = np.concatenate([[0], x.min(axis=0)])
    shifted = np.ones((len(x), len(low)), np.uint64)
    shifted[:, 1:] = x - low[1:]
    bits = int(shifted.max()).bit_length()
    words = np.zeros((len(low), bits, -(-len(x) // 64)), np.uint64)
    for bit in range(bits):
        plane = np.packbits((shifted.T >> np.uint64(bit)) & np.uint64(1) != 0, axis=1)
        words[:, bit].view(np.uint8)[:, :plane.shape[1]] = plane
    kind = np.int64 if 2 * bits + len(x).bit_length() < 63 else object
    weights = np.array([1 << bit for bit in range(bits)], kind)
    products = np.zeros((len(low), len(low)), kind)
    for dimension in range(len(low)):
        for bit in range(bits):
            both = np.bitwise_count(words[dimension, bit] & words[dimension:]).sum(axis=2, dtype=np.int64)
            products[dimension, dimension:] += (both.astype(kind) @ weights) * weights[bit]
    products = np.triu(products).astype(object)
    products += np.triu(products, 1).T
    low = low.astype(object)
    return products + np.outer(low, products[0]) + np.outer(products[0], low) + np.outer(low, low) * len(x)


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's cross-products, for each vector length, from its upper triangle."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for _, x in _by_length(batch.column("x")):
            totals[x.shape[1]] = totals.get(x.shape[1], 0) + cross_products(x)
    for length, products in totals.items():
        i, j = np.triu_indices(length + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(i), length, np.int32)), pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)),
             pa.array([Decimal(p) for p in products[i, j]], pa.decimal128(38, 0))], ["length", "i", "j", "product"])


def fit_whitening(distinct: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """The whitening of the distinct integer vectors ``x``, for each length that they have.

    What reaches the driver is one number per pair of dimensions.
    """
    sums = (distinct.select("x").mapInArrow(_scatter, "length int, i int, j int, product decimal(38,0)")
            .groupBy("length", "i", "j").agg(F.sum("product").alias("product")).collect())
    products: dict[int, np.ndarray] = {}
    for row in sums:
        square = products.setdefault(row["length"], np.zeros((row["length"] + 1,) * 2, object))
        square[row["i"], row["j"]] = square[row["j"], row["i"]] = int(row["product"])
    fits = {}
    for length, square in products.items():
        n, total = square[0, 0], square[0, 1:]
        centred = n * square[1:, 1:] - np.outer(total, total)
        variances, axes = np.linalg.eigh((centred / n ** 2).astype(float))
        first = np.argsort(-variances, kind="stable")[:components]
        trace = np.trace(centred) / n ** 2
        # What rounding leaves of a direction without variance is none.
        found = np.where(variances[first] > trace * length * 1e-14, variances[first], 0.0)
        fits[length] = Whitening(n, total, axes[:, first], found, found / trace if trace else found)
    return fits


def _project(x: np.ndarray, fit: Whitening) -> np.ndarray:
    """Whitened components of each row; NaN where the component has no variance."""
    mean = (fit.sums / fit.n).astype(float)
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(fit.variances > 0, (x - mean) @ fit.axes / np.sqrt(fit.variances), np.nan)


def _identity_errors(distinct: DataFrame, fits: dict[int, Whitening]) -> dict[int, float]:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, x in _by_length(batch.column("x")):
                fit = fits[x.shape[1]]
                white = _project(x, fit)[:, fit.variances > 0]
                i, j = np.indices((white.shape[1],) * 2).reshape(2, -1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(i), x.shape[1], np.int32)), pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)),
                     pa.array((white.T @ white / fit.n).ravel())], ["length", "i", "j", "covariance"])

    error = F.abs(F.col("covariance") - (F.col("i") == F.col("j")).cast("double"))
    found = (distinct.select("x").mapInArrow(products, "length int, i int, j int, covariance double")
             .groupBy("length", "i", "j").agg(F.sum("covariance").alias("covariance"))
             .groupBy("length").agg(F.max(error).alias("error")).collect())
    return {row["length"]: row["error"] for row in found}


def _deviation(x: np.ndarray, fit: Whitening) -> pa.Array:
    """Sum over dimensions of (n * x - sum)^2, exactly."""
    widest = max(abs(fit.n * int(edge) - total) for edges, total in zip(np.stack([x.min(0), x.max(0)], 1), fit.sums) for edge in edges)
    if widest ** 2 * len(fit.sums) < 1 << 63:
        return pa.array((((fit.n * x - fit.sums.astype(np.int64)) ** 2).sum(axis=1))).cast(pa.decimal128(38, 0))
    return pa.array([Decimal(d) for d in ((fit.n * x.astype(object) - fit.sums) ** 2).sum(axis=1)], pa.decimal128(38, 0))


def _whitened(fits: dict[int, Whitening], errors: dict[int, float]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in _by_length(batch.column("x")):
                fit, count = fits[x.shape[1]], len(fits[x.shape[1]].variances)
                each = pa.array(np.repeat(np.arange(len(rows)), count))
                white = _project(x, fit).ravel()
                columns = {
                    "id": batch.column("id").take(pa.array(rows)).take(each),
                    "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                    "n": pa.array(np.full(len(white), fit.n)),
                    "deviation": _deviation(x, fit).take(each),
                    "whitened": pa.array(white, mask=np.isnan(white)),
                    "explained": pa.array(np.tile(fit.explained, len(rows))),
                    "identity_error": pa.array(np.full(len(white), errors.get(x.shape[1]), float)),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
    return run


def whiten(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """The first ``components`` whitened components of every usable vector.

    Principal axes are fitted to the distinct vectors, so copies do not weigh
    more.  Returns a row per vector and component (from 1, by falling
    variance): the id, ``component``, ``n`` (distinct vectors), ``deviation``
    (the vector's squared distance from the mean, times n^2, exact),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (the largest entry by which the covariance of the
    whitened distinct vectors differs from the identity).

    Null and empty vectors, and those with an entry that is null or not
    finite, give no row (see :func:`integer_vectors`).  Vectors of different
    lengths are whitened apart; a vector shorter than ``components`` has as
    many as it has entries.  ``whitened`` is null where a component has no
    variance, as when all vectors are equal.  Rows that repeat an id all stay,
    and extra columns do not matter.
    """
    integers = integer_vectors(vectors, column, id_column)
    distinct = cut_lineage(integers.select("x").distinct())
    fits = fit_whitening(distinct, components)
    id_type = vectors.schema[id_column].dataType.simpleString()
    return integers.mapInArrow(
        _whitened(fits, _identity_errors(distinct, fits)),
        f"id {id_type}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, "
        "identity_error double").withColumnRenamed("id", id_column)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four whitened components of every embedding; a deviation too large for a long is null."""
    return whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet")).withColumn(
        "deviation", F.col("deviation").try_cast("bigint"))
