"""PCA whitening of embeddings, using a covariance matrix that is exact until the final division.

Vectors are quantised to integers (see ``quantise``). Tasks accumulate only sums of squares: one for
each centred dimension and one for the sum of each pair of dimensions. The polarisation identity

    cov(a, b) = (var(a + b) - var(a) - var(b)) / 2

then gives all cross-covariances. Integer arithmetic avoids precision loss in the subtraction and
makes the model bitwise reproducible regardless of partitioning, row order or task retries.

Fitting scans the vectors twice and shuffles only partial sums. The driver collects one value per
pair of dimensions, regardless of the row count.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    covar_pop,
    desc,
    floor,
    forall,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)

from gessolake.llm.arrays import to_list_array
from gessolake.llm.corpus import typed_literal

# Bound on entry magnitude, so that the sum of two centred entries fits in 64 bits.
MAX_ENTRY = 2.0**60

# Tasks emit each total as high and low digits in this base, which Spark sums as decimals.
BASE = 1 << 64
INTEGER_DECIMAL_TYPE = "decimal(38,0)"

# Approximate number of entries a task processes per block.
BLOCK_ENTRIES = 1 << 17


class WhiteningModel(NamedTuple):
    """The principal ``axes`` (columns) of ``count`` vectors, sorted by descending ``variances``."""

    count: int
    sums: list[int]
    variances: np.ndarray
    axes: np.ndarray

    def covers(self, vector: Column | str) -> Column:
        """Check that a vector has the fitted dimensionality and contains no nulls."""
        return _has_width(vector, len(self.sums))

    def explained(self) -> np.ndarray:
        """Return each component's explained variance ratio, or 0 if the total variance is zero."""
        return self.variances / (self.variances.sum() or 1.0)

    def apply(self, vector: Column | str, n_components: int | None = None) -> Column:
        """Project the centred vector onto the first ``n_components`` axes, scaled to unit variance.

        Zero-variance components are set to 0. Returns null for vectors that fail ``covers``.
        """
        stddevs = np.sqrt(self.variances[:n_components])
        matrix = self.axes[:, :n_components] / np.where(stddevs > 0, stddevs, np.inf)
        centre, remainder = _mean_divmod(self.sums, self.count)
        fraction = remainder / max(self.count, 1)

        @arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            projected = (_to_matrix(vectors, len(centre)) - centre - fraction) @ matrix
            is_valid = pc.is_valid(vectors).to_numpy(zero_copy_only=False)
            return to_list_array(
                projected.ravel(), np.append(0, is_valid.cumsum()) * len(stddevs)
            )

        return when(
            self.covers(vector), whiten(when(self.covers(vector), _to_column(vector)))
        )

    def deviation(self, vector: Column | str) -> Column:
        """Return the squared distance to the mean times ``count ** 2``; null on 64-bit overflow."""
        centre, remainder = (
            typed_literal(part.tolist(), "array<bigint>")
            for part in _mean_divmod(self.sums, self.count)
        )
        count = lit(self.count).cast("long")
        zero = lit(0).cast("long")
        scaled = zip_with(vector, centre, lambda x, mean: try_multiply(x - mean, count))
        diffs = zip_with(scaled, remainder, lambda diff, rem: try_subtract(diff, rem))
        squares = transform(diffs, lambda diff: try_multiply(diff, diff))
        return aggregate(squares, zero, lambda acc, square: try_add(acc, square))


def quantise(vector: Column | str, scale: float = 1024, offset: int = 0) -> Column:
    """Quantise each entry ``c`` to the integer ``floor(scale * c) + offset``.

    Returns null if the vector is null, or if any entry is null, NaN, infinite or exceeds
    ``MAX_ENTRY`` in magnitude after scaling.
    """
    scaled = transform(vector, lambda entry: entry.cast("double") * scale)
    in_range = forall(scaled, lambda entry: F.abs(entry) < MAX_ENTRY - abs(offset))
    return when(in_range, transform(scaled, lambda entry: floor(entry) + offset))


def fit_whitening(df: DataFrame, vector: Column | str) -> WhiteningModel:
    """Fit a whitening model on a column of integer vectors.

    Vectors that are null, empty or contain nulls are skipped. Only vectors of the most common
    length are used, with ties going to the longer length. Duplicate rows all count, and other
    columns are ignored. Empty input produces a model for which ``covers`` is always false.

    Each axis is oriented so that its largest-magnitude entry is positive. Tied variances get an
    arbitrary orthonormal basis of their eigenspace, and variances within rounding error of zero
    are set to zero.
    """
    vectors = df.select(_to_column(vector).cast("array<bigint>").alias("x"))
    count, sums = _count_and_sum(vectors)
    if not count:
        return WhiteningModel(0, [], np.zeros(0), np.zeros((0, 0)))
    variances, axes = np.linalg.eigh(covariance(vectors, count, sums))
    variances, axes = variances[::-1], axes[:, ::-1]
    tolerance = variances[0] * len(sums) * np.finfo(float).eps
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(sums))])
    return WhiteningModel(
        count, sums, np.where(variances > tolerance, variances, 0.0), axes * signs
    )


def covariance(vectors: DataFrame, count: int, sums: list[int]) -> np.ndarray:
    """Compute the population covariance matrix of column ``x``, given its count and sums."""
    width = len(sums)
    centre, remainder = _mean_divmod(sums, count)
    i, j = np.triu_indices(width)

    def sum_squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, block_rows = np.zeros(len(i), object), max(1, BLOCK_ENTRIES // width)
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                totals += _squared_sums(
                    _to_matrix(batch["x"][start : start + block_rows], width) - centre
                )
        cells = np.flatnonzero(totals)
        high, low = (
            pa.array(digits.tolist(), pa.decimal128(38))
            for digits in (totals[cells] // BASE, totals[cells] % BASE)
        )
        yield pa.record_batch({"cell": cells, "high": high, "low": low})

    cell_totals = (
        vectors.filter(_has_width("x", width))
        .mapInArrow(
            sum_squares,
            f"cell long, high {INTEGER_DECIMAL_TYPE}, low {INTEGER_DECIMAL_TYPE}",
        )
        .groupBy("cell")
        .sum("high", "low")
    )
    squares = np.zeros(len(i), object)
    for cell, high, low in zip(
        *cell_totals.toArrow().to_pydict().values(), strict=True
    ):
        squares[cell] = int(high) * BASE + int(low)

    # Correct for centring on the floored mean. This gives each variance scaled by count ** 2.
    residuals = (remainder[i] + remainder[j] * (i != j)).astype(object)
    scaled_var = count * squares - residuals**2
    diagonal = scaled_var[i == j]
    scaled_cov = np.where(
        i == j, 2 * scaled_var, scaled_var - diagonal[i] - diagonal[j]
    )
    matrix = np.zeros((width, width))
    matrix[i, j] = matrix[j, i] = scaled_cov / (2 * count**2)
    return matrix


def identity_error(df: DataFrame, vector: Column | str) -> float:
    """Return the covariance matrix's maximum absolute difference from the identity; 0 if empty."""
    vectors = df.select(_to_column(vector).alias("vector"))
    entries = vectors.select("vector", posexplode("vector").alias("i", "a"))
    pairs = entries.select("i", "a", posexplode(F.slice("vector", 1, col("i") + 1)))
    error = covar_pop("a", "col") - (col("i") == col("pos")).cast("double")
    errors = pairs.groupBy("i", "pos").agg(F.abs(error).alias("gap"))
    return errors.agg(F.max("gap")).first()[0] or 0.0


def _count_and_sum(vectors: DataFrame) -> tuple[int, list[int]]:
    """Return the count and per-dimension sums of valid ``x`` vectors of the most common length."""
    valid_vectors = vectors.filter(forall("x", lambda entry: entry.isNotNull()))
    sums = sort_array(collect_list(struct("pos", "total")))["total"]
    stats = (
        valid_vectors.select(size("x").alias("width"), posexplode("x"))
        .groupBy("width", "pos")
        .agg(
            F.count("*").alias("n"),
            F.sum(col("col").cast(INTEGER_DECIMAL_TYPE)).alias("total"),
        )
        .groupBy("width", "n")
        .agg(sums.alias("sums"))
        .orderBy(desc("n"), desc("width"))
        .first()
    )
    return (stats.n, [int(total) for total in stats.sums]) if stats else (0, [])


def _squared_sums(centred: np.ndarray) -> np.ndarray:
    """Return sums of squares for each dimension and each pairwise sum, in upper-triangle order."""
    if len(centred) * (2 * int(np.abs(centred).max())) ** 2 >= 1 << 63:
        centred = centred.astype(object)
    dimensions = np.ascontiguousarray(centred.T)
    parts = []
    for i, dimension in enumerate(dimensions):
        pair_sums = dimensions[i:] + dimension
        pair_sums[0] = dimension
        parts.append((pair_sums * pair_sums).sum(axis=1))
    return np.concatenate(parts).astype(object)


def _mean_divmod(sums: list[int], count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the floored mean and the division remainder for each dimension."""
    parts = np.array([divmod(total, count) for total in sums], np.int64).reshape(-1, 2)
    return parts[:, 0], parts[:, 1]


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return (
        vectors.flatten().to_numpy().reshape(len(vectors) - vectors.null_count, width)
    )


def _has_width(vector: Column | str, width: int) -> Column:
    has_no_nulls = forall(vector, lambda entry: entry.isNotNull())
    return (lit(width > 0) & (size(vector) == width) & has_no_nulls).eqNullSafe(True)


def _to_column(vector: Column | str) -> Column:
    return col(vector) if isinstance(vector, str) else vector
