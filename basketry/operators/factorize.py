"""Truncated singular value decomposition of a sparse matrix stored as a DataFrame.

Subspace iteration (Halko, Martinsson and Tropp, "Finding Structure with Randomness") needs only
matrix products, each of which is a join and a sum. The sums combine map-side, so a row or column
with very many entries does not overload a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.errors import NotConvergedError
from basketry.session import estimate_partition_count
from basketry.sources.scratch import cached, discard, materialize, replace_materialized

# Eigenvalues below this fraction of the largest are treated as numerical noise.
EPSILON = 1e-12
# The fit converges once an iteration rotates the components by less than this (sine of the angle).
TOLERANCE = 0.004
MAX_PASSES = 500
# Noise added to a warm-start basis, so that components missing from it can still be found.
WARM_START_NOISE = 0.1


class Factors(NamedTuple):
    """Each ``column``'s ``vector`` over orthonormal components, and each component's ``prominence``.

    Prominence, from 0 to 1, is the relative spectral gap to the first truncated component. Near 0,
    the component is one of many equally good choices and should not be relied on.
    ``basis`` also includes the oversampled components, for warm-starting a later fit.
    """

    vectors: DataFrame
    prominence: np.ndarray
    basis: DataFrame

    def scaled(self) -> DataFrame:
        """Return the vectors with each component weighted by its prominence."""
        weighted = F.zip_with(
            "vector", F.lit(self.prominence.tolist()), lambda x, weight: x * weight
        )
        return self.vectors.withColumn("vector", weighted)


def fit_column_factors(
    entries: DataFrame,
    rank: int,
    tolerance: float = TOLERANCE,
    warm_start: Factors | None = None,
) -> Factors:
    """Compute the leading right singular vectors, iterating until the prominent ones converge.

    ``entries`` has ``row``, ``column`` and ``weight``. Components beyond the matrix's actual rank
    are zero. The basis is oversampled by ``rank`` extra components to speed up convergence.
    ``warm_start`` factors, fitted with the same rank on a similar matrix, also speed it up.
    """
    dim = 2 * rank
    num_partitions = estimate_partition_count(entries.sparkSession, entries.count())
    noise_sql = ", ".join(
        f"xxhash64(column, {index}) / {2**63}D" for index in range(dim)
    )
    with cached(
        entries.repartition(num_partitions, "row").sortWithinPartitions("row")
    ) as matrix:
        initial = matrix.groupBy("column").agg(F.expr(f"array({noise_sql}) AS vector"))
        checkpoint = basis = materialize(
            _warm_start_basis(warm_start, initial) if warm_start else initial, "basis"
        )
        for iteration in range(MAX_PASSES):
            row_vectors = compute_weighted_sums(matrix, basis, "column", "row", dim)
            column_vectors = materialize(
                compute_weighted_sums(matrix, row_vectors, "row", "column", dim),
                "basis",
            )
            gram, cross_gram = _compute_inner_products(column_vectors, basis, dim)
            discard(checkpoint)
            singular_values, transform = _compute_orthonormal_transform(gram)
            checkpoint, basis = column_vectors, column_vectors.withColumn(
                "vector", _multiply_by_matrix(F.col("vector"), transform)
            )
            leading = singular_values[:rank]
            prominence = (leading - singular_values[rank]) / np.maximum(
                leading, np.finfo(float).tiny
            )
            squared_sines = 1 - ((cross_gram @ transform[:, :rank]) ** 2).sum(axis=0)
            if (
                iteration
                and prominence**2 @ squared_sines
                <= tolerance**2 * (prominence**2).sum()
            ):
                basis = replace_materialized(checkpoint, basis, "factors")
                vectors = basis.withColumn("vector", F.slice("vector", 1, rank))
                return Factors(vectors, prominence, basis)
    raise NotConvergedError(f"the factors still changed after {MAX_PASSES} passes")


def compute_weighted_sums(
    entries: DataFrame, vectors: DataFrame, join_key: str, group_key: str, dim: int
) -> DataFrame:
    """Join entries to vectors on ``join_key`` and sum the weighted vectors per ``group_key``."""
    sums_sql = ", ".join(f"sum(weight * vector[{index}])" for index in range(dim))
    return (
        entries.join(vectors, join_key)
        .groupBy(group_key)
        .agg(F.expr(f"array({sums_sql}) AS vector"))
    )


def _warm_start_basis(warm_start: Factors, noise: DataFrame) -> DataFrame:
    """Perturb the previous basis and initialize new columns with noise on the scale of that basis."""
    scale = max(1, warm_start.basis.count()) ** -0.5
    perturbed = F.zip_with(
        "before", "vector", lambda x, jitter: x + WARM_START_NOISE * scale * jitter
    )
    vector = F.coalesce(perturbed, F.transform("vector", lambda x: scale * x)).alias(
        "vector"
    )
    joined = noise.join(warm_start.basis.toDF("column", "before"), "column", "left")
    return joined.select("column", vector)


def _compute_inner_products(
    column_vectors: DataFrame, basis: DataFrame, dim: int
) -> list[np.ndarray]:
    """Return ``Y.T @ Y`` and ``Q.T @ Y``, where Y is ``column_vectors`` and Q is ``basis``."""

    def compute_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2 * dim, dim))
        for batch in batches:
            stacked = batch["both"].flatten().to_numpy().reshape(-1, 2 * dim)
            total += stacked.T @ stacked[:, :dim]
        yield pa.record_batch({"cell": np.arange(total.size), "part": total.ravel()})

    joined = column_vectors.join(basis.toDF("column", "before"), "column")
    concatenated = joined.selectExpr("vector || before AS both")
    partial_products = concatenated.mapInArrow(
        compute_partial_products, "cell bigint, part double"
    )
    sums = partial_products.groupBy("cell").agg(F.sum("part").alias("sum")).toArrow()
    products = np.zeros(2 * dim * dim)
    products[sums["cell"].to_numpy()] = sums["sum"].to_numpy()
    return np.split(products.reshape(-1, dim), 2)


def _compute_orthonormal_transform(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Derive descending singular values and the orthonormalizing transform from a Gram matrix."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    singular_values = np.sqrt(
        np.where(eigenvalues > EPSILON * eigenvalues.max(), eigenvalues, 0)
    )
    return (
        singular_values[::-1],
        (eigenvectors / np.where(singular_values, singular_values, np.inf))[:, ::-1],
    )


def _multiply_by_matrix(vector: Column, square_matrix: np.ndarray) -> Column:
    dim = len(square_matrix)

    @F.arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        product = vectors.flatten().to_numpy().reshape(-1, dim) @ square_matrix
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * dim
        return pa.ListArray.from_arrays(offsets, product.ravel())

    return multiply(vector)
