"""Estimate the market factor common to all listings, and each listing's exposure to it.

The factor is the leading right singular vector of the listing-by-date return matrix A. It is found
by subspace iteration: in each pass, tasks compute their listings' contribution to ``A'A @ basis``.
Only that product is collected, and its size is fixed regardless of the number of listings or dates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.prices import RETURN_CLIP, clip
from closebell.operators.vectors import (
    MIN_RETURNS,
    collect_day_axis,
    dense,
    split_batches,
    build_return_vectors,
)
from closebell.sources.scratch import materialize
from closebell.sources.store import Store
from closebell.tables import LISTING, TableSpec

MARKET_FACTOR = TableSpec("market_factor", {"eod_date": "date", "factor": "double"})

# For up to 1,000 dates, a basis of this size spans the full space, so a single pass is exact.
MAX_BASIS_CELLS = 1_000_000
_TOLERANCE = 1e-5
# Fallback tolerance for tied eigenvalues: the gap is zero, and any mix of their vectors is valid.
_EPSILON = 1e-12
# Iterating on several vectors at once avoids slow convergence when eigenvalues are close.
_MIN_BASIS_WIDTH = 8
_MAX_PASSES = 1000


def market_factor(
    store: Store, history_df: DataFrame, basis_cells: int = MAX_BASIS_CELLS
) -> DataFrame:
    """Fit and store the factor, one value per date, and return each listing's exposure to it.

    Raises ``RuntimeError`` and stores nothing if the iteration does not converge.
    """
    vectors_df = materialize(
        build_return_vectors(history_df).filter(F.size("days") >= MIN_RETURNS)
    )
    axis = collect_day_axis(vectors_df)
    factor = (
        _compute_leading_eigenvector(vectors_df, axis, basis_cells)
        if len(axis)
        else np.empty(0)
    )
    factor_table = pa.table({"eod_date": pa.array(axis, pa.date32()), "factor": factor})
    store[MARKET_FACTOR].overwrite(store.spark.createDataFrame(factor_table))
    return compute_exposures(store, vectors_df)


def compute_exposures(store: Store, vectors_df: DataFrame) -> DataFrame:
    """Compute each listing's clipped-return L2 norm and dot product with the stored factor."""
    # Small enough to broadcast: one row per calendar date.
    factor_df = F.broadcast(
        store[MARKET_FACTOR].read().withColumn("days", F.unix_date("eod_date"))
    )
    clipped_return = clip(F.col("returns"))
    return (
        vectors_df.select(*LISTING, F.inline(F.arrays_zip("days", "returns")))
        .join(factor_df, "days", "left")
        .groupBy(*LISTING)
        .agg(
            F.count("*").alias("return_count"),
            F.sqrt(F.sum(clipped_return * clipped_return)).alias("row_norm"),
            F.sum(clipped_return * F.col("factor")).alias("exposure"),
        )
    )


def _compute_leading_eigenvector(
    vectors_df: DataFrame, axis: np.ndarray, basis_cells: int
) -> np.ndarray:
    width = min(len(axis), max(basis_cells // len(axis), _MIN_BASIS_WIDTH))
    product = np.random.default_rng(0).standard_normal((len(axis), width))
    for _ in range(_MAX_PASSES):
        basis = np.linalg.qr(product).Q
        product, day_totals = _multiply_gram_matrix(vectors_df, axis, basis)
        eigvals, eigvecs = np.linalg.eigh(basis.T @ product)
        leading_vector = basis @ eigvecs[:, -1]
        # The angle to the true eigenvector is roughly this residual divided by the eigengap.
        residual = np.linalg.norm(
            product @ eigvecs[:, -1] - eigvals[-1] * leading_vector
        )
        threshold = max(
            _TOLERANCE * (eigvals[-1] - eigvals[-2]), _EPSILON * eigvals[-1]
        )
        if width == len(axis) or residual <= threshold:
            return (
                leading_vector if day_totals @ leading_vector >= 0 else -leading_vector
            )
    raise RuntimeError(
        f"The factor has not settled after {_MAX_PASSES} passes; raise basis_cells"
    )


def _multiply_gram_matrix(
    vectors_df: DataFrame, axis: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``A'A @ basis`` and the column sums of A in one pass over the listings."""

    def compute_partial_product(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(axis), basis.shape[1] + 1))
        for block in split_batches(batches):
            matrix = np.clip(dense(block, axis), -RETURN_CLIP, RETURN_CLIP)
            total += matrix.T @ np.column_stack([matrix @ basis, np.ones(len(matrix))])
        yield pa.record_batch({"day": axis, "sums": list(total)})

    partials_df = vectors_df.mapInArrow(
        compute_partial_product, "day int, sums array<double>"
    )
    sums = vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")
    totals = partials_df.groupBy("day").agg(sums).toArrow().sort_by("day")
    product = np.stack(totals["sums"].to_numpy())
    return product[:, :-1], product[:, -1]
