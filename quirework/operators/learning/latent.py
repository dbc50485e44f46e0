"""Latent semantic analysis via a truncated singular value decomposition of the unit vectors.

A block Krylov method extends a basis of trial columns, each with one entry per input vector, with
the residuals of the current Ritz vectors. See Musco and Musco, "Randomized Block Krylov Methods"
(2015). The basis stays in a Spark table; only its inner products, a square matrix whose size
depends only on the number of dimensions, are collected to the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    expr,
    greatest,
    lit,
    pandas_udf,
    sqrt,
    transform,
)

from quirework.operators.learning.cosine_matrix import CosineMatrix
from quirework.operators.projection import select_without_inlining
from quirework.operators.similarity.vectors import VectorSet
from quirework.scratch import materialize

LOG = logging.getLogger(__name__)

# Restart the basis from its top Ritz vectors after this many matrix multiplications.
MATMULS_PER_RESTART = 12

# Basis directions with a relative Gram eigenvalue below this are treated as numerical noise.
RANK_CUTOFF = 1e-10


def _compute_inner_products(
    state: DataFrame, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``trial.T @ image`` and ``image.T @ image``, summed over all vectors."""

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2 * width, width))
        for batch in batches:
            trial = np.stack(batch["trial"])
            image = np.stack(batch["image"])
            total += np.hstack([trial, image]).T @ (
                image * batch[["copies"]].to_numpy()
            )
        yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    cells = (
        state.select("copies", "trial", "image")
        .mapInPandas(compute_partial_sums, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    stacked = np.zeros(2 * width * width)
    stacked[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return tuple(stacked.reshape(2, width, width))


def _compute_top_eigenpairs(
    state: DataFrame, width: int, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``n`` largest Ritz values and their vectors' coefficients in the trial basis.

    Both are zero-padded if the rank of the basis is less than ``n``.
    """
    gram, image_gram = _compute_inner_products(state, width)
    norms = np.sqrt(np.maximum(np.diag(gram), 0))
    scale = np.divide(1, norms, out=np.zeros(width), where=norms > 1e-7)
    gram_eigvals, gram_eigvecs = np.linalg.eigh(gram * np.outer(scale, scale))
    rank_mask = gram_eigvals > RANK_CUTOFF * width
    orthonormal = (
        scale[:, None] * gram_eigvecs[:, rank_mask] / np.sqrt(gram_eigvals[rank_mask])
    )
    eigvals, eigvecs = np.linalg.eigh(orthonormal.T @ image_gram @ orthonormal)
    eigvals = eigvals[::-1][:n]
    coeffs = (orthonormal @ eigvecs)[:, ::-1][:, :n]
    return np.pad(eigvals, (0, n - len(eigvals))), np.pad(
        coeffs, [(0, 0), (0, n - len(eigvals))]
    )


def _multiply_by_matrix(rows: Column, matrix: np.ndarray) -> Column:
    @pandas_udf("array<double>")
    def multiply(batch: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(batch) @ matrix))

    return multiply(rows)


def compute_latent_coordinates(
    vectors: VectorSet, dimensions: int = 20, tolerance: float = 0.03
) -> DataFrame:
    """Return each ``id``'s ``coordinates`` along the leading right singular vectors of the set.

    Iteration stops once no eigenvalue increases by more than the relative ``tolerance``.
    """
    matrix = CosineMatrix(vectors)
    block_size = 2 * dimensions
    empty = array().cast("array<double>")
    random_init = expr(
        f"transform(sequence(1, {block_size}), i -> xxhash64(i, id) / pow(2, 63))"
    )
    state = matrix.rows.withColumns(
        {"trial": empty, "image": empty, "factor": random_init}
    )

    top_eigvals, width = np.zeros(dimensions), 0
    for iteration in count(1):
        extended = matrix.times(state).select(
            *matrix.rows.columns,
            concat("trial", "factor").alias("trial"),
            concat("image", "product").alias("image"),
        )
        state = materialize(extended, "latent")
        width += block_size
        eigvals, coeffs = _compute_top_eigenpairs(state, width, block_size)
        converged = np.all(top_eigvals >= (1 - tolerance) * eigvals[:dimensions] - 1e-9)
        top_eigvals = eigvals[:dimensions]
        LOG.info(
            "after %d products the eigenvalues sum to %.3f",
            iteration,
            top_eigvals.sum(),
        )
        if converged:
            break
        residual = _multiply_by_matrix(
            concat("trial", "image"), np.vstack([-coeffs * eigvals, coeffs])
        )
        state = state.withColumn("factor", residual)
        if width >= MATMULS_PER_RESTART * block_size:
            ritz_cols = {
                name: _multiply_by_matrix(col(name), coeffs)
                for name in ("trial", "image")
            }
            state = state.withColumns(ritz_cols)
            width = block_size

    # Rounding can push the norm slightly above 1 for a vector that lies entirely in the subspace.
    squared_norm = aggregate("raw", lit(1e-14), lambda acc, x: acc + x * x)
    projected = state.withColumn(
        "raw", _multiply_by_matrix(col("image"), coeffs[:, :dimensions])
    )
    with_norms = select_without_inlining(
        projected, "id", "raw", excess=sqrt(greatest(squared_norm, lit(1.0)))
    )
    coordinates = transform("raw", lambda x: x / col("excess"))
    return vectors.for_all_copies(
        with_norms.select("id", coordinates.alias("coordinates"))
    )
