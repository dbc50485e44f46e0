"""Approximate cosine similarity join that needs far fewer comparisons than the exact search.

A random hyperplane separates two vectors with probability equal to their angle divided by pi,
regardless of their terms and weights (Charikar, "Similarity Estimation Techniques from Rounding
Algorithms", 2002). Part of each vector's SimHash sketch is attached to the entries of the shortest
prefixes that miss no pair, so spurious matches are dropped inside the join, before any shuffle or
scoring. Remaining candidates are filtered on the full sketch before their vectors are fetched.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    expr,
    lit,
    pandas_udf,
    transform,
    xxhash64,
    zip_with,
)

from quirework.operators.joins import LookupTable
from quirework.operators.similarity.prefixes import (
    explode_with_suffix_norms,
    find_prefix_matches,
)
from quirework.operators.similarity.threshold import (
    DEFAULT_SIMILARITY_THRESHOLD,
    get_cosine_floor,
)
from quirework.operators.similarity.vectors import (
    VectorSet,
    meets_threshold,
    score_pairs,
)

NUM_HYPERPLANES = 2048
TRACK_LENGTH = 1 << 22

# The leading 64-bit words of a sketch, which are attached to every prefix entry.
INLINE_SKETCH_COLUMNS = [f"sides_{i}" for i in range(8)]


def max_hamming_distance(threshold: float, recall: float, num_hyperplanes: int) -> int:
    """Return the ``recall`` quantile of the Hamming distance for a pair at cosine ``threshold``."""
    mismatch_prob = math.acos(min(threshold, 1.0)) / math.pi
    pmf = np.ones(1)
    for _ in range(num_hyperplanes):
        pmf = np.convolve(pmf, [1 - mismatch_prob, mismatch_prob])
    return int(np.searchsorted(np.cumsum(pmf), recall))


def _sketches(vectors: DataFrame) -> DataFrame:
    """Return each vector's ``number`` and sketch (``sides``), with one bit per hyperplane."""

    @pandas_udf("array<bigint>")
    def simhash_udf(term_hashes: pd.Series, weights: pd.Series) -> pd.Series:
        # A term's hash selects a slice of a fixed random pool as its coordinates in all normals.
        pool = np.random.default_rng(0).standard_normal(
            TRACK_LENGTH + NUM_HYPERPLANES, np.float32
        )
        windows = np.lib.stride_tricks.sliding_window_view(pool, NUM_HYPERPLANES)

        def compute_sketch(hashes: np.ndarray, term_weights: np.ndarray) -> np.ndarray:
            projections = (
                term_weights.astype(np.float32) @ windows[hashes % TRACK_LENGTH]
            )
            return np.packbits(projections > 0).view(np.int64)

        return pd.Series(map(compute_sketch, term_hashes, weights), dtype=object)

    hashes = transform("terms", lambda term: xxhash64(term))
    return vectors.select("number", simhash_udf(hashes, "weights").alias("sides"))


def _prefilter_pairs(
    vectors: DataFrame, sketches: DataFrame, floor: float, recall: float
) -> DataFrame:
    """Return prefix-matched pairs whose inline sketches are within the allowed Hamming distance."""
    sketch_cols = [
        col("sides")[i].alias(name) for i, name in enumerate(INLINE_SKETCH_COLUMNS)
    ]
    entries = explode_with_suffix_norms(vectors).join(
        sketches.select("number", *sketch_cols), "number"
    )
    hamming_sql = " + ".join(
        f"bit_count({name} ^ other_{name})" for name in INLINE_SKETCH_COLUMNS
    )
    max_distance = max_hamming_distance(floor, recall, 64 * len(INLINE_SKETCH_COLUMNS))
    candidates = find_prefix_matches(entries, floor).where(
        expr(hamming_sql) <= max_distance
    )
    return candidates.select("number", "other_number").distinct()


def filter_pairs_by_sketch(
    vectors: DataFrame, floor: float, recall: float
) -> DataFrame:
    """Return ``number`` and ``other_number`` for pairs that may reach ``floor``, based on sketches.

    Each of the two filter stages gets half of the false-negative budget that ``recall`` allows.
    """
    stage_recall = (1 + recall) / 2
    sketches = LookupTable(_sketches(vectors), ["number"])
    pairs = _prefilter_pairs(vectors, sketches.table, floor, stage_recall)
    with_first_sketch = sketches.attach_to_costly(pairs).selectExpr(
        "number AS first", "sides AS first_sides", "other_number AS number"
    )
    word_distances = zip_with(
        "first_sides", "sides", lambda x, y: bit_count(x.bitwiseXOR(y))
    )
    distance = aggregate(word_distances, lit(0), lambda acc, x: acc + x)
    max_distance = max_hamming_distance(floor, stage_recall, NUM_HYPERPLANES)
    candidates = sketches.attach_to_costly(with_first_sketch).where(
        distance <= max_distance
    )
    return candidates.selectExpr("first AS number", "number AS other_number")


def find_approx_pairs_above(
    vectors: VectorSet,
    threshold: float = DEFAULT_SIMILARITY_THRESHOLD,
    recall: float = 0.998,
) -> DataFrame:
    """Return pairs at or above ``threshold`` with their exact cosine similarity.

    Each pair is found with probability at least ``recall``. Identical vectors are always found.
    """

    def search(df: DataFrame) -> DataFrame:
        candidates = filter_pairs_by_sketch(df, get_cosine_floor(threshold), recall)
        return score_pairs(candidates, df).where(meets_threshold(threshold))

    return vectors.pairs_by(search).drop("shared_terms")
