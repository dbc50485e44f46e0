"""Exact threshold and top-N cosine similarity joins using prefix filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quirework.operators.ranking import top_n
from quirework.operators.similarity.nearest import compute_cosine_lower_bounds
from quirework.operators.similarity.postings import entries_of
from quirework.operators.similarity.prefixes import generate_candidate_pairs
from quirework.operators.similarity.vectors import (
    COSINE_DECIMALS,
    PairSearch,
    VectorSet,
    similarity_sort_order,
    canonicalize_pairs,
    meets_threshold,
    score_pairs,
)

DEFAULT_SIMILARITY_THRESHOLD = 0.5

# Number of top-weighted terms used to find the pairs that set the top-N search threshold.
NUM_TOP_TERMS = 8


def get_cosine_floor(threshold: float) -> float:
    """Return a strict lower bound on the cosines that meet ``threshold`` after rounding."""
    if threshold <= 0:
        raise ValueError("threshold must be positive; all_pairs lists every pair")
    return threshold - 10**-COSINE_DECIMALS


def _make_pair_search(threshold: float) -> PairSearch:
    floor = get_cosine_floor(threshold)
    return lambda df: score_pairs(generate_candidate_pairs(df, floor), df).filter(
        meets_threshold(threshold)
    )


def find_connecting_edges_above(
    vectors: VectorSet, threshold: float = DEFAULT_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return edges that form the same connected components as ``find_pairs_above``.

    Avoids enumerating every pair within large groups of duplicates.
    """
    return vectors.links_by(_make_pair_search(threshold))


def find_pairs_above(
    vectors: VectorSet, threshold: float = DEFAULT_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return every pair whose cosine similarity meets ``threshold``, with its ``shared_terms``."""
    return vectors.pairs_by(_make_pair_search(threshold))


def _estimate_top_n_threshold(vectors: DataFrame, n: int) -> float:
    """Return a lower bound on the ``n``-th highest cosine, or 0 if there are too few candidates.

    Only the pairs that match best on their top-weighted terms are scored.
    """
    array_cols = ("terms", "weights", "doc_freqs")
    truncated_cols = [
        F.slice(name, 1, NUM_TOP_TERMS).alias(name) for name in array_cols
    ]
    entries = entries_of(vectors.select(col("number").alias("id"), *truncated_cols))
    bounds = canonicalize_pairs(
        compute_cosine_lower_bounds(entries, entries, NUM_TOP_TERMS)
    )
    candidates = bounds.orderBy(*similarity_sort_order("id", "other")).limit(10 * n)
    pairs = candidates.selectExpr("id AS number", "other AS other_number").distinct()
    cosines = sorted(
        row["cosine_similarity"] for row in score_pairs(pairs, vectors).collect()
    )
    return cosines[-n] if len(cosines) >= n else 0.0


def find_closest_pairs(vectors: VectorSet, n: int = 20) -> DataFrame:
    """Return the ``n`` most similar pairs, with their rank in ``place``.

    A cheap pass finds a threshold that ``n`` pairs meet, then one prefix join finds all that do.
    """
    if vectors.has_crowds:
        # Ties are broken by ascending id, so later duplicates cannot be in the top n pairs.
        vectors = vectors.first_copies(n + 1)
    floor = max(
        _estimate_top_n_threshold(vectors.table, n) - 2 * 10**-COSINE_DECIMALS, 0.0
    )
    pairs = canonicalize_pairs(
        score_pairs(generate_candidate_pairs(vectors.table, floor), vectors.table)
    )
    top_pairs = top_n(
        pairs.filter("shared_terms > 0"), n, similarity_sort_order("id", "other")
    )
    return top_pairs.select("place", "id", "other", "cosine_similarity")
