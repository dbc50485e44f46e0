"""Nearest-neighbour search for one book, in a single corpus pass without scoring other pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, sqrt

from quirework.functions.numbers import quantize_score
from quirework.operators.ranking import top_n_per_group
from quirework.operators.similarity.nearest import DEFAULT_NUM_NEIGHBOURS
from quirework.operators.similarity.vectors import similarity_sort_order
from quirework.operators.weighting import SCORE_DECIMALS, TERMS_PER_VECTOR
from quirework.scratch import materialize

SWEEP_CUTOFFS = (25, 50, 100, 200, 400)


def _find_nearest_per_cutoff(
    top_terms: DataFrame, book: str, cutoffs: Sequence[int], k: int
) -> DataFrame:
    truncated = top_terms.withColumn("terms_kept", explode(lit(list(cutoffs))))
    truncated = truncated.filter(col("place") <= col("terms_kept"))
    squared_norm = F.sum(col("tfidf") * col("tfidf"))
    query_norm = sqrt(squared_norm.over(Window.partitionBy("file_name", "terms_kept")))
    # Safe to broadcast: at most sum(cutoffs) rows.
    query_terms = truncated.filter(col("file_name") == book).select(
        "terms_kept", "word", (col("tfidf") / query_norm).alias("wanted")
    )
    cosine = F.sum(col("tfidf") * col("wanted")) / sqrt(squared_norm)
    scored = (
        truncated.filter(col("file_name") != book)
        .join(broadcast(query_terms), ["terms_kept", "word"], "left")
        .groupBy("terms_kept", col("file_name").alias("other_book"))
        .agg(cosine.alias("cosine_similarity"))
        .dropna(subset="cosine_similarity")
    )
    ranked = top_n_per_group(
        scored, ["terms_kept"], k, similarity_sort_order("other_book")
    )
    return ranked.select("terms_kept", "place", "other_book", "cosine_similarity")


def similar_books(
    top_terms: DataFrame,
    book: str,
    max_terms: int = TERMS_PER_VECTOR,
    k: int = DEFAULT_NUM_NEIGHBOURS,
) -> DataFrame:
    """Return the ``k`` books most similar to ``book``; empty if it is unknown or has no terms."""
    return _find_nearest_per_cutoff(top_terms, book, [max_terms], k).drop("terms_kept")


def get_top_shared_terms(
    top_terms: DataFrame, book: str, k: int = DEFAULT_NUM_NEIGHBOURS, n: int = 10
) -> DataFrame:
    """Return the ``n`` terms that contribute most to each ``similar_books`` match.

    Summing ``contribution`` over all of a pair's shared terms gives its cosine similarity.
    """
    truncated = materialize(
        top_terms.filter(col("place") <= TERMS_PER_VECTOR), "top-terms"
    )
    nearest = similar_books(truncated, book, k=k).select(
        col("other_book").alias("file_name")
    )
    squared_norm = F.sum(col("tfidf") * col("tfidf")).over(
        Window.partitionBy("file_name")
    )
    normalized_cols = ["file_name", "word", col("tfidf") / sqrt(squared_norm)]
    query_terms = (
        truncated.filter(col("file_name") == book)
        .select(normalized_cols)
        .toDF("book", "word", "own_weight")
    )
    # Safe to broadcast: at most k file names.
    neighbour_terms = truncated.join(broadcast(nearest), "file_name", "semi").select(
        normalized_cols
    )
    neighbour_terms = neighbour_terms.toDF("other_book", "word", "weight")
    contribution = col("own_weight") * col("weight")
    shared_terms = neighbour_terms.join(query_terms, "word").withColumn(
        "contribution", contribution
    )
    sort_order = [quantize_score("contribution", SCORE_DECIMALS).desc(), "word"]
    ranked = top_n_per_group(shared_terms, ["other_book"], n, sort_order)
    return ranked.select("other_book", "place", "word", "contribution")


def truncation_sweep(
    top_terms: DataFrame,
    book: str,
    cutoffs: Sequence[int] = SWEEP_CUTOFFS,
    default_cutoff: int = TERMS_PER_VECTOR,
    k: int = DEFAULT_NUM_NEIGHBOURS,
) -> DataFrame:
    """Find similar books at several vector lengths, flagging those found at ``default_cutoff``.

    ``top_terms`` must retain at least as many terms per book as the largest cutoff.
    """
    in_default = F.max(col("terms_kept") == default_cutoff).over(
        Window.partitionBy("other_book")
    )
    return _find_nearest_per_cutoff(top_terms, book, cutoffs, k).withColumn(
        "in_default", in_default
    )
