"""Exact k-nearest-neighbour search for many vectors, with disk usage linear in their number.

A linear-cost first pass joins each vector with only the highest-weighted postings of its terms.
The ``k`` best candidates give a lower bound on the similarity of its true neighbours. The main
search then prunes as many frequent terms as that bound allows. A vector with close neighbours
joins on rare terms only; any other still joins every vector sharing one of its high-weight terms.

The join is used only when its row count is known to be small. Otherwise the vectors are
multiplied in tiles, where discarded pairs are neither shuffled nor stored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, explode

from quirework.operators.ranking import top_n_per_group
from quirework.operators.similarity import postings
from quirework.operators.similarity.blocks import EntryBlocks, VectorBlocks
from quirework.operators.similarity.exhaustive import best_in_tiles
from quirework.operators.similarity.tile import Tile
from quirework.operators.similarity.vectors import VectorSet, similarity_sort_order
from quirework.scratch import materialize, provisional

DEFAULT_NUM_NEIGHBOURS = 5

# Lower bounds use only terms of at least this weight. A unit vector has at most 400 of them.
HIGH_WEIGHT_THRESHOLD = 0.05


def rank_neighbours(candidates: DataFrame, k: int, key: str = "id") -> DataFrame:
    """Return the ``k`` most similar candidates per key. Candidates must be distinct."""
    ranked = top_n_per_group(candidates, [key], k, similarity_sort_order("other"))
    return ranked.select(key, "place", "other", "cosine_similarity")


def compute_cosine_lower_bounds(
    query_entries: DataFrame, index_entries: DataFrame, postings_per_term: int
) -> DataFrame:
    """Compute partial cosines between each query and the top postings of its high-weight terms."""
    is_high_weight = col("weight") >= HIGH_WEIGHT_THRESHOLD
    top_postings = postings.champions(
        index_entries.filter(is_high_weight), postings_per_term
    )
    return postings.shared_products(query_entries.filter(is_high_weight), top_postings)


def find_nearest_from_lower_bounds(
    lower_bounds: DataFrame, query_entries: DataFrame, index_entries: DataFrame, k: int
) -> DataFrame:
    """Find the exact ``k`` nearest neighbours, given cosine ``lower_bounds`` for some pairs."""
    ranked = top_n_per_group(lower_bounds, ["id"], k, [desc("cosine_similarity")])
    thresholds = ranked.filter(col("place") == k).selectExpr(
        "id", "cosine_similarity AS floor"
    )
    with_thresholds = query_entries.join(thresholds, "id", "left").fillna(
        {"floor": 0.0}
    )
    return rank_neighbours(postings.cosines_above(with_thresholds, index_entries), k)


def find_nearest_by_tiles(
    query_blocks: EntryBlocks, index_blocks: EntryBlocks, k: int, key: str = "id"
) -> DataFrame:
    """Find the ``k`` most similar index vectors for each query ``key`` by tiled multiplication."""
    return rank_neighbours(best_in_tiles(query_blocks, index_blocks, k), k, key)


def _find_nearest_by_join(
    query_entries: DataFrame, index_entries: DataFrame, k: int
) -> DataFrame:
    return find_nearest_from_lower_bounds(
        compute_cosine_lower_bounds(query_entries, index_entries, 2 * k + 2),
        query_entries,
        index_entries,
        k,
    )


def find_nearest_among(
    query_entries: DataFrame, index_entries: DataFrame, k: int = DEFAULT_NUM_NEIGHBOURS
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each query ``id`` in materialized ``index_entries``."""
    if postings.meet_too_often(query_entries, index_entries):
        blocks = EntryBlocks(index_entries)
        return find_nearest_by_tiles(
            blocks if query_entries is index_entries else EntryBlocks(query_entries),
            blocks,
            k,
        )
    return _find_nearest_by_join(query_entries, index_entries, k)


def find_nearest_in_earlier_years(
    vectors: DataFrame, year_col: str, gaps: Column, k: int = DEFAULT_NUM_NEIGHBOURS
) -> DataFrame:
    """Find each vector's ``k`` nearest neighbours whose year is earlier by one of ``gaps``.

    ``vectors`` must be materialized unit vectors and ``gaps`` a constant array. The join replicates
    each vector once per gap. Tiles need only one copy, because they compare the years directly.
    """
    entries = postings.entries_of(vectors, year_col).filter("doc_freq > 1")
    if postings.meet_too_often(entries, entries):
        allowed_gaps = (
            vectors.sparkSession.range(1, numPartitions=1).select(gaps).first()[0]
        )

        def has_allowed_gap(
            tile: Tile, rows: np.ndarray, columns: np.ndarray
        ) -> np.ndarray:
            query_years = tile.left[year_col].to_numpy()
            index_years = tile.right[year_col].to_numpy()
            return np.isin(
                query_years[rows] - index_years[columns], allowed_gaps, kind="sort"
            )

        blocks = EntryBlocks(entries, ["id", year_col])
        return rank_neighbours(best_in_tiles(blocks, blocks, k, has_allowed_gap), k)
    query_entries = postings.entries_of(vectors, within=year_col).filter("doc_freq > 1")
    shifted = vectors.withColumn("gap", explode(gaps))
    shifted = shifted.withColumn(
        year_col, (col(year_col) + col("gap")).cast(vectors.schema[year_col].dataType)
    )
    index_entries = materialize(
        postings.entries_of(shifted, within=year_col).filter("doc_freq > 1"), "postings"
    )
    return find_nearest_among(query_entries, index_entries, k)


def find_nearest_neighbours(
    vectors: VectorSet, k: int = DEFAULT_NUM_NEIGHBOURS
) -> DataFrame:
    """For each ``id``, find the ``k`` ``other`` vectors with the highest positive cosine.

    The result is materialized, and the much larger intermediate tables and shuffles are cleaned up.
    """

    def search(vector_set: VectorSet) -> DataFrame:
        entries = postings.entries_of(vector_set.table).filter("doc_freq > 1")
        if postings.meet_too_often(entries, entries):
            blocks = VectorBlocks(postings.shared_parts(vector_set.table))
            return find_nearest_by_tiles(blocks, blocks, k)
        entries = materialize(entries, "postings")
        return _find_nearest_by_join(entries, entries, k)

    with provisional(
        vectors.table.sparkSession, lambda: vectors.neighbours_by(search, k)
    ) as neighbours:
        return materialize(neighbours, "neighbours")


def find_nearest_for_queries(
    queries: DataFrame,
    index_entries: DataFrame,
    k: int = DEFAULT_NUM_NEIGHBOURS,
    key: str = "id",
) -> DataFrame:
    """Find the ``k`` nearest neighbours for each query ``key``, excluding the query's own id.

    ``queries`` must be unit vectors and ``index_entries`` must be materialized. A small batch is
    joined without shuffling the index. A large batch uses tiled multiplication.
    """
    extra_cols = {key} - {"id"}
    query_entries = materialize(postings.entries_of(queries, *extra_cols), "asking")
    if postings.meet_too_often(query_entries, index_entries):
        return find_nearest_by_tiles(
            EntryBlocks(query_entries, ["id", *extra_cols]),
            EntryBlocks(index_entries),
            k,
            key,
        )
    return rank_neighbours(
        postings.shared_products(query_entries, index_entries), k, key
    )
