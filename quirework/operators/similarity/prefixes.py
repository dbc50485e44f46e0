"""Candidate pairs for a cosine threshold, generated by prefix filtering with no false negatives.

Order the terms of two vectors from rarest to most frequent. The terms from any position onwards
contribute at most the product of the two suffix norms, stored in ``tail`` (Cauchy-Schwarz). Once
that product falls below ``bound``, a pair can reach the threshold ``floor`` only if its partial
dot product already covers the difference. Only the rare prefix terms are joined, never the
frequent terms that nearly every pair shares. See Bayardo, Ma and Srikant, "Scaling Up All Pairs
Similarity Search" (2007), and Anastasiu and Karypis, "L2AP" (2014).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    greatest,
    inline,
    least,
    sqrt,
    when,
    xxhash64,
)

from quirework.operators.joins import skew_aware_join
from quirework.operators.similarity.blocks import EntryBlocks
from quirework.operators.similarity.postings import meet_too_often
from quirework.operators.similarity.tile import Tile
from quirework.scratch import materialize
from quirework.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# The bound as a fraction of the threshold. Lower values give longer prefixes and fewer candidates.
PREFIX_BOUND_RATIO = 0.85

PAIRS_PER_SORT = 2_000

# Exceeds the floating-point error from summing the same products in a different order.
ROUNDING_TOLERANCE = 1e-9


def explode_with_suffix_norms(vectors: DataFrame) -> DataFrame:
    """Explode ``VectorSet`` rows to one row per ``term``, with its suffix norm in ``tail``.

    Terms found in only one document are dropped. The rest are hashed to 64 bits, as in the postings.
    """
    entries = inline(arrays_zip("terms", "weights", "doc_freqs"))
    suffix_window = Window.partitionBy("number").orderBy(desc("doc_freq"), desc("word"))
    suffix_window = suffix_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    suffix_norm = sqrt(F.sum(col("weight") * col("weight")).over(suffix_window)).alias(
        "tail"
    )
    return (
        vectors.repartition("number")
        .select("number", entries.alias("word", "weight", "doc_freq"))
        .filter(col("doc_freq") > 1)
        .select("number", xxhash64("word").alias("term"), "weight", suffix_norm)
    )


def find_prefix_matches(entries: DataFrame, bound: float) -> DataFrame:
    """Return each pair of same-term entries whose suffix norm product is at least ``bound``.

    Each pair appears once, with one entry's columns prefixed by ``other_``. ``number`` is the
    smaller of the two vector numbers.
    """
    prefixes = materialize(entries.filter(col("tail") >= bound), "prefixes")
    return _join_prefixes(*_select_prefix_entries(prefixes, bound), bound)


def _select_prefix_entries(
    entries: DataFrame, bound: float
) -> tuple[DataFrame, DataFrame]:
    """Return the entries that can have the larger suffix norm in a match, and all prefix entries."""
    prefixes = entries.filter(col("tail") >= bound)
    # If the product of two norms is at least the bound, the larger is at least its square root.
    return prefixes.filter(col("tail") >= math.sqrt(bound)), prefixes


def _join_prefixes(
    high_norm_entries: DataFrame, prefixes: DataFrame, bound: float
) -> DataFrame:
    rename_map = {name: f"other_{name}" for name in prefixes.columns if name != "term"}
    unique_matches = (
        skew_aware_join(
            high_norm_entries, prefixes.withColumnsRenamed(rename_map), ["term"]
        )
        .filter(col("tail") * col("other_tail") >= bound)
        .filter("tail > other_tail OR (tail = other_tail AND number > other_number)")
    )
    pair_cols = ("number", "other_number")
    return unique_matches.withColumns(
        {"number": least(*pair_cols), "other_number": greatest(*pair_cols)}
    )


def generate_candidate_pairs(vectors: DataFrame, floor: float) -> DataFrame:
    """Return the distinct (``number``, ``other_number``) pairs whose cosine may reach ``floor``."""
    bound = floor * PREFIX_BOUND_RATIO
    min_prefix_score = floor * (1 - PREFIX_BOUND_RATIO)
    entries = materialize(explode_with_suffix_norms(vectors), "entries")
    high_norm_entries, prefixes = _select_prefix_entries(entries, bound)
    if meet_too_often(high_norm_entries, prefixes):
        # Tiles compute the full cosine locally, so only pairs that meet the threshold are emitted.
        blocks = EntryBlocks(_split_prefix_and_suffix(entries, bound))
        processor = partial(
            _find_candidates_in_tiles, floor=floor, bound=bound, needed=min_prefix_score
        )
        return blocks.among_themselves(processor, "number bigint, other_number bigint")
    matches = _join_prefixes(high_norm_entries, prefixes, bound)
    is_candidate = F.sum(col("weight") * col("other_weight")) >= min_prefix_score
    pairs = matches.groupBy("number", "other_number").agg(is_candidate.alias("enough"))
    return pairs.filter("enough").drop("enough")


def _split_prefix_and_suffix(entries: DataFrame, bound: float) -> DataFrame:
    """Move suffix entries to ``rest_term`` and ``rest_weight``, leaving prefix entries in place."""
    is_prefix = col("tail") >= bound
    prefix_cols = [
        when(is_prefix, col(name)).alias(name) for name in ("term", "weight", "tail")
    ]
    suffix_cols = [
        when(~is_prefix, col(name)).alias(f"rest_{name}") for name in ("term", "weight")
    ]
    return entries.select(col("number").alias("id"), *prefix_cols, *suffix_cols)


def _find_candidates_in_tiles(
    tiles: Iterator[Tile], floor: float, bound: float, needed: float
) -> Iterator[pa.Table]:
    for tile in tiles:
        left_ids = tile.left["id"].to_numpy()
        right_ids = tile.right["id"].to_numpy()
        for rows, columns, prefix_scores in _sum_prefix_products(tile, bound):
            is_unique_pair = (rows < columns) | (not tile.is_square)
            candidates = np.flatnonzero((prefix_scores >= needed) & is_unique_pair)
            for start in range(0, len(candidates), PAIRS_PER_SORT):
                batch = candidates[start : start + PAIRS_PER_SORT]
                verified = batch[
                    _compute_full_cosines(tile, rows[batch], columns[batch])
                    >= floor - ROUNDING_TOLERANCE
                ]
                pair_ids = left_ids[rows[verified]], right_ids[columns[verified]]
                yield pa.table(
                    {
                        "number": np.minimum(*pair_ids),
                        "other_number": np.maximum(*pair_ids),
                    }
                )


def _compute_full_cosines(
    tile: Tile, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the cosines of the given tile cells from both prefix and suffix entries."""
    sides = tile.left.take(rows), tile.right.take(columns)

    def concat_entries(
        name: str, extract: Callable[[pa.Array], pa.Array]
    ) -> np.ndarray:
        list_arrays = [
            side[col_name].combine_chunks()
            for side in sides
            for col_name in (name, f"rest_{name}")
        ]
        return np.concatenate([extract(array).to_numpy() for array in list_arrays])

    pair_indices = concat_entries("terms", pc.list_parent_indices)
    terms = concat_entries("terms", pc.list_flatten)
    order = np.lexsort((terms, pair_indices))
    pair_indices = pair_indices[order]
    terms = terms[order]
    weights = concat_entries("weights", pc.list_flatten)[order]
    matches = np.flatnonzero(
        (pair_indices[1:] == pair_indices[:-1]) & (terms[1:] == terms[:-1])
    )
    return np.bincount(
        pair_indices[matches], weights[matches] * weights[matches + 1], len(rows)
    )


def _sum_prefix_products(tile: Tile, bound: float) -> Iterator[tuple[np.ndarray, ...]]:
    left_norms, right_norms = (
        pc.list_flatten(side["tails"]).to_numpy() for side in (tile.left, tile.right)
    )
    return tile.sums(
        lambda left_idx, right_idx: left_norms[left_idx] * right_norms[right_idx]
        >= bound
    )
