"""Influence metrics for the author network: eras, generations, reach and PageRank.

As in ``network``, metrics are computed on cohorts (at most one row per four-digit year) and joined
back to the authors. Edges only point forward in time, so a single pass over the years gives exact
results where a general graph would need many passes over its edges.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    first,
    lag,
    nullifzero,
    row_number,
    try_divide,
    when,
)

from quirework.operators.network import DEFAULT_WINDOW, count_authors_by_cohort
from quirework.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


def compute_author_generations(
    authors: DataFrame, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Return each author's era (connected component) and depth along its longest path.

    An era is labelled by its earliest author and ends when the gap to the next ``first_year``
    exceeds ``window``. Its longest path visits each of its years. An era with only one year has
    no edges, so each of its authors forms a singleton era.
    """
    by_year = Window.orderBy("first_year")
    is_era_start = col("first_year") - lag("first_year").over(by_year) > window
    by_era = Window.partitionBy("era").orderBy("first_year")
    whole_era = by_era.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cohorts = (
        authors.groupBy("first_year")
        .agg(count("*").alias("authors"), F.min("author").alias("first_name"))
        .withColumn("opens_era", is_era_start)
        .withColumn("era", count_if("opens_era").over(by_year))
        .select(
            "first_year",
            (count("*").over(whole_era) > 1).alias("connected"),
            first("first_name").over(whole_era).alias("founder"),
            F.sum("authors").over(whole_era).alias("members"),
            (row_number().over(by_era) - 1).alias("generation"),
        )
    )
    is_connected = col("connected")
    return authors.join(broadcast(cohorts), "first_year").select(
        "author",
        when(is_connected, col("founder"))
        .otherwise(col("author"))
        .alias("era_founder"),
        when(is_connected, col("members")).otherwise(1).alias("era_size"),
        "generation",
    )


def _sweep_cohorts(
    authors: DataFrame, sweep: Callable[[np.ndarray, np.ndarray], dict], schema: str
) -> DataFrame:
    """Apply ``sweep`` to the sorted cohort years and sizes, and join the result to ``authors``.

    ``schema`` is the DDL string for the columns that ``sweep`` returns.
    """

    def apply_sweep(cohorts: pd.DataFrame) -> pd.DataFrame:
        cohorts = cohorts.sort_values("first_year")
        years = cohorts["first_year"].to_numpy()
        return pd.DataFrame(
            {"first_year": years, **sweep(years, cohorts["authors"].to_numpy())}
        )

    metrics = (
        count_authors_by_cohort(authors)
        .groupBy()
        .applyInPandas(apply_sweep, f"first_year int, {schema}")
    )
    return authors.join(broadcast(metrics), "first_year")


def compute_influence_reach(
    authors: DataFrame, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Return the number of authors reachable from each author, with mean and maximum hops."""

    def sweep(years: np.ndarray, sizes: np.ndarray) -> dict:
        # A shortest path always jumps to the latest year within the window.
        next_hop = np.searchsorted(years, years + window, side="right") - 1
        cumulative_sizes = np.cumsum(sizes)
        reach, total_hops, max_hops = np.zeros((3, len(years)), dtype=np.int64)
        for src in np.flatnonzero(next_hop > np.arange(len(years)))[::-1]:
            dst = next_hop[src]
            reach[src] = cumulative_sizes[dst] - cumulative_sizes[src] + reach[dst]
            total_hops[src] = reach[src] + total_hops[dst]
            max_hops[src] = 1 + max_hops[dst]
        return {"reach": reach, "all_hops": total_hops, "max_hops": max_hops}

    return _sweep_cohorts(
        authors, sweep, "reach bigint, all_hops bigint, max_hops int"
    ).select(
        "author",
        "reach",
        try_divide("all_hops", "reach").alias("mean_hops"),
        nullifzero("max_hops").alias("max_hops"),
    )


def compute_author_pagerank(
    authors: DataFrame, window: int = DEFAULT_WINDOW, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank with rank flowing from authors to their influencers. Scores sum to 1."""

    def sweep(years: np.ndarray, sizes: np.ndarray) -> dict:
        # Teleportation and dangling vertices (authors without influencers) contribute equally to
        # every author, so any uniform initial rank gives the solution after normalization.
        first_influencer = np.searchsorted(years, years - window)
        ranks = np.ones(len(years))
        for src in np.flatnonzero(first_influencer < np.arange(len(years)))[::-1]:
            influencers = slice(first_influencer[src], src)
            ranks[influencers] += (
                damping * ranks[src] * sizes[src] / sizes[influencers].sum()
            )
        return {"score": ranks / (ranks @ sizes)}

    return _sweep_cohorts(authors, sweep, "score double").select(
        "author", "first_year", "score"
    )
