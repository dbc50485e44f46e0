"""The author network: an edge runs to every author first released 1 to ``window`` years later.

The edge list is quadratic in the number of authors, but authors with the same first year have
the same neighbours. Everything except the edge list itself is therefore computed on *cohorts*,
with one row per first year. That table has at most ``NUM_POSSIBLE_YEARS`` rows, so it is safe to
broadcast and to sort in an unpartitioned window.

``authors`` has one row per ``author`` with their ``first_year``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnull,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from quirework.functions.headers import NUM_POSSIBLE_YEARS
from quirework.functions.numbers import rounded_ratio
from quirework.operators.catalogue import extract_header_fields
from quirework.operators.joins import skew_aware_join
from quirework.operators.ranking import top_n, top_n_per_group
from quirework.scratch import materialize

DEFAULT_WINDOW = 5
SWEEP_WINDOWS = (1, 2, 5, 10, 20)
LEADERBOARD_SIZES = {"total": 20, "in": 5, "out": 5}
EDGE_COLUMNS = (
    "influencer",
    "influenced",
    "influencer_year",
    "influenced_year",
    "year_gap",
)


def extract_authorship(books: DataFrame) -> DataFrame:
    """Replace ``text`` with ``author`` and ``release_year``, either of which may be null."""
    keep_cols = [name for name in books.columns if name != "text"]
    return extract_header_fields(
        books, "author", "release_year", keep=keep_cols, lenient=True
    )


def valid_books(authorship: DataFrame) -> DataFrame:
    """Keep the books eligible for the network: those with both an author and a release year."""
    return authorship.dropna(subset=["author", "release_year"])


def author_coverage(authorship: DataFrame) -> DataFrame:
    """Count the books eligible for the network and those excluded by each missing field."""
    missing_author = isnull("author")
    missing_year = isnull("release_year")
    return authorship.agg(
        count("*").alias("total_books"),
        count_if(~missing_author & ~missing_year).alias("valid_books"),
        count_if(missing_author).alias("missing_author"),
        count_if(missing_year).alias("missing_year"),
        count_if(missing_author | missing_year).alias("missing_either"),
    )


def build_author_vertices(authorship: DataFrame) -> DataFrame:
    """Build one vertex per author with their first year, last year and count of dated books."""
    return (
        valid_books(authorship)
        .groupBy("author")
        .agg(
            F.min("release_year").alias("first_year"),
            F.max("release_year").alias("last_year"),
            count("*").alias("book_count"),
        )
    )


def count_authors_by_cohort(authors: DataFrame) -> DataFrame:
    """Count ``authors`` per ``first_year``."""
    return authors.groupBy("first_year").agg(count("*").alias("authors"))


def _count_authors_in_range(min_offset: int, max_offset: int) -> Column:
    """Count the authors within an inclusive range of year offsets from each cohort."""
    if min_offset > max_offset:
        return lit(0).cast("bigint")
    range_window = Window.orderBy("first_year").rangeBetween(min_offset, max_offset)
    return zeroifnull(F.sum("authors").over(range_window))


def compute_cohort_degrees(
    authors: DataFrame, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Compute the ``out_degree`` and ``in_degree`` shared by all authors in each cohort."""
    return count_authors_by_cohort(authors).withColumns(
        {
            "out_degree": _count_authors_in_range(1, window),
            "in_degree": _count_authors_in_range(-window, -1),
        }
    )


def compute_author_degrees(
    authors: DataFrame, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Compute each author's out-degree, in-degree and total degree, including zeros."""
    return authors.join(
        broadcast(compute_cohort_degrees(authors, window)), "first_year"
    ).select(
        "author",
        "first_year",
        "out_degree",
        "in_degree",
        (col("out_degree") + col("in_degree")).alias("total_degree"),
    )


def allowed_year_gaps(window: int) -> Column:
    """Return the year gaps that produce an edge: 1 to ``window``, or none if ``window < 1``."""
    max_gap = max(0, min(window, NUM_POSSIBLE_YEARS))
    return array_remove(sequence(lit(0), lit(max_gap)), 0)


def _build_edge_join_sides(
    authors: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Build both sides of the equi-join on ``influenced_year`` that produces the edge list."""
    influencers = authors.select(
        col("author").alias("influencer"),
        col("first_year").alias("influencer_year"),
        explode(allowed_year_gaps(window)).alias("year_gap"),
    ).withColumn("influenced_year", col("influencer_year") + col("year_gap"))
    influenced = authors.select(
        col("author").alias("influenced"), col("first_year").alias("influenced_year")
    )
    return influencers, influenced


def influence_edges(authors: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Build the full edge list, spreading skewed years across multiple tasks."""
    vertices = materialize(authors.select("author", "first_year"), "authors")
    return skew_aware_join(
        *_build_edge_join_sides(vertices, window), ["influenced_year"]
    ).select(*EDGE_COLUMNS)


def earliest_edges(
    authors: DataFrame, window: int = DEFAULT_WINDOW, n: int = 15
) -> DataFrame:
    """Return the first ``n`` edges, ordered by influencer year and then by both author names.

    Only the first ``n`` names of each year can appear in the result, so only those are joined.
    """
    candidate_authors = top_n_per_group(authors, ["first_year"], n, ["author"])
    influencers, influenced = _build_edge_join_sides(candidate_authors, window)
    edges = influencers.join(influenced, "influenced_year")
    earliest_edges = top_n(edges, n, ["influencer_year", "influencer", "influenced"])
    return earliest_edges.select("place", *EDGE_COLUMNS)


def degree_summary(authors: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Compute author and edge counts, along with the mean and maximum degrees."""

    def sum_degrees(degree_col: str) -> Column:
        return F.sum(col("authors") * col(degree_col))

    return compute_cohort_degrees(authors, window).agg(
        zeroifnull(F.sum("authors")).alias("authors"),
        zeroifnull(sum_degrees("out_degree")).alias("edges"),
        (sum_degrees("in_degree") / F.sum("authors")).alias("avg_in_degree"),
        (sum_degrees("out_degree") / F.sum("authors")).alias("avg_out_degree"),
        F.max("in_degree").alias("max_in_degree"),
        F.max("out_degree").alias("max_out_degree"),
    )


def build_degree_leaderboard(
    degrees: DataFrame, degree_type: str, n: int | None = None
) -> DataFrame:
    """Return the top ``compute_author_degrees`` rows by ``"total"``, ``"in"`` or ``"out"`` degree."""
    top_authors = top_n(
        degrees,
        n or LEADERBOARD_SIZES[degree_type],
        [desc(f"{degree_type}_degree"), "author"],
    )
    return top_authors.select(
        "place", "author", "in_degree", "out_degree", "total_degree"
    )


def degree_leaders(degrees: DataFrame) -> DataFrame:
    """Union the total, in-degree and out-degree leaderboards into one table."""
    total, incoming, outgoing = (
        build_degree_leaderboard(degrees, degree_type).select(
            lit(degree_type).alias("board"), "*"
        )
        for degree_type in LEADERBOARD_SIZES
    )
    return total.unionByName(incoming).unionByName(outgoing)


def window_sweep(
    authors: DataFrame,
    windows: Sequence[int] = SWEEP_WINDOWS,
    default: int = DEFAULT_WINDOW,
) -> DataFrame:
    """Compute the edge count and mean degree for each window size."""
    out_degrees = array(*[_count_authors_in_range(1, window) for window in windows])
    edges_per_window = [
        struct(
            lit(window).alias("window_years"),
            zeroifnull(F.sum(col("authors") * col("out_degrees")[index])).alias(
                "edges"
            ),
        )
        for index, window in enumerate(windows)
    ]
    mean_degree = zeroifnull(rounded_ratio(col("edges"), col("vertices")))
    return (
        count_authors_by_cohort(authors)
        .withColumn("out_degrees", out_degrees)
        .agg(
            F.sum("authors").alias("vertices"),
            array(*edges_per_window).alias("windows"),
        )
        .select("vertices", inline("windows"))
        .select(
            "window_years",
            "edges",
            mean_degree.alias("avg_in_degree"),
            mean_degree.alias("avg_out_degree"),
            (col("window_years") == default).alias("is_default"),
        )
    )


def year_to_year_flows(authors: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Aggregate the network to one row per pair of first years connected by edges."""
    cohorts = count_authors_by_cohort(authors)
    lookahead_window = Window.orderBy("first_year").rangeBetween(0, max(window, 0))
    later_cohorts = collect_list(
        struct(
            col("first_year").alias("influenced_year"),
            col("authors").alias("influenced_authors"),
        )
    )
    edge_count = col("influencers") * col("influenced_authors")
    global_window = Window.partitionBy()
    return (
        cohorts.withColumns(
            {
                "later": later_cohorts.over(lookahead_window),
                "out_degree": _count_authors_in_range(1, window),
            }
        )
        .withColumn(
            "all_edges", F.sum(col("authors") * col("out_degree")).over(global_window)
        )
        .withColumnsRenamed({"first_year": "influencer_year", "authors": "influencers"})
        .select("influencer_year", "influencers", "all_edges", inline("later"))
        .filter(col("influenced_year") > col("influencer_year"))
        .select(
            "influencer_year",
            "influenced_year",
            "influencers",
            "influenced_authors",
            edge_count.alias("edges"),
            (edge_count / col("all_edges")).alias("edge_share"),
        )
    )


def diff_degree_tables(old_degrees: DataFrame, new_degrees: DataFrame) -> DataFrame:
    """Return each author's degree changes and status: added, removed, moved (new year) or kept."""
    old_year = col("old.first_year")
    new_year = col("new.first_year")
    status = (
        when(old_year.isNull(), "added")
        .when(new_year.isNull(), "removed")
        .when(old_year != new_year, "moved")
        .otherwise("kept")
    )
    degree_changes = [
        (zeroifnull(f"new.{degree_col}") - zeroifnull(f"old.{degree_col}")).alias(
            f"{degree_col}_change"
        )
        for degree_col in ("out_degree", "in_degree")
    ]
    return (
        old_degrees.alias("old")
        .join(new_degrees.alias("new"), "author", "full")
        .select(
            "author",
            status.alias("status"),
            old_year.alias("old_first_year"),
            new_year.alias("new_first_year"),
            *degree_changes,
        )
    )
