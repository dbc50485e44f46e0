"""Queries on the author influence network built from the archive's ``ebooks``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quirework.operators import lineage, network
from quirework.operators.network import DEFAULT_WINDOW
from quirework.queries.sql_fragments import HEADERS, NETWORK, rounded_ratio_sql, place
from quirework.sources.archive import Archive


def _credits(spark: SparkSession, folder: str) -> DataFrame:
    return network.extract_authorship(Archive(spark, folder).table("ebooks"))


def valid_books(spark: SparkSession, folder: str) -> DataFrame:
    """Return the books included in the network: those with both an author and a release year."""
    return network.valid_books(_credits(spark, folder))


VALID_BOOKS_SQL = f"""
WITH {HEADERS}
SELECT file_name, author, lenient_year AS release_year
FROM headers WHERE author IS NOT NULL AND lenient_year IS NOT NULL
"""


def author_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the books included in the network and those missing an author or release year."""
    return network.author_coverage(_credits(spark, folder))


AUTHOR_COVERAGE_SQL = f"""
WITH {HEADERS}
SELECT count(*) AS total_books, count(author || lenient_year) AS valid_books,
       count(*) - count(author) AS missing_author, count(*) - count(lenient_year) AS missing_year,
       count(*) - count(author || lenient_year) AS missing_either
FROM headers
"""


def author_first_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the network's vertices, with each author's first and last release year."""
    return network.build_author_vertices(_credits(spark, folder))


AUTHOR_FIRST_YEAR_SQL = f"WITH {NETWORK} SELECT * FROM authors"


def author_degrees(
    spark: SparkSession, folder: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Return each author's out-degree and in-degree.

    See ``plans.reports.build_network_reports`` for the full job, including the edge and
    leaderboard reports.
    """
    return network.compute_author_degrees(author_first_year(spark, folder), window)


AUTHOR_DEGREES_SQL = f"WITH {NETWORK} SELECT * FROM degrees"


def out_degrees(
    spark: SparkSession, folder: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Return the out-degree of each author with at least one outgoing edge."""
    degrees_df = author_degrees(spark, folder, window)
    return degrees_df.select("author", "out_degree").filter(col("out_degree") > 0)


OUT_DEGREES_SQL = f"""
WITH {NETWORK} SELECT influencer AS author, count(*) AS out_degree FROM edges GROUP BY influencer
"""


def in_degrees(
    spark: SparkSession, folder: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Return the in-degree of each author with at least one incoming edge."""
    degrees_df = author_degrees(spark, folder, window)
    return degrees_df.select("author", "in_degree").filter(col("in_degree") > 0)


IN_DEGREES_SQL = f"""
WITH {NETWORK} SELECT influenced AS author, count(*) AS in_degree FROM edges GROUP BY influenced
"""


def influence_edges(
    spark: SparkSession, folder: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Return edges from each author to all authors first released 1 to ``window`` years later."""
    return network.influence_edges(author_first_year(spark, folder), window)


INFLUENCE_EDGES_SQL = f"WITH {NETWORK} SELECT * FROM edges"


def earliest_edges(
    spark: SparkSession, folder: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Return the first 15 edges, ordered by the source author's first release year."""
    return network.earliest_edges(author_first_year(spark, folder), window)


EARLIEST_EDGES_SQL = f"""
WITH {NETWORK}
SELECT {place("influencer_year, influencer, influenced")}, * FROM edges QUALIFY place <= 15
"""


def degree_summary(
    spark: SparkSession, folder: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Return the network's vertex and edge counts and its mean and maximum degrees."""
    return network.degree_summary(author_first_year(spark, folder), window)


DEGREE_SUMMARY_SQL = f"""
WITH {NETWORK}
SELECT count(*) AS authors, (SELECT count(*) FROM edges) AS edges,
       avg(in_degree) AS avg_in_degree, avg(out_degree) AS avg_out_degree,
       max(in_degree) AS max_in_degree, max(out_degree) AS max_out_degree
FROM degrees
"""


def edge_count(
    spark: SparkSession, folder: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Count the edges without materializing the edge list."""
    return degree_summary(spark, folder, window).select("edges")


EDGE_COUNT_SQL = f"WITH {NETWORK} SELECT count(*) AS edges FROM edges"


def degree_leaders(
    spark: SparkSession, folder: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Return the top authors by total degree, in-degree and out-degree."""
    return network.degree_leaders(author_degrees(spark, folder, window))


DEGREE_LEADERS_SQL = f"""
WITH {NETWORK}
SELECT board, {place("degree DESC, author", "board")}, author, in_degree, out_degree, total_degree
FROM (SELECT *, unnest(['total', 'in', 'out']) AS board,
             unnest([total_degree, in_degree, out_degree]) AS degree
      FROM degrees)
QUALIFY place <= CASE board WHEN 'total' THEN 20 ELSE 5 END
"""


def top_total_degree(
    spark: SparkSession, folder: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Return the top 20 authors by total degree."""
    top_df = network.build_degree_leaderboard(
        author_degrees(spark, folder, window), "total"
    )
    return top_df.select("author", "out_degree", "in_degree", "total_degree")


TOP_TOTAL_DEGREE_SQL = f"""
SELECT author, out_degree, in_degree, total_degree FROM ({DEGREE_LEADERS_SQL}) WHERE board = 'total'
"""


def top_in_degree(
    spark: SparkSession, folder: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Return the top five authors by in-degree (the most influenced)."""
    top_df = network.build_degree_leaderboard(
        author_degrees(spark, folder, window), "in"
    )
    return top_df.select("author", "in_degree", "out_degree")


TOP_IN_DEGREE_SQL = f"""
SELECT author, in_degree, out_degree FROM ({DEGREE_LEADERS_SQL}) WHERE board = 'in'
"""


def top_out_degree(
    spark: SparkSession, folder: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Return the top five authors by out-degree (the most influential)."""
    top_df = network.build_degree_leaderboard(
        author_degrees(spark, folder, window), "out"
    )
    return top_df.select("author", "out_degree", "in_degree")


TOP_OUT_DEGREE_SQL = f"""
SELECT author, out_degree, in_degree FROM ({DEGREE_LEADERS_SQL}) WHERE board = 'out'
"""


def window_sweep(
    spark: SparkSession, folder: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Compare edge counts and mean degrees across window sizes, in years."""
    return network.window_sweep(author_first_year(spark, folder), default=window)


WINDOW_SWEEP_SQL = f"""
WITH {NETWORK},
gaps AS (
    SELECT b.first_year - a.first_year AS gap
    FROM authors a JOIN authors b ON b.first_year > a.first_year),
sizes AS (
    SELECT window_years, count(gap) AS edges, (SELECT count(*) FROM authors) AS vertices
    FROM (VALUES (1), (2), (5), (10), (20)) windows(window_years)
    LEFT JOIN gaps ON gap <= window_years GROUP BY window_years)
SELECT window_years, edges, coalesce({rounded_ratio_sql("edges", "vertices")}, 0) AS avg_in_degree,
       avg_in_degree AS avg_out_degree, window_years = 5 AS is_default
FROM sizes
"""


def year_to_year_flows(
    spark: SparkSession, folder: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Count edges by source and destination first year, giving a result small enough to chart."""
    return network.year_to_year_flows(author_first_year(spark, folder), window)


YEAR_TO_YEAR_FLOWS_SQL = f"""
WITH {NETWORK}
SELECT influencer_year, influenced_year, count(DISTINCT influencer) AS influencers,
       count(DISTINCT influenced) AS influenced_authors, count(*) AS edges,
       count(*) / sum(count(*)) OVER () AS edge_share
FROM edges GROUP BY influencer_year, influenced_year
"""


def author_pagerank(
    spark: SparkSession, folder: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Rank authors by PageRank, which accounts for both direct and indirect successors."""
    return lineage.compute_author_pagerank(author_first_year(spark, folder), window)


def author_generations(
    spark: SparkSession, folder: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Return each author's era (connected component) and longest-path depth in the network."""
    return lineage.compute_author_generations(author_first_year(spark, folder), window)


def influence_reach(
    spark: SparkSession, folder: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Count the authors reachable from each author and the hops needed to reach them."""
    return lineage.compute_influence_reach(author_first_year(spark, folder), window)
