"""Book and author similarity queries and similarity graphs for the archive's ``ebooks``.

The optional ``vectors`` argument points to a table written by ``book_vectors``. When given, that
table is used instead of recomputing TF-IDF weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quirework.operators import network, recommendations
from quirework.operators.catalogue import extract_header_fields
from quirework.operators.similarity import approximate, sieve, single, threshold
from quirework.operators.similarity.all_pairs import all_pairs
from quirework.operators.similarity.histogram import cosine_histogram
from quirework.operators.similarity.nearest import find_nearest_neighbours
from quirework.operators.similarity.vectors import VectorSet
from quirework.operators.weighting import TERMS_PER_VECTOR, book_lengths
from quirework.plans.reports import BOOK_PAIR_RENAMES, DEFAULT_BOOK
from quirework.plans.vector_store import VectorStore
from quirework.queries.inputs import (
    build_author_vectors,
    load_book_vectors,
    build_tfidf_model,
    load_top_terms,
)
from quirework.queries.sql_fragments import (
    AUTHOR_VECTORS,
    SIMILARITY_SORT_ORDER,
    COSINES,
    HEADERS,
    VECTORS,
    WEIGHTS,
    cosines_cte,
    place,
)
from quirework.scratch import materialize, provisional, scratch_path
from quirework.sources.archive import Archive
from quirework.sources.sinks import publish_table

AS_NEAREST_BOOK = {"id": "file_name", "other": "other_book"}


def similar_books(
    spark: SparkSession,
    folder: str,
    book: str = DEFAULT_BOOK,
    terms_per_vector: int = TERMS_PER_VECTOR,
    vectors: str | None = None,
) -> DataFrame:
    """Return the five books most similar to ``book``.

    See ``plans.reports.build_similarity_reports`` for the full job, including the term weight
    and book pair reports.
    """
    top_terms_df = load_top_terms(Archive(spark, folder), terms_per_vector, vectors)
    return single.similar_books(top_terms_df, book, terms_per_vector)


SIMILAR_BOOKS_SQL = f"""
WITH {COSINES}
SELECT {place(f"{SIMILARITY_SORT_ORDER}, other_book")}, other_book, cosine_similarity
FROM cosines WHERE book = '{DEFAULT_BOOK}' AND other_book <> book QUALIFY place <= 5
"""


def similarity_reasons(
    spark: SparkSession,
    folder: str,
    book: str = DEFAULT_BOOK,
    vectors: str | None = None,
) -> DataFrame:
    """Return the top ten contributing terms for each of the five books most similar to ``book``."""
    return single.get_top_shared_terms(
        load_top_terms(Archive(spark, folder), stored=vectors), book
    )


SIMILARITY_REASONS_SQL = f"""
WITH {VECTORS}
SELECT other_book, {place("round(contribution, 9) DESC, word", "other_book")}, word, contribution
FROM (SELECT b.file_name AS other_book, word, a.tfidf * b.tfidf / (a.norm * b.norm) AS contribution
      FROM vectors a JOIN vectors b USING (word) WHERE a.file_name = '{DEFAULT_BOOK}')
SEMI JOIN ({SIMILAR_BOOKS_SQL}) USING (other_book) QUALIFY place <= 10
"""


def truncation_sweep(
    spark: SparkSession, folder: str, book: str = DEFAULT_BOOK
) -> DataFrame:
    """Compare the five nearest neighbours of ``book`` across terms-per-vector cutoffs."""
    top_terms_df = build_tfidf_model(Archive(spark, folder)).top_terms(
        max(single.SWEEP_CUTOFFS)
    )
    return single.truncation_sweep(top_terms_df, book)


TRUNCATION_SWEEP_SQL = f"""
WITH {WEIGHTS},
cut AS (
    SELECT terms_kept, file_name, word,
           tfidf / sqrt(sum(tfidf * tfidf) OVER (PARTITION BY terms_kept, file_name)) AS weight
    FROM (SELECT *, {place("tfidf DESC, word", "file_name")} FROM weights)
    JOIN (VALUES (25), (50), (100), (200), (400)) cuts(terms_kept) ON place <= terms_kept),
nearest AS (
    SELECT terms_kept, {place(f"{SIMILARITY_SORT_ORDER}, other_book", "terms_kept")}, other_book,
           cosine_similarity
    FROM (SELECT terms_kept, b.file_name AS other_book,
                 sum(a.weight * b.weight) AS cosine_similarity
          FROM cut a JOIN cut b USING (terms_kept, word)
          WHERE a.file_name = '{DEFAULT_BOOK}' AND b.file_name <> a.file_name GROUP BY ALL)
    QUALIFY place <= 5)
SELECT *, other_book IN (SELECT other_book FROM nearest WHERE terms_kept = 200) AS in_default
FROM nearest
"""


def all_pairs_cosine(
    spark: SparkSession,
    folder: str,
    terms_per_vector: int = TERMS_PER_VECTOR,
    vectors: str | None = None,
) -> DataFrame:
    """Return the dot product and cosine similarity of all book pairs whose vectors share a term."""
    vector_set = load_book_vectors(Archive(spark, folder), terms_per_vector, vectors)
    return all_pairs(vector_set).withColumnsRenamed(BOOK_PAIR_RENAMES)


ALL_PAIRS_COSINE_SQL = f"""
WITH {COSINES}
SELECT book AS book_a, other_book AS book_b, dot_product, cosine_similarity
FROM cosines WHERE book < other_book
"""


def pair_dot_products(
    spark: SparkSession,
    folder: str,
    terms_per_vector: int = TERMS_PER_VECTOR,
    vectors: str | None = None,
) -> DataFrame:
    """Return the dot product of all book pairs whose vectors share a term."""
    return all_pairs_cosine(spark, folder, terms_per_vector, vectors).drop(
        "cosine_similarity"
    )


PAIR_DOT_PRODUCTS_SQL = (
    f"SELECT book_a, book_b, dot_product FROM ({ALL_PAIRS_COSINE_SQL})"
)


def top_similar_pairs(
    spark: SparkSession,
    folder: str,
    terms_per_vector: int = TERMS_PER_VECTOR,
    vectors: str | None = None,
) -> DataFrame:
    """Return the 20 most similar book pairs."""
    vector_set = load_book_vectors(Archive(spark, folder), terms_per_vector, vectors)
    return threshold.find_closest_pairs(vector_set).withColumnsRenamed(
        BOOK_PAIR_RENAMES
    )


TOP_SIMILAR_PAIRS_SQL = f"""
SELECT {place(f"{SIMILARITY_SORT_ORDER}, book_a, book_b")}, book_a, book_b, cosine_similarity
FROM ({ALL_PAIRS_COSINE_SQL}) QUALIFY place <= 20
"""


def similar_pairs_above_threshold(
    spark: SparkSession,
    folder: str,
    terms_per_vector: int = TERMS_PER_VECTOR,
    vectors: str | None = None,
) -> DataFrame:
    """Return all book pairs with cosine similarity >= 0.5, such as editions and sequels."""
    vector_set = load_book_vectors(Archive(spark, folder), terms_per_vector, vectors)
    return threshold.find_pairs_above(vector_set).withColumnsRenamed(BOOK_PAIR_RENAMES)


SIMILAR_PAIRS_ABOVE_THRESHOLD_SQL = f"""
WITH {COSINES}
SELECT book AS book_a, other_book AS book_b, cosine_similarity, shared_terms
FROM cosines WHERE book < other_book AND round(cosine_similarity, 6) >= 0.5
"""


def approx_similar_pairs(
    spark: SparkSession,
    folder: str,
    terms_per_vector: int = TERMS_PER_VECTOR,
    vectors: str | None = None,
) -> DataFrame:
    """Find book pairs with cosine similarity >= 0.5 by hashing, which may miss a few pairs."""
    vector_set = load_book_vectors(Archive(spark, folder), terms_per_vector, vectors)
    return sieve.find_approx_pairs_above(vector_set).withColumnsRenamed(
        BOOK_PAIR_RENAMES
    )


def nearest_books_for_all(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    terms_per_vector: int = TERMS_PER_VECTOR,
    vectors: str | None = None,
) -> DataFrame:
    """Publish a recommendation table of each book's five nearest neighbours to ``target``."""
    vector_set = load_book_vectors(Archive(spark, folder), terms_per_vector, vectors)
    neighbours_df = find_nearest_neighbours(vector_set).withColumnsRenamed(
        AS_NEAREST_BOOK
    )
    return publish_table(neighbours_df, target or scratch_path(spark, "nearest-books"))


NEAREST_BOOKS_FOR_ALL_SQL = f"""
WITH {COSINES}
SELECT book AS file_name, {place(f"{SIMILARITY_SORT_ORDER}, other_book", "book")}, other_book,
       cosine_similarity
FROM cosines WHERE other_book <> book QUALIFY place <= 5
"""


def approx_nearest_books(
    spark: SparkSession,
    folder: str,
    terms_per_vector: int = TERMS_PER_VECTOR,
    vectors: str | None = None,
) -> DataFrame:
    """Find five approximate nearest neighbours per book, for corpora too large for exact search."""
    vector_set = load_book_vectors(Archive(spark, folder), terms_per_vector, vectors)
    neighbours_df = approximate.near_neighbours(vector_set).select(
        "id", "other", "place", "cosine_similarity"
    )
    return neighbours_df.withColumnsRenamed(AS_NEAREST_BOOK)


def similar_books_for_lookups(
    spark: SparkSession,
    folder: str,
    terms_per_vector: int = TERMS_PER_VECTOR,
    vectors: str | None = None,
) -> DataFrame:
    """Return the five nearest books for each ``book_lookups`` request that specifies a book."""
    archive = Archive(spark, folder)
    vector_set = load_book_vectors(archive, terms_per_vector, vectors)
    return recommendations.answer_lookups(vector_set, archive.table("book_lookups"))


SIMILAR_BOOKS_FOR_LOOKUPS_SQL = f"""
SELECT lookup_id, place, other_book, cosine_similarity
FROM (SELECT DISTINCT lookup_id, file_name FROM book_lookups)
JOIN ({NEAREST_BOOKS_FOR_ALL_SQL}) USING (file_name)
"""


def vector_store_answers(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    book: str = DEFAULT_BOOK,
    terms_per_vector: int = TERMS_PER_VECTOR,
) -> DataFrame:
    """Initialize the vector store at ``target`` once and run the similarity queries against it."""
    archive = Archive(spark, folder)
    store = VectorStore(spark, target or scratch_path(spark, "vector-store"))
    store.start_from(archive.books, archive.tokenizer, terms_per_vector)
    return store.newest().answers(book, archive.table("book_lookups"))


VECTOR_STORE_ANSWERS_SQL = f"""
SELECT 'vector' AS question, file_name, place, word AS answer, tfidf AS score
FROM (WITH {VECTORS} SELECT * FROM vectors WHERE file_name = '{DEFAULT_BOOK}')
UNION ALL
SELECT 'pairs', book_a, place, book_b, cosine_similarity FROM ({TOP_SIMILAR_PAIRS_SQL})
UNION ALL
SELECT 'nearest', * FROM ({NEAREST_BOOKS_FOR_ALL_SQL})
WHERE file_name = '{DEFAULT_BOOK}' OR file_name IN (SELECT file_name FROM book_lookups)
"""


def similarity_histogram(
    spark: SparkSession,
    folder: str,
    terms_per_vector: int = TERMS_PER_VECTOR,
    vectors: str | None = None,
) -> DataFrame:
    """Bin cosine similarities for all pairs and same-author pairs, to help choose a threshold."""
    archive = Archive(spark, folder)
    vector_set = load_book_vectors(archive, terms_per_vector, vectors)
    histogram_df = cosine_histogram(
        vector_set, extract_header_fields(archive.books, "author").toDF("id", "label")
    )
    return histogram_df.withColumnRenamed("same_label_pairs", "same_author_pairs")


SIMILARITY_HISTOGRAM_SQL = f"""
WITH {HEADERS}, {COSINES},
books AS (SELECT file_name, author FROM headers SEMI JOIN vectors USING (file_name)),
pairs AS (
    SELECT least(round(coalesce(cosine_similarity, 0) * 1e6)::BIGINT // 50000, 19) AS bin_no,
           a.author = b.author AS same_author
    FROM books a JOIN books b ON a.file_name < b.file_name
    LEFT JOIN cosines ON book = a.file_name AND other_book = b.file_name)
SELECT bins.bin_no::INTEGER AS bin_no, count(pairs.bin_no) AS pair_count,
       count(*) FILTER (same_author) AS same_author_pairs
FROM range(20) bins(bin_no) LEFT JOIN pairs ON pairs.bin_no = bins.bin_no GROUP BY ALL
"""


def similar_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most similar authors for each author, based on their combined texts."""
    neighbours_df = find_nearest_neighbours(
        VectorSet(build_author_vectors(Archive(spark, folder)))
    )
    return neighbours_df.withColumnsRenamed({"id": "author", "other": "other_author"})


SIMILAR_AUTHORS_SQL = f"""
WITH {AUTHOR_VECTORS}, {cosines_cte("vectors", "vectors")}
SELECT book AS author, {place(f"{SIMILARITY_SORT_ORDER}, other_book", "book")}, other_book AS other_author,
       cosine_similarity
FROM cosines WHERE other_book <> book QUALIFY place <= 5
"""


def closest_influencers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each author's top three predecessors in the network by text similarity."""
    archive = Archive(spark, folder)
    authors_df = network.build_author_vertices(
        network.extract_authorship(archive.books)
    )
    return recommendations.closest_influencers(
        build_author_vectors(archive), authors_df
    )


CLOSEST_INFLUENCERS_SQL = f"""
WITH {AUTHOR_VECTORS}, {cosines_cte("vectors", "vectors")}
SELECT influenced, {place(f"{SIMILARITY_SORT_ORDER}, influencer", "influenced")}, influencer, year_gap,
       cosine_similarity
FROM edges JOIN cosines ON book = influenced AND other_book = influencer QUALIFY place <= 3
"""


def book_families(
    spark: SparkSession,
    folder: str,
    terms_per_vector: int = TERMS_PER_VECTOR,
    vectors: str | None = None,
) -> DataFrame:
    """Group editions and sequels into connected components linked by cosine similarity >= 0.5."""
    archive = Archive(spark, folder)
    vector_set = load_book_vectors(archive, terms_per_vector, vectors)
    return recommendations.book_families(archive.table("ebooks"), vector_set)


BOOK_FAMILIES_SQL = f"""
WITH RECURSIVE {COSINES},
links AS MATERIALIZED (SELECT * FROM cosines WHERE round(cosine_similarity, 6) >= 0.5),
kin(file_name, relative) AS (
    SELECT file_name, file_name FROM ebooks
    UNION SELECT file_name, other_book FROM kin JOIN links ON book = relative)
SELECT file_name, min(relative) AS family, count(*) AS family_size FROM kin GROUP BY file_name
"""


def _build_knn_graph(
    archive: Archive, neighbours: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the vertices (books with a vector) and edges of the k-nearest-neighbour graph.

    ``neighbours`` is an optional path to the stored result of ``nearest_books_for_all``, or of
    ``approx_nearest_books`` if the corpus is too large for exact search. If it is omitted, the
    exact search runs first.
    """
    if neighbours is None:
        with provisional(archive.spark, lambda: load_book_vectors(archive)) as vectors:
            return materialize(
                vectors.table.select("id"), "vertices"
            ), find_nearest_neighbours(vectors)
    vertices_df = (
        book_lengths(archive.books, archive.tokenizer).select("file_name").toDF("id")
    )
    edges_df = archive.spark.read.parquet(neighbours)
    return vertices_df, edges_df.withColumnsRenamed(
        {"file_name": "id", "other_book": "other"}
    )


def book_centrality(
    spark: SparkSession, folder: str, neighbours: str | None = None
) -> DataFrame:
    """Score each book by how often a random walk on the nearest-neighbour graph visits it."""
    vertices_df, edges_df = _build_knn_graph(Archive(spark, folder), neighbours)
    return recommendations.book_centrality(vertices_df, edges_df)


def reading_paths(
    spark: SparkSession,
    folder: str,
    book: str = DEFAULT_BOOK,
    neighbours: str | None = None,
) -> DataFrame:
    """Find shortest paths from ``book`` to all reachable books in the nearest-neighbour graph."""
    archive = Archive(spark, folder)
    _, edges_df = _build_knn_graph(archive, neighbours)
    return recommendations.reading_paths(archive.table("ebooks"), edges_df, book)


def book_communities(
    spark: SparkSession, folder: str, neighbours: str | None = None
) -> DataFrame:
    """Detect communities in the nearest-neighbour graph with ten label propagation iterations."""
    vertices_df, edges_df = _build_knn_graph(Archive(spark, folder), neighbours)
    return recommendations.book_communities(vertices_df, edges_df)
