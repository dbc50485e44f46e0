"""The four corpus analyses. All except the word count return a set of named report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from quirework.functions.text import Tokenizer
from quirework.operators import catalogue, network, weighting
from quirework.operators.similarity.single import similar_books
from quirework.operators.similarity.threshold import find_closest_pairs
from quirework.operators.similarity.vectors import VectorSet
from quirework.operators.words import word_count
from quirework.scratch import materialize
from quirework.sources.folders import OPTIONAL_CODECS, read_lines
from quirework.sources.sinks import read_word_counts, write_word_counts

DEFAULT_BOOK = "10.txt"
BOOK_PAIR_RENAMES = {"id": "book_a", "other": "book_b"}

# Maps file extensions to compression format names.
COMPRESSION_BY_SUFFIX = {".gz": "gzip", ".bz2": "bzip2", ".deflate": "deflate"}

Reports = dict[str, DataFrame]


def count_words_in_folder(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write word counts for the files in ``source`` to ``target`` and return the stored counts."""
    write_word_counts(word_count(read_lines(spark, source)), target)
    return read_word_counts(spark, target)


def count_words_by_format(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Count words like ``count_words_in_folder``, also returning a count per file format.

    Supports plain text and every format in ``COMPRESSION_BY_SUFFIX``.
    """
    format_exprs = [
        when(col("file_name").endswith(suffix), name)
        for suffix, name in COMPRESSION_BY_SUFFIX.items()
    ]
    lines = read_lines(spark, source, OPTIONAL_CODECS)
    counts = word_count(
        lines.withColumn("format", coalesce(*format_exprs, lit("plain"))), "format"
    )
    format_counts = [
        F.sum(when(col("format") == name, col("count")).otherwise(0)).alias(
            f"{name}_count"
        )
        for name in ("plain", *COMPRESSION_BY_SUFFIX.values())
    ]
    totals = materialize(
        counts.groupBy("word").agg(F.sum("count").alias("count"), *format_counts),
        "words",
    )
    write_word_counts(totals, target)
    return totals


def build_catalogue_reports(books: DataFrame) -> Reports:
    """Build the catalogue, missing-value counts and distributions in one pass over the texts."""
    entries = materialize(catalogue.book_catalogue(books), "catalogue")
    return {
        "books_loaded": weighting.corpus_size(entries),
        "catalogue": entries,
        "metadata_missing": catalogue.metadata_missing(entries),
        "books_per_year": catalogue.books_per_year(entries),
        "language_distribution": catalogue.language_distribution(entries).orderBy(
            "place"
        ),
        "avg_title_length": catalogue.compute_average_title_length(entries),
    }


def build_similarity_reports(
    books: DataFrame,
    tokenizer: Tokenizer,
    book: str = DEFAULT_BOOK,
    terms_per_vector: int = weighting.TERMS_PER_VECTOR,
) -> Reports:
    """Report the top weights, most similar pairs, and the vector and neighbours of ``book``."""
    model = weighting.TfIdf(books, tokenizer)
    top_terms = materialize(model.top_terms(terms_per_vector), "top-terms")
    vectors = VectorSet.of(
        weighting.build_sparse_vectors(top_terms, ["file_name"], terms_per_vector)
    )
    books_loaded = weighting.corpus_size(model.bags)
    num_vectors = weighting.corpus_size(vectors.table).scalar()
    return {
        "books_loaded": books_loaded.withColumn("books_with_vector", num_vectors),
        "weight_leaders": weighting.weight_leaders(model),
        "book_vector": weighting.get_book_vector(top_terms, book).orderBy("place"),
        "top_similar_pairs": find_closest_pairs(vectors).withColumnsRenamed(
            BOOK_PAIR_RENAMES
        ),
        "similar_books": similar_books(top_terms, book, terms_per_vector),
    }


def build_network_reports(
    books: DataFrame, window: int = network.DEFAULT_WINDOW
) -> Reports:
    """Report the author network's coverage, degrees and leaderboards in one pass over the texts."""
    authorship = materialize(network.extract_authorship(books), "authorship")
    authors = materialize(network.build_author_vertices(authorship), "authors")
    degrees = network.compute_author_degrees(authors, window)
    return {
        "author_coverage": network.author_coverage(authorship),
        "author_degrees": degrees,
        "earliest_edges": network.earliest_edges(authors, window),
        "degree_summary": network.degree_summary(authors, window),
        "degree_leaders": network.degree_leaders(degrees),
        "window_sweep": network.window_sweep(authors, default=window),
    }
