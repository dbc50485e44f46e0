"""TF-IDF models and vectors of an archive, shared as inputs by several queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from quirework.operators.similarity.vectors import VectorSet, normalize_vectors
from quirework.operators.weighting import (
    TERMS_PER_VECTOR,
    TfIdf,
    author_top_terms,
    from_book_vectors,
    build_sparse_vectors,
)
from quirework.scratch import provisional
from quirework.sources.archive import Archive


def build_tfidf_model(archive: Archive) -> TfIdf:
    return TfIdf(archive.books, archive.tokenizer)


def load_book_vectors(
    archive: Archive,
    terms_per_vector: int = TERMS_PER_VECTOR,
    stored: str | None = None,
) -> VectorSet:
    """Compute book vectors from the texts, or read the ``book_vectors`` table at ``stored``.

    A stored table must have been built with at least ``terms_per_vector`` terms per vector.
    """

    def build_vectors() -> DataFrame:
        if stored is None:
            return build_tfidf_model(archive).vectors(terms_per_vector)
        return from_book_vectors(archive.spark.read.parquet(stored), terms_per_vector)

    # The intermediate term bags, vocabulary and shuffle files take twice the space of the vectors.
    with provisional(archive.spark, build_vectors) as vectors:
        return VectorSet.of(vectors)


def load_top_terms(
    archive: Archive,
    terms_per_vector: int = TERMS_PER_VECTOR,
    stored: str | None = None,
) -> DataFrame:
    """Load book vectors as one row per book and term, with the term's rank in ``place``."""
    if stored is None:
        return build_tfidf_model(archive).top_terms(terms_per_vector)
    entries = archive.spark.read.parquet(stored).select(
        "file_name", posexplode("tfidf_vector")
    )
    ranked = entries.selectExpr("file_name", "col.*", "pos + 1 AS place")
    return ranked.filter(col("place") <= terms_per_vector)


def build_author_vectors(archive: Archive) -> DataFrame:
    """Build one normalized TF-IDF vector per author from their combined books."""
    top_terms = author_top_terms(archive.books, archive.tokenizer, TERMS_PER_VECTOR)
    return normalize_vectors(build_sparse_vectors(top_terms, ["author"]), "author")
