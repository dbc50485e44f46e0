"""A resumable job that publishes the main table of each analysis."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, zeroifnull

from quirework import filesystem
from quirework.functions.text import Tokenizer
from quirework.operators import network
from quirework.operators.catalogue import book_catalogue
from quirework.operators.weighting import TfIdf
from quirework.operators.words import word_count
from quirework.sources.sinks import publish_table

LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class _TableSpec:
    name: str
    build: Callable[[], DataFrame]
    control_total: str


def _build_table_specs(books: DataFrame, tokenizer: Tokenizer) -> list[_TableSpec]:
    def build_word_counts() -> DataFrame:
        return word_count(books.withColumnRenamed("text", "line"))

    def build_top_terms() -> DataFrame:
        return (
            TfIdf(books, tokenizer)
            .top_terms()
            .select("file_name", "word", "place", "tfidf")
        )

    def build_author_degrees() -> DataFrame:
        return network.compute_author_degrees(
            network.build_author_vertices(network.extract_authorship(books))
        )

    return [
        _TableSpec("word_counts", build_word_counts, "sum(count)"),
        _TableSpec("catalogue", lambda: book_catalogue(books), "count(title)"),
        _TableSpec("top_terms", build_top_terms, "count_if(place = 1)"),
        _TableSpec("author_degrees", build_author_degrees, "sum(out_degree)"),
    ]


def publish_corpus_report(
    books: DataFrame, tokenizer: Tokenizer, target: str
) -> DataFrame:
    """Publish any tables missing from ``target`` and return a summary of all four stored tables.

    Tables are published atomically, so a restart skips the completed ones. Consumers can reconcile
    their copies against ``control_total``, which counts words, titles, books and edges respectively.
    """
    spark = books.sparkSession
    summaries = []
    for spec in _build_table_specs(books, tokenizer):
        path = f"{target}/{spec.name}"
        if filesystem.exists(spark, path):
            LOG.info("keeping the finished table %s", path)
            published = spark.read.parquet(path)
        else:
            published = publish_table(spec.build(), path)
        summaries.append(
            published.agg(
                lit(spec.name).alias("table_name"),
                count("*").alias("row_count"),
                zeroifnull(expr(spec.control_total)).alias("control_total"),
            )
        )
    return reduce(DataFrame.unionByName, summaries)
