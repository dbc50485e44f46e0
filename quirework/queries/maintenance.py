"""Queries that ingest the archive's ``raw_files``, publish its tables and apply its deliveries.

Queries that accept ``target`` store their tables there and can be rerun against the same path.
If it is omitted, they use a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quirework.operators import audits, network
from quirework.operators.deliveries import apply_deliveries, split_by_arrival_time
from quirework.plans.corpus_report import publish_corpus_report
from quirework.plans.ingest import IngestionStore
from quirework.plans.maintenance import BookTable, CatalogueHistory, DocumentFrequencies
from quirework.plans.vector_store import VectorStore, compute_vector_drift
from quirework.queries.sql_fragments import (
    MERGED_DELIVERIES,
    NETWORK,
    TERMS,
    VECTORS,
    WORDS,
    headers_cte,
    network_ctes,
    terms_ctes,
    vectors_of,
)
from quirework.scratch import materialize, scratch_path
from quirework.sources.archive import Archive
from quirework.sources.decoding import filter_accepted_files


def ingest_book_files(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Ingest the raw files into a stored corpus and return a manifest of each file's outcome."""
    store = IngestionStore(spark, target or scratch_path(spark, "intake"))
    store.ingest(Archive(spark, folder).table("raw_files"))
    return store.manifest()


def encoding_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the files' declared encodings with those detected from their bytes."""
    return audits.audit_encodings(
        filter_accepted_files(Archive(spark, folder).table("raw_files"))
    )


def corpus_report_run(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish word counts, catalogue, top terms and author degrees, and summarize each table."""
    archive = Archive(spark, folder)
    target = target or scratch_path(spark, "report")
    return publish_corpus_report(archive.books, archive.tokenizer, target)


CORPUS_REPORT_RUN_SQL = f"""
WITH text_lines AS (
    SELECT file_name, 0 AS byte_offset, text AS line, NULL AS loaded_at FROM ebooks),
{WORDS}, {NETWORK}, {VECTORS}
SELECT 'word_counts' AS table_name, count(DISTINCT word) AS row_count, count(*) AS control_total
FROM words
UNION ALL SELECT 'catalogue', count(*), count(title) FROM headers
UNION ALL SELECT 'top_terms', count(*), count(DISTINCT file_name) FROM vectors
UNION ALL SELECT 'author_degrees', count(*), (SELECT count(*) FROM edges) FROM authors
"""


def corpus_merge_deliveries(
    spark: SparkSession, folder: str, target: str | None = None, loads: int = 3
) -> DataFrame:
    """Return the stored corpus after merging deliveries in ``loads`` batches by arrival time."""
    archive = Archive(spark, folder)
    corpus = BookTable(spark, target or scratch_path(spark, "corpus"))
    corpus.start_from(archive.table("ebooks"))
    for batch_df in split_by_arrival_time(archive.table("book_deliveries"), loads):
        corpus.apply(batch_df)
    return corpus.current().select("file_name", "text", "delivery_id", "changed_at")


CORPUS_MERGE_DELIVERIES_SQL = f"WITH {MERGED_DELIVERIES} SELECT * FROM merged"


def catalogue_history(
    spark: SparkSession, folder: str, target: str | None = None, loads: int = 2
) -> DataFrame:
    """Build the catalogue's SCD Type 2 history in ``loads`` batches by delivery arrival time."""
    archive = Archive(spark, folder)
    history = CatalogueHistory(spark, target or scratch_path(spark, "history"))
    history.start_from(archive.table("ebooks"))
    for batch_df in split_by_arrival_time(archive.table("book_deliveries"), loads):
        history.apply(batch_df)
    return history.versions()


CATALOGUE_HISTORY_SQL = f"""
WITH events AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY file_name
                                     ORDER BY changed_at NULLS FIRST, delivery_id) AS valid_to
    FROM (SELECT DISTINCT file_name, delivery_id, changed_at, withdrawn, text FROM book_deliveries
          UNION ALL SELECT file_name, NULL, NULL, false, text FROM ebooks)),
{headers_cte("events")}
SELECT file_name,
       row_number() OVER (PARTITION BY file_name
                          ORDER BY changed_at NULLS FIRST, delivery_id)::INTEGER AS version_no,
       delivery_id, changed_at AS valid_from, valid_to, title, release_date, language, encoding
FROM headers WHERE NOT withdrawn
"""


def idf_incremental(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Incrementally update document frequencies and IDF from the books changed by deliveries."""
    archive = Archive(spark, folder)
    store = DocumentFrequencies(
        spark, target or scratch_path(spark, "idf"), archive.tokenizer
    )
    store.start_from(archive.books)
    store.apply(archive.table("book_deliveries"))
    baseline_df = store.frequencies(0).withColumnRenamed(
        "doc_freq", "previous_doc_freq"
    )
    return (
        store.idf().join(baseline_df, "word", "left").fillna({"previous_doc_freq": 0})
    )


IDF_INCREMENTAL_SQL = f"""
WITH {TERMS}, {MERGED_DELIVERIES}, {terms_ctes("merged", "new_")}
SELECT word, count(*) AS doc_freq,
       ln(((SELECT count(*) FROM merged) + 1) / (count(*) + 1)) + 1 AS idf,
       (SELECT count(*) FROM counts WHERE counts.word = new_counts.word) AS previous_doc_freq
FROM new_counts GROUP BY word
"""


def vector_store_refresh(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Refresh the vector store from the deliveries and return each vector's drift."""
    archive = Archive(spark, folder)
    store = VectorStore(spark, target or scratch_path(spark, "vector-store"))
    store.start_from(archive.books, archive.tokenizer)
    store.refresh(archive.table("book_deliveries"), archive.tokenizer)
    return compute_vector_drift(store.as_of(0).vectors, store.newest().vectors)


VECTOR_STORE_REFRESH_SQL = f"""
WITH {VECTORS}, {MERGED_DELIVERIES}, {terms_ctes("merged", "new_")},
new_weights AS (
    SELECT file_name, word,
           tf * (ln(((SELECT count(*) FROM merged) + 1) / (count(*) OVER (PARTITION BY word) + 1))
                 + 1) AS tfidf
    FROM new_counts),
{vectors_of("new_weights", "new_vectors")}
SELECT file_name,
       CASE WHEN count(a.norm) = 0 THEN 'added' WHEN count(b.norm) = 0 THEN 'removed'
            ELSE 'kept' END AS status,
       count_if(a.norm IS NULL)::INTEGER AS terms_entered,
       count_if(b.norm IS NULL)::INTEGER AS terms_left, max(b.norm) AS norm,
       coalesce(sum(a.tfidf * b.tfidf), 0) / (max(a.norm) * max(b.norm)) AS cosine_to_previous
FROM vectors a FULL JOIN new_vectors b USING (file_name, word) GROUP BY file_name
"""


def network_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the network's authors, first years and degrees before and after the deliveries."""
    archive = Archive(spark, folder)
    before_df = materialize(
        network.extract_authorship(archive.table("ebooks")), "authorship"
    )
    after_df = apply_deliveries(
        before_df, network.extract_authorship(archive.table("book_deliveries"))
    )
    return network.diff_degree_tables(
        network.compute_author_degrees(network.build_author_vertices(before_df)),
        network.compute_author_degrees(network.build_author_vertices(after_df)),
    )


NETWORK_CHANGES_SQL = f"""
WITH {NETWORK}, {MERGED_DELIVERIES}, {headers_cte("merged", "new_headers")}, {network_ctes("new_headers", "new_")}
SELECT author,
       CASE WHEN a.first_year IS NULL THEN 'added' WHEN b.first_year IS NULL THEN 'removed'
            WHEN a.first_year <> b.first_year THEN 'moved' ELSE 'kept' END AS status,
       a.first_year AS old_first_year, b.first_year AS new_first_year,
       coalesce(b.out_degree, 0) - coalesce(a.out_degree, 0) AS out_degree_change,
       coalesce(b.in_degree, 0) - coalesce(a.in_degree, 0) AS in_degree_change
FROM degrees a FULL JOIN new_degrees b USING (author)
"""
