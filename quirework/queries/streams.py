"""Streaming jobs that each process all available files of an archive table and then stop.

A job stores its checkpoint and tables at ``target``, so a rerun with the same path processes only
new files. If ``target`` is omitted, it uses a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quirework.queries.sql_fragments import (
    SIMILARITY_SORT_ORDER,
    CONTENT_WORDS,
    MERGED_DELIVERIES,
    VECTORS,
    WORDS,
    cosines_cte,
    headers_cte,
    network_ctes,
    place,
    terms_ctes,
    vectors_of,
)
from quirework.scratch import scratch_path
from quirework.sources.archive import Archive
from quirework.streaming import books, lines
from quirework.streaming.job import StreamingJob


def _run_streaming_job(
    job_class: type[StreamingJob],
    archive: Archive,
    target: str | None,
    *job_args: object,
) -> DataFrame:
    job = job_class(
        archive.spark, target or scratch_path(archive.spark, "stream"), *job_args
    )
    return job.catch_up(archive.path(job.input_table))


def stream_word_count(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Maintain running word counts over the stream of lines."""
    return _run_streaming_job(lines.RunningWordCount, Archive(spark, folder), target)


STREAM_WORD_COUNT_SQL = f"""
WITH {WORDS}
SELECT word, count(*) AS count, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM words GROUP BY word
"""


def stream_daily_top_words(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return the ten most frequent words per load date, excluding stop words."""
    archive = Archive(spark, folder)
    return _run_streaming_job(
        lines.DailyTopWords, archive, target, archive.tokenizer.stop_words
    )


STREAM_DAILY_TOP_WORDS_SQL = f"""
WITH {CONTENT_WORDS}
SELECT load_day, {place("count(*) DESC, word", "load_day")}, word, count(*) AS count
FROM (SELECT make_timestamp(epoch_us(loaded_at))::DATE AS load_day, word FROM content_words)
GROUP BY load_day, word QUALIFY place <= 10
"""


def stream_catalogue(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Update the catalogue from the delivery stream."""
    archive = Archive(spark, folder)
    return _run_streaming_job(
        books.LiveCatalogue, archive, target, archive.table("ebooks")
    )


STREAM_CATALOGUE_SQL = f"""
WITH {MERGED_DELIVERIES}, {headers_cte("merged")}
SELECT file_name, title, release_date, language, encoding, release_year, delivery_id FROM headers
"""


def stream_author_degrees(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Update each author's first release year and degrees from the delivery stream."""
    archive = Archive(spark, folder)
    return _run_streaming_job(
        books.LiveAuthorDegrees, archive, target, archive.table("ebooks")
    )


STREAM_AUTHOR_DEGREES_SQL = f"""
WITH {MERGED_DELIVERIES}, {headers_cte("merged")}, {network_ctes("headers")}
SELECT author, first_year, out_degree, in_degree FROM degrees
"""


def stream_arrivals_by_language(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Count total and late book arrivals per language over seven-day sliding windows."""
    return _run_streaming_job(books.ArrivalsByLanguage, Archive(spark, folder), target)


_ARRIVED = "arrived AS (SELECT DISTINCT * FROM book_deliveries WHERE NOT withdrawn)"

STREAM_ARRIVALS_BY_LANGUAGE_SQL = f"""
WITH {_ARRIVED}, {headers_cte("arrived")}
SELECT window_start, coalesce(language, '(none)') AS language, count(*) AS deliveries,
       count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 86400e6) AS late_deliveries
FROM (SELECT *,
             make_timestamp(epoch_us(changed_at))::DATE - unnest(range(7))::INTEGER AS window_start
      FROM headers)
GROUP BY ALL
"""


def stream_similar_books(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Find each incoming book's five nearest neighbours in the static corpus."""
    archive = Archive(spark, folder)
    return _run_streaming_job(
        books.SimilarArrivals, archive, target, archive.books, archive.tokenizer
    )


STREAM_SIMILAR_BOOKS_SQL = f"""
WITH {VECTORS}, {_ARRIVED},
{terms_ctes("(SELECT delivery_id AS file_name, text FROM arrived)", "new_")},
new_weights AS (
    SELECT file_name, word, tf * coalesce(idf, ln((SELECT count(*) FROM ebooks) + 1) + 1) AS tfidf
    FROM new_counts LEFT JOIN vocabulary USING (word)),
{vectors_of("new_weights", "new_vectors")}, {cosines_cte("new_vectors", "vectors")}
SELECT delivery_id, {place(f"{SIMILARITY_SORT_ORDER}, other_book", "delivery_id")}, other_book,
       cosine_similarity
FROM cosines JOIN arrived ON delivery_id = book WHERE other_book <> file_name QUALIFY place <= 5
"""
