"""Vocabulary statistics and full-text search queries for the archive's ``ebooks``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quirework.operators import search, vocabulary
from quirework.queries.sql_fragments import HEADERS, TERMS, WEIGHTS, place
from quirework.scratch import scratch_path
from quirework.sources.archive import Archive
from quirework.sources.sinks import publish_table


def term_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Score frequent bigrams by lift to identify terms that co-occur more often than by chance."""
    archive = Archive(spark, folder)
    return vocabulary.term_collocations(archive.books, archive.tokenizer)


TERM_COLLOCATIONS_SQL = f"""
WITH {TERMS},
pairs AS (
    SELECT first_word, second_word, count(*) AS pair_count
    FROM (SELECT lag(word) OVER (PARTITION BY file_name ORDER BY token_no) AS first_word,
                 word AS second_word
          FROM terms)
    WHERE first_word IS NOT NULL GROUP BY ALL)
SELECT *, pair_count * sum(pair_count) OVER ()
          / (sum(pair_count) OVER (PARTITION BY first_word)
             * sum(pair_count) OVER (PARTITION BY second_word)) AS lift
FROM pairs QUALIFY pair_count >= 5
"""


def term_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return each term's relative frequency by release year."""
    archive = Archive(spark, folder)
    return vocabulary.term_trends(archive.books, archive.tokenizer)


TERM_TRENDS_SQL = f"""
WITH {HEADERS}, {TERMS}
SELECT release_year, word, count(*) AS occurrences, count(DISTINCT file_name) AS book_count,
       1e6 * count(*) / sum(count(*)) OVER (PARTITION BY release_year) AS per_million
FROM terms JOIN headers USING (file_name) WHERE release_year IS NOT NULL GROUP BY release_year, word
"""


def vocabulary_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of new terms and the cumulative vocabulary size by release year."""
    archive = Archive(spark, folder)
    return vocabulary.vocabulary_growth(archive.books, archive.tokenizer)


VOCABULARY_GROWTH_SQL = f"""
WITH {HEADERS}, {TERMS},
dated AS (SELECT word, release_year AS used_in FROM terms JOIN headers USING (file_name))
SELECT release_year,
       count(DISTINCT word) - count(DISTINCT word) FILTER (used_in < release_year) AS new_terms,
       count(DISTINCT word) AS known_terms, count(word) AS occurrences_so_far
FROM (SELECT DISTINCT release_year FROM headers WHERE release_year IS NOT NULL)
LEFT JOIN dated ON used_in <= release_year GROUP BY release_year
"""


def stop_word_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest additional stop words per language: terms found in at least half of its books."""
    archive = Archive(spark, folder)
    return vocabulary.stop_word_candidates(archive.books, archive.tokenizer)


STOP_WORD_CANDIDATES_SQL = f"""
WITH {HEADERS}, {TERMS},
stated AS (
    SELECT file_name, lower(language) AS language,
           count(*) OVER (PARTITION BY lower(language)) AS books
    FROM headers WHERE language IS NOT NULL)
SELECT language, word, count(*) AS book_count, count(*) / books AS book_share
FROM counts JOIN stated USING (file_name) WHERE books >= 5
GROUP BY language, word, books HAVING 2 * count(*) >= books
"""


def approx_vocabulary_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct terms per language and overall."""
    archive = Archive(spark, folder)
    return vocabulary.estimate_vocabulary_sizes(archive.books, archive.tokenizer)


def approx_book_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate book length quantiles per language and overall."""
    archive = Archive(spark, folder)
    return vocabulary.estimate_length_quantiles(archive.books, archive.tokenizer)


def inverted_index(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Build an inverted index from terms to books and publish it to ``target``."""
    archive = Archive(spark, folder)
    index_df = search.inverted_index(archive.books, archive.tokenizer)
    return publish_table(index_df, target or scratch_path(spark, "inverted-index"))


INVERTED_INDEX_SQL = f"""
WITH {WEIGHTS}
SELECT word, ((place - 1) // 1000)::INTEGER AS block_no, doc_freq,
       list({{'file_name': file_name, 'word_freq': word_freq}} ORDER BY place) AS postings
FROM (SELECT *, {place("file_name", "word")} FROM weights) GROUP BY ALL
"""


def phrase_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten books by TF-IDF score for each free-text query in ``book_lookups``."""
    archive = Archive(spark, folder)
    return search.phrase_search(
        archive.books, archive.table("book_lookups"), archive.tokenizer
    )


_KEYWORDS = """keywords AS (
    SELECT DISTINCT lookup_id,
           unnest(regexp_extract_all(lower(replace(phrase, 'İ', 'i ')), '[a-z]+')) AS word
    FROM book_lookups)"""

PHRASE_SEARCH_SQL = f"""
WITH {WEIGHTS}, {_KEYWORDS}
SELECT lookup_id, {place("round(sum(tfidf), 9) DESC, file_name", "lookup_id")}, file_name,
       sum(tfidf) AS score, count(*)::INTEGER AS matched_terms
FROM keywords JOIN weights USING (word) GROUP BY lookup_id, file_name QUALIFY place <= 10
"""


def concordance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each occurrence of a ``book_lookups`` search term with its surrounding context."""
    archive = Archive(spark, folder)
    return search.build_concordance(
        archive.books, archive.table("book_lookups"), archive.tokenizer
    )


CONCORDANCE_SQL = f"""
WITH {TERMS}, {_KEYWORDS},
contexts AS (
    SELECT file_name, token_no, word,
           coalesce(string_agg(word, ' ') OVER (book ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), '')
           AS left_context,
           coalesce(string_agg(word, ' ') OVER (book ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING), '')
           AS right_context
    FROM tokens WINDOW book AS (PARTITION BY file_name ORDER BY token_no))
SELECT * FROM contexts WHERE word IN (SELECT word FROM keywords INTERSECT SELECT word FROM terms)
"""
