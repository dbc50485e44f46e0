"""Word count queries over the archive's ``text_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quirework.operators import words
from quirework.queries.sql_fragments import CONTENT_WORDS, WORDS, place
from quirework.sources.archive import Archive


def tokenize_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per word occurrence, with punctuation removed and case preserved."""
    return words.tokenize_words(Archive(spark, folder).lines)


TOKENIZE_WORDS_SQL = f"WITH {WORDS} SELECT word FROM words"


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return case-sensitive word counts."""
    return words.word_count(Archive(spark, folder).lines)


WORD_COUNT_SQL = f"WITH {WORDS} SELECT word, count(*) AS count FROM words GROUP BY word"


def word_count_folded(spark: SparkSession, folder: str) -> DataFrame:
    """Return case-insensitive word counts with each word's most frequent spelling."""
    return words.fold_case(word_count(spark, folder))


WORD_COUNT_FOLDED_SQL = f"""
SELECT lower(word) AS word, sum(count)::BIGINT AS count, count(*) AS spellings,
       first(word ORDER BY count DESC, word) AS top_spelling
FROM ({WORD_COUNT_SQL}) GROUP BY lower(word)
"""


def word_rank_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all words by frequency, with the cumulative share of occurrences at each rank."""
    return words.rank_coverage(word_count(spark, folder))


WORD_RANK_COVERAGE_SQL = f"""
SELECT word, count, row_number() OVER ranking AS place,
       sum(count) OVER ranking / sum(count) OVER () AS cumulative_share
FROM ({WORD_COUNT_SQL}) WINDOW ranking AS (ORDER BY count DESC, word)
"""


def top_words_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 most frequent words per file, lowercased and excluding stop words."""
    archive = Archive(spark, folder)
    return words.top_words_per_file(archive.lines, archive.tokenizer.stop_words)


TOP_WORDS_PER_FILE_SQL = f"""
WITH {CONTENT_WORDS}
SELECT file_name, {place("count(*) DESC, word", "file_name")}, word, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS share
FROM content_words GROUP BY file_name, word QUALIFY place <= 10
"""


def word_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Count bigrams, including those that span a line break."""
    return words.word_pairs(Archive(spark, folder).lines)


WORD_PAIRS_SQL = f"""
WITH {WORDS}
SELECT first_word, second_word, count(*) AS count, count(DISTINCT file_name) AS file_count
FROM (SELECT file_name, word AS second_word,
             lag(word) OVER (PARTITION BY file_name ORDER BY byte_offset, word_no) AS first_word
      FROM words)
WHERE first_word IS NOT NULL GROUP BY ALL
"""


def approx_frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which words have a frequency of at least 0.1% without counting every word."""
    return words.estimate_frequent_words(Archive(spark, folder).lines)
