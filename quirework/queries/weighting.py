"""Text cleaning, term count and TF-IDF queries over the archive's ``ebooks`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quirework.functions.text import END_MARKER, START_MARKER, Tokenizer
from quirework.operators import weighting
from quirework.operators.weighting import TERMS_PER_VECTOR
from quirework.plans.reports import DEFAULT_BOOK
from quirework.queries.inputs import build_tfidf_model, load_top_terms
from quirework.queries.sql_fragments import (
    AUTHOR_VECTORS,
    TERMS,
    VECTORS,
    WEIGHTS,
    bodies_cte,
    place,
    terms_ctes,
)
from quirework.scratch import scratch_path
from quirework.sources.archive import Archive
from quirework.sources.sinks import publish_table


def _model(spark: SparkSession, folder: str) -> weighting.TfIdf:
    return build_tfidf_model(Archive(spark, folder))


def corpus_size(spark: SparkSession, folder: str) -> DataFrame:
    """Count the books in the corpus."""
    return weighting.corpus_size(Archive(spark, folder).table("ebooks"))


CORPUS_SIZE_SQL = "SELECT count(*) AS total_books FROM ebooks"


def strip_boilerplate(
    spark: SparkSession,
    folder: str,
    start_marker: str = START_MARKER,
    end_marker: str = END_MARKER,
) -> DataFrame:
    """Return each book's body with the archive's header and footer removed."""
    tokenizer = Tokenizer(start_marker=start_marker, end_marker=end_marker)
    return weighting.strip_boilerplate(
        Archive(spark, folder).table("ebooks"), tokenizer
    )


STRIP_BOILERPLATE_SQL = f"""
WITH {bodies_cte("ebooks")} SELECT file_name, body AS clean_text FROM bodies
"""


def clean_book_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return each book's body normalized to lowercase letters, with and without stop words."""
    archive = Archive(spark, folder)
    return weighting.clean_text(archive.books, archive.tokenizer)


CLEAN_BOOK_TEXT_SQL = rf"""
WITH {bodies_cte("ebooks")}
SELECT file_name, normalized_text,
       regexp_replace(regexp_replace(normalized_text, stop_word, ' ', 'g'), ' +', ' ', 'g')
       AS stopless_text
FROM (SELECT file_name,
             regexp_replace(lower(replace(body, 'İ', 'i ')), '[^a-z]+', ' ', 'g')
             AS normalized_text,
             (SELECT coalesce('\b(?:' || string_agg(word, '|') || ')\b', ' ') FROM stop_words)
             AS stop_word
      FROM bodies)
"""


def normalized_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each book's body normalized to lowercase letters."""
    cleaned_df = clean_book_text(spark, folder)
    return cleaned_df.select(
        "file_name", cleaned_df["normalized_text"].alias("clean_text")
    )


NORMALIZED_TEXTS_SQL = f"""
SELECT file_name, normalized_text AS clean_text FROM ({CLEAN_BOOK_TEXT_SQL})
"""


def stopless_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each book's body normalized to lowercase letters, with stop words removed."""
    cleaned_df = clean_book_text(spark, folder)
    return cleaned_df.select(
        "file_name", cleaned_df["stopless_text"].alias("clean_text")
    )


STOPLESS_TEXTS_SQL = (
    f"SELECT file_name, stopless_text AS clean_text FROM ({CLEAN_BOOK_TEXT_SQL})"
)


def tokenize_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per term occurrence in each book."""
    archive = Archive(spark, folder)
    return weighting.tokenize_terms(archive.books, archive.tokenizer, "file_name")


TOKENIZE_TERMS_SQL = f"WITH {TERMS} SELECT file_name, word FROM terms"


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and relative frequency of each term in each book."""
    archive = Archive(spark, folder)
    return weighting.term_counts(archive.books, archive.tokenizer)


TERM_COUNTS_SQL = f"WITH {TERMS} SELECT file_name, word, word_freq, tf FROM counts"


def term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the relative frequency (TF) of each term in each book."""
    return term_counts(spark, folder).drop("word_freq")


TERM_FREQUENCY_SQL = f"WITH {TERMS} SELECT file_name, word, tf FROM counts"


def book_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total, distinct and single-use term counts for each book."""
    archive = Archive(spark, folder)
    return weighting.book_lengths(archive.books, archive.tokenizer)


BOOK_LENGTHS_SQL = f"""
WITH {TERMS}
SELECT file_name, sum(word_freq)::BIGINT AS total_words, count(*) AS distinct_words,
       count(*) FILTER (word_freq = 1) AS single_use_words
FROM counts GROUP BY file_name
"""


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Count the books that contain each term."""
    archive = Archive(spark, folder)
    return weighting.document_frequency(archive.books, archive.tokenizer)


DOCUMENT_FREQUENCY_SQL = f"WITH {WEIGHTS} SELECT word, doc_freq FROM vocabulary"


def term_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Return each term's document frequency and smoothed inverse document frequency (IDF)."""
    archive = Archive(spark, folder)
    return weighting.term_idf(archive.books, archive.tokenizer)


TERM_IDF_SQL = f"WITH {WEIGHTS} SELECT word, doc_freq, idf FROM vocabulary"


def tfidf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full sparse TF-IDF matrix."""
    return _model(spark, folder).weights().select("file_name", "word", "tfidf")


TFIDF_WEIGHTS_SQL = f"WITH {WEIGHTS} SELECT file_name, word, tfidf FROM weights"


def top_terms_per_book(
    spark: SparkSession, folder: str, terms_per_vector: int = TERMS_PER_VECTOR
) -> DataFrame:
    """Return each book's top terms by TF-IDF, which form its vector in all similarity queries."""
    top_terms_df = _model(spark, folder).top_terms(terms_per_vector)
    return top_terms_df.select("file_name", "word", "place", "tfidf")


TOP_TERMS_PER_BOOK_SQL = (
    f"WITH {VECTORS} SELECT file_name, word, place, tfidf FROM vectors"
)


def book_vectors(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    terms_per_vector: int = TERMS_PER_VECTOR,
) -> DataFrame:
    """Build each book's sparse vector and norm, and write them to ``target`` for later jobs."""
    vectors_df = weighting.book_vectors(_model(spark, folder).vectors(terms_per_vector))
    return publish_table(vectors_df, target or scratch_path(spark, "book-vectors"))


BOOK_VECTORS_SQL = f"""
WITH {VECTORS}
SELECT file_name, list({{'tfidf': tfidf, 'word': word}} ORDER BY place) AS tfidf_vector,
       max(norm) AS norm
FROM vectors GROUP BY file_name
"""


def vector_norms(
    spark: SparkSession, folder: str, terms_per_vector: int = TERMS_PER_VECTOR
) -> DataFrame:
    """Return the L2 norm of each book's vector."""
    return _model(spark, folder).vectors(terms_per_vector).select("file_name", "norm")


VECTOR_NORMS_SQL = f"SELECT file_name, norm FROM ({BOOK_VECTORS_SQL})"


def book_vector_lookup(
    spark: SparkSession,
    folder: str,
    book: str = DEFAULT_BOOK,
    terms_per_vector: int = TERMS_PER_VECTOR,
    vectors: str | None = None,
) -> DataFrame:
    """Return the TF-IDF vector of a single book."""
    top_terms_df = load_top_terms(Archive(spark, folder), terms_per_vector, vectors)
    return weighting.get_book_vector(top_terms_df, book)


BOOK_VECTOR_LOOKUP_SQL = f"""
WITH {VECTORS} SELECT file_name, place, word, tfidf FROM vectors WHERE file_name = '{DEFAULT_BOOK}'
"""


def weight_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return a combined leaderboard of the top TF, IDF and TF-IDF scores in the corpus."""
    return weighting.weight_leaders(_model(spark, folder))


WEIGHT_LEADERS_SQL = f"""
WITH {WEIGHTS}
SELECT board, {place("round(score, 9) DESC, file_name, word", "board")}, file_name, word, score
FROM (SELECT 'tf' AS board, file_name, word, tf AS score FROM weights
      UNION ALL SELECT 'idf', NULL, word, idf FROM vocabulary
      UNION ALL SELECT 'tfidf', file_name, word, tfidf FROM weights)
QUALIFY place <= CASE board WHEN 'tfidf' THEN 20 ELSE 10 END
"""


def top_tf(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 (book, term) pairs by term frequency."""
    return weighting.build_weight_leaderboard(term_counts(spark, folder), "tf").drop(
        "place"
    )


TOP_TF_SQL = f"SELECT file_name, word, score AS tf FROM ({WEIGHT_LEADERS_SQL}) WHERE board = 'tf'"


def top_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 terms by IDF."""
    return weighting.build_weight_leaderboard(term_idf(spark, folder), "idf").drop(
        "place"
    )


TOP_IDF_SQL = (
    f"SELECT word, score AS idf FROM ({WEIGHT_LEADERS_SQL}) WHERE board = 'idf'"
)


def top_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 (book, term) pairs by TF-IDF."""
    return weighting.build_weight_leaderboard(
        tfidf_weights(spark, folder), "tfidf"
    ).drop("place")


TOP_TFIDF_SQL = f"""
SELECT file_name, word, score AS tfidf FROM ({WEIGHT_LEADERS_SQL}) WHERE board = 'tfidf'
"""


def author_signature_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return each author's top 10 terms by TF-IDF, treating their books as one document."""
    archive = Archive(spark, folder)
    top_terms_df = weighting.author_top_terms(archive.books, archive.tokenizer, 10)
    weight = top_terms_df["tfidf"].alias("weight")
    return top_terms_df.select("author", "place", "word", "occurrences", weight)


AUTHOR_SIGNATURE_TERMS_SQL = f"""
WITH {AUTHOR_VECTORS}
SELECT file_name AS author, place, word, occurrences, tfidf AS weight FROM vectors WHERE place <= 10
"""


def document_keywords_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 keywords for each row of ``documents``, with IDF computed per language."""
    archive = Archive(spark, folder)
    return weighting.extract_keywords_by_group(
        archive.documents, archive.tokenizer, "doc_id", "lang"
    )


DOCUMENT_KEYWORDS_BY_LANGUAGE_SQL = f"""
WITH sized AS (
    SELECT doc_id AS file_name, text, lang, count(*) OVER (PARTITION BY lang) AS size
    FROM documents),
{terms_ctes("sized")}
SELECT file_name AS doc_id, {place("tfidf DESC, word", "file_name")}, lang, word, tfidf
FROM (SELECT file_name, lang, word,
             tf * (ln((size + 1) / (count(*) OVER (PARTITION BY lang, word) + 1)) + 1) AS tfidf
      FROM counts JOIN sized USING (file_name))
QUALIFY place <= 10
"""
