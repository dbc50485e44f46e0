"""Catalogue, statistics and audit queries over the archive's ``ebooks`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quirework.operators import audits, catalogue, cleanup
from quirework.queries.sql_fragments import (
    HEADERS,
    PATTERNS,
    bodies_cte,
    rounded_ratio_sql,
    place,
)
from quirework.sources.archive import Archive


def _read_header_fields(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    return catalogue.extract_header_fields(
        Archive(spark, folder).table("ebooks"), *fields
    )


def book_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the title, release date, language, encoding and release year of every book.

    See ``plans.reports.build_catalogue_reports`` for the full job, which also reports missing
    metadata and books per year.
    """
    return catalogue.book_catalogue(Archive(spark, folder).table("ebooks"))


BOOK_CATALOGUE_SQL = f"""
WITH {HEADERS} SELECT file_name, title, release_date, language, encoding, release_year FROM headers
"""


def book_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first line of each book's title."""
    return _read_header_fields(spark, folder, "title")


BOOK_TITLES_SQL = f"WITH {HEADERS} SELECT file_name, title FROM headers"


def book_release_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each book's release date as an unparsed string."""
    return _read_header_fields(spark, folder, "release_date")


BOOK_RELEASE_DATES_SQL = f"WITH {HEADERS} SELECT file_name, release_date FROM headers"


def book_release_years(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the year from each book's release date."""
    return _read_header_fields(spark, folder, "release_year")


BOOK_RELEASE_YEARS_SQL = f"WITH {HEADERS} SELECT file_name, release_year FROM headers"


def book_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the language declared in each book's header."""
    return _read_header_fields(spark, folder, "language")


BOOK_LANGUAGES_SQL = f"WITH {HEADERS} SELECT file_name, language FROM headers"


def book_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the character encoding declared in each book's header."""
    return _read_header_fields(spark, folder, "encoding")


BOOK_ENCODINGS_SQL = f"WITH {HEADERS} SELECT file_name, encoding FROM headers"


def book_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each book's author line, or null if no author is named."""
    return _read_header_fields(spark, folder, "author")


BOOK_AUTHORS_SQL = f"WITH {HEADERS} SELECT file_name, author FROM headers"


def metadata_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Count the books missing each header field."""
    return catalogue.metadata_missing(book_catalogue(spark, folder))


METADATA_MISSING_SQL = f"""
WITH {HEADERS}
SELECT *, {rounded_ratio_sql("100 * missing", "total_books")} AS missing_pct
FROM (SELECT unnest(['title', 'release_date', 'language', 'encoding']) AS field,
             count(*) - unnest([count(title), count(release_date),
                                count(language), count(encoding)]) AS missing,
             count(*) AS total_books
      FROM headers)
"""


def books_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count books per release year and rank the top ten years."""
    return catalogue.books_per_year(book_release_years(spark, folder))


BOOKS_PER_YEAR_SQL = f"""
WITH {HEADERS}
SELECT release_year, book_count, CASE WHEN place <= 10 THEN place END AS top_ten_place
FROM (SELECT release_year, count(*) AS book_count, {place("count(*) DESC, release_year")}
      FROM headers WHERE release_year IS NOT NULL GROUP BY release_year)
"""


def top_release_years(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten years with the most releases."""
    years = book_release_years(spark, folder)
    return catalogue.get_most_frequent_values(years, "release_year", 10).drop("place")


TOP_RELEASE_YEARS_SQL = f"""
SELECT release_year, book_count FROM ({BOOKS_PER_YEAR_SQL}) WHERE top_ten_place IS NOT NULL
"""


def language_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the declared languages by book count."""
    return catalogue.language_distribution(book_languages(spark, folder))


LANGUAGE_DISTRIBUTION_SQL = f"""
WITH {HEADERS}
SELECT language, count(*) AS book_count, {place("count(*) DESC, language")}
FROM headers WHERE language IS NOT NULL GROUP BY language
"""


def most_common_language(spark: SparkSession, folder: str) -> DataFrame:
    """Return the language with the most books, or no rows if no book declares one."""
    return catalogue.get_most_frequent_values(
        book_languages(spark, folder), "language", 1
    ).drop("place")


MOST_COMMON_LANGUAGE_SQL = f"""
SELECT language, book_count FROM ({LANGUAGE_DISTRIBUTION_SQL}) WHERE place = 1
"""


def avg_title_length(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the average title length."""
    return catalogue.compute_average_title_length(book_titles(spark, folder))


AVG_TITLE_LENGTH_SQL = f"""
WITH {HEADERS}
SELECT count(title) AS titled_books,
       {rounded_ratio_sql("sum(length(title))", "count(title)")} AS avg_title_length
FROM headers
"""


def catalogue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cube of book and character counts by year, language and encoding."""
    return catalogue.catalogue_cube(Archive(spark, folder).table("ebooks"))


CATALOGUE_CUBE_SQL = f"""
WITH {HEADERS}
SELECT coalesce(y, '(all)') AS release_year, coalesce(l, '(all)') AS language,
       coalesce(e, '(all)') AS encoding, count(*) AS book_count, sum(chars)::BIGINT AS total_chars
FROM (SELECT coalesce(release_year::VARCHAR, '(none)') AS y, coalesce(language, '(none)') AS l,
             coalesce(encoding, '(none)') AS e, coalesce(length(text), 0) AS chars
      FROM headers)
GROUP BY CUBE (y, l, e) HAVING count(*) > 0
"""


def works_with_several_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find works that appear in more than one file in the archive."""
    return catalogue.find_duplicate_works(Archive(spark, folder).table("ebooks"))


WORKS_WITH_SEVERAL_FILES_SQL = f"""
WITH {HEADERS}
SELECT lower(title) AS title_key, lower(author) AS author_key, count(*) AS file_count,
       list(file_name ORDER BY file_name) AS file_names,
       min(lenient_year) AS first_year, max(lenient_year) AS last_year
FROM headers WHERE title IS NOT NULL AND author IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""


def redundant_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find files that duplicate a work, each with the latest release that could replace it."""
    return cleanup.find_duplicate_files(Archive(spark, folder).books)


def header_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Flag catalogue values extracted from an unexpected position in the text."""
    return audits.header_audit(Archive(spark, folder).books)


_AUDITED = ", ".join(
    f"('{name}', '{PATTERNS[name]}')" for name in audits.AUDITED_PATTERNS
)
HEADER_AUDIT_SQL = rf"""
SELECT file_name, field, regexp_matches(before, '[^\r\n]\z') AS mid_line,
       regexp_matches(matched, ':[ \t\x0B\f]*[\r\n]+[^\r\n]') AS next_line,
       contains(before, '*** START OF THE PROJECT') AS after_marker
FROM (SELECT file_name, field, regexp_extract(text, pattern) AS matched,
             regexp_extract(text, '\A((?s:.*?))' || pattern, 1) AS before
      FROM ebooks JOIN (VALUES {_AUDITED}) audited(field, pattern) ON regexp_matches(text, pattern))
WHERE mid_line OR next_line OR after_marker
"""


def marker_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each book's header and footer were stripped or still contribute terms."""
    return audits.marker_audit(Archive(spark, folder).table("ebooks"))


MARKER_AUDIT_SQL = rf"""
WITH {bodies_cte("(SELECT file_name, coalesce(text, '') AS text FROM ebooks)")}
SELECT file_name, rest <> text AS start_cut, body <> rest AS end_cut,
       length(text) - length(body) AS removed_chars,
       regexp_matches(body, '(?i)\*\*\* ?(START|END) OF TH(E|IS) PROJECT') AS marker_left
FROM bodies
"""


def author_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely variants of the same author name that form separate vertices in the network."""
    return audits.find_author_name_variants(Archive(spark, folder).table("ebooks"))


AUTHOR_NAME_VARIANTS_SQL = rf"""
WITH {HEADERS}
SELECT *, count(*) OVER (PARTITION BY name_key) AS variants
FROM (SELECT author,
             array_to_string(list_sort(regexp_extract_all(lower(strip_accents(author)), '\pL+')),
                             ' ') AS name_key,
             count(*) AS book_count
      FROM headers GROUP BY author)
WHERE name_key <> '' QUALIFY variants > 1
"""


def catalogue_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Build a clean catalogue with full titles, author lists, parsed dates and normalized names."""
    return cleanup.build_clean_catalogue(Archive(spark, folder).table("ebooks"))
