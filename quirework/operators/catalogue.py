"""Build the corpus catalogue from book headers and compute its summary statistics.

``books`` has the columns ``file_name`` and ``text``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    isnull,
    length,
    lit,
    lower,
    row_number,
    sort_array,
    when,
    zeroifnull,
)

from quirework.functions import headers
from quirework.functions.numbers import rounded_ratio
from quirework.operators.projection import select_without_inlining
from quirework.operators.ranking import with_running_totals, top_n

CATALOGUE_FIELDS = ("title", "release_date", "language", "encoding")
WORK_KEY = ("title_key", "author_key")

# Report group labels. Header values cannot contain parentheses, so these never collide with one.
MISSING_LABEL = "(none)"
SUBTOTAL_LABEL = "(all)"


def extract_header_fields(
    books: DataFrame,
    *fields: str,
    keep: Sequence[str] = ("file_name",),
    lenient: bool = False,
) -> DataFrame:
    """Extract the given header fields from each book, passing through the ``keep`` columns.

    ``lenient`` also accepts a release date label with whitespace before its colon.
    """
    text = col("text")
    extractors = {
        "title": headers.title,
        "author": headers.author,
        "release_date": lambda book_text: headers.release_date(book_text, lenient),
        "release_year": lambda book_text: headers.release_year(book_text, lenient),
        "language": headers.language,
        "encoding": headers.encoding,
    }
    return select_without_inlining(
        books, *keep, **{field: extractors[field](text) for field in fields}
    )


def book_catalogue(books: DataFrame) -> DataFrame:
    """Replace ``text`` with title, release date, language, encoding and ``release_year``."""
    passthrough_columns = [name for name in books.columns if name != "text"]
    entries = extract_header_fields(books, *CATALOGUE_FIELDS, keep=passthrough_columns)
    return entries.withColumn("release_year", headers.extract_year(col("release_date")))


def fill_missing_label(value: Column) -> Column:
    """Cast ``value`` to a string group label, replacing nulls with ``MISSING_LABEL``."""
    return coalesce(value.cast("string"), lit(MISSING_LABEL))


def metadata_missing(catalogue: DataFrame) -> DataFrame:
    """Return the count and percentage of books missing each catalogue ``field``."""
    null_counts = [count_if(isnull(field)).alias(field) for field in CATALOGUE_FIELDS]
    percentage = rounded_ratio(col("missing") * 100, col("total_books"))
    return (
        catalogue.agg(count("*").alias("total_books"), *null_counts)
        .unpivot("total_books", list(CATALOGUE_FIELDS), "field", "missing")
        .select("field", "missing", "total_books", percentage.alias("missing_pct"))
    )


def _count_books_by(catalogue: DataFrame, field: str) -> DataFrame:
    return (
        catalogue.dropna(subset=field)
        .groupBy(field)
        .agg(count("*").alias("book_count"))
    )


def get_most_frequent_values(catalogue: DataFrame, field: str, n: int) -> DataFrame:
    """Return the ``n`` most frequent values of ``field``, breaking ties by ascending value."""
    return top_n(_count_books_by(catalogue, field), n, [desc("book_count"), field])


def books_per_year(catalogue: DataFrame) -> DataFrame:
    """Count books per ``release_year``, ranking the top ten years in ``top_ten_place``."""
    # An unpartitioned window is safe because years are bounded: see headers.NUM_POSSIBLE_YEARS.
    rank = row_number().over(Window.orderBy(desc("book_count"), "release_year"))
    year_counts = _count_books_by(catalogue, "release_year")
    return year_counts.withColumn("top_ten_place", when(rank <= 10, rank)).orderBy(
        "release_year"
    )


def language_distribution(catalogue: DataFrame) -> DataFrame:
    """Count and rank books per ``language``, where ``place`` 1 is the most frequent.

    Any word after the label is accepted as a language, so the cardinality is unbounded.
    """
    order = [desc("book_count"), "language"]
    ranked = with_running_totals(
        _count_books_by(catalogue, "language"), order, place=lit(1)
    )
    return ranked.withColumn("place", col("place").cast("int"))


def compute_average_title_length(catalogue: DataFrame) -> DataFrame:
    """Return the number of books with a title and the mean title length in code points."""
    mean = rounded_ratio(F.sum(length("title")), count("title"))
    return catalogue.agg(
        count("title").alias("titled_books"), mean.alias("avg_title_length")
    )


def catalogue_cube(books: DataFrame) -> DataFrame:
    """Count books and characters for every combination and subtotal of year, language and encoding."""
    dimensions = ["release_year", "language", "encoding"]
    books_with_length = books.withColumn("chars", zeroifnull(length("text")))
    return (
        extract_header_fields(books_with_length, *dimensions, keep=["chars"])
        .withColumns({name: fill_missing_label(col(name)) for name in dimensions})
        .cube(*dimensions)
        .agg(count("*").alias("book_count"), F.sum("chars").alias("total_chars"))
        .fillna(SUBTOTAL_LABEL, dimensions)
    )


def _key_files_by_work(books: DataFrame) -> DataFrame:
    entries = extract_header_fields(
        books, "title", "author", "release_year", lenient=True
    )
    return entries.dropna(subset=["title", "author"]).select(
        "file_name",
        lower("title").alias("title_key"),
        lower("author").alias("author_key"),
        "release_year",
    )


def find_duplicate_works(books: DataFrame) -> DataFrame:
    """Find works that appear in multiple files, matching title and author case-insensitively.

    ``file_names`` collects all of a work's file names into a single row. If a work may have
    millions of duplicates, use ``cleanup.find_duplicate_files`` instead.
    """
    return (
        _key_files_by_work(books)
        .groupBy(*WORK_KEY)
        .agg(
            count("*").alias("file_count"),
            sort_array(collect_list("file_name")).alias("file_names"),
            F.min("release_year").alias("first_year"),
            F.max("release_year").alias("last_year"),
        )
        .filter(col("file_count") > 1)
    )
