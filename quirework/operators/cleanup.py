"""A normalized, reader-facing catalogue, parsed more carefully than the one used for statistics.

Labels match only at the start of a line that precedes any variant of the start marker. A value
consists of the rest of that line and any indented continuation lines.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    count,
    create_map,
    get,
    initcap,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    nullifzero,
    pmod,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    try_element_at,
    unix_date,
    upper,
    when,
)

from quirework.functions.headers import null_if_placeholder
from quirework.operators.joins import LookupTable
from quirework.scratch import materialize

START_MARKER_PATTERN = r"(?i)\*\*\* ?START OF TH(?:E|IS) PROJECT"
MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# Maps native language names to their English names.
LANGUAGE_NAMES = {
    "dansk": "Danish",
    "deutsch": "German",
    "español": "Spanish",
    "français": "French",
    "italiano": "Italian",
    "nederlands": "Dutch",
    "português": "Portuguese",
    "suomi": "Finnish",
    "svenska": "Swedish",
    "ελληνικά": "Greek",
    "русский": "Russian",
}

# Maps charset aliases, normalized to uppercase letters and digits, to their registered names.
ENCODING_NAMES = {
    "ASCII": "US-ASCII",
    "CP1252": "windows-1252",
    "ISO88591": "ISO-8859-1",
    "ISOLATIN1": "ISO-8859-1",
    "LATIN1": "ISO-8859-1",
    "USASCII": "US-ASCII",
    "UTF8": "UTF-8",
    "WINDOWS1252": "windows-1252",
}


def _extract_header_value(label: str) -> Column:
    """Extract a header label's value, joining continuation lines and collapsing whitespace."""
    continuation = r"(?:\R\h+(?![\p{L} ]+:)\S.*)*+"
    value = regexp_extract(
        "header", rf"(?im)^\x{{FEFF}}?\h*(?:{label})\h*:(.*{continuation})", 1
    )
    return nullif(trim(regexp_replace(value, r"[\h\v]+", " ")), lit(""))


def _map_with_default(
    key: Column, mapping: Mapping[str, str], default: Column
) -> Column:
    lookup = create_map(*[lit(text) for entry in mapping.items() for text in entry])
    return coalesce(try_element_at(lookup, key), default)


def _normalize_person_name(name: Column) -> Column:
    """Reorder ``Surname, Given`` as ``Given Surname`` and title-case all-uppercase names."""
    surname_first_pattern = r"^([^,]+), (?!(?:Jr|Sr|[IVX]+)\.?$)([^,0-9]+)$"
    reordered = regexp_replace(
        null_if_placeholder(name), surname_first_pattern, "$2 $1"
    )
    return when(reordered == upper(reordered), initcap(reordered)).otherwise(reordered)


def _normalize_language(name: Column) -> Column:
    return _map_with_default(
        lower(name), LANGUAGE_NAMES, nullif(initcap(name), lit(""))
    )


def _extract_int(text: Column, pattern: str) -> Column:
    return regexp_extract(text, pattern, 1).try_cast("int")


def _parse_date_parts(
    raw_date: Column, earliest_year: int, latest_year: int
) -> dict[str, Column]:
    """Parse year, month and day from ``May 9, 1994``, ``9 May 1994``, ``1994-05-09`` or ``5/9/94``."""
    two_digit_year = _extract_int(raw_date, r"^\d\d?/\d\d?/(\d\d)\b")
    year = coalesce(
        _extract_int(raw_date, r"\b(\d{4})\b"),
        earliest_year + pmod(two_digit_year - earliest_year, 100),
    )
    month_name = regexp_extract(lower(raw_date), rf"\b({'|'.join(MONTHS)})", 1)
    month = coalesce(
        nullifzero(array_position(lit(list(MONTHS)), month_name)).cast("int"),
        _extract_int(raw_date, r"^\d{4}-(\d\d?)\b"),
        _extract_int(raw_date, r"^(\d\d?)/"),
    )
    day = coalesce(
        _extract_int(raw_date, r"^(?:\d{4}-\d\d?-|\d\d?/)(\d\d?)\b"),
        when(month_name != "", _extract_int(raw_date, r"\b(\d\d?)(?:st|nd|rd|th)?\b")),
    )
    return {
        "release_year": when(year.between(earliest_year, latest_year), year),
        "month": month,
        "day": day,
    }


def _build_date(month: Column, day: Column) -> Column:
    dash = lit("-")
    parts = [
        part.cast("string") for part in (col("release_year"), dash, month, dash, day)
    ]
    return concat(*parts).try_cast("date")


def _items(values: Column) -> Column:
    return coalesce(
        array_distinct(array_compact(values)), array().cast("array<string>")
    )


def build_clean_catalogue(
    books: DataFrame, earliest_year: int = 1970, latest_year: int = 2030
) -> DataFrame:
    """Return one row of normalized metadata per book.

    ``release_date`` is the first day of the period given by ``date_precision``: day, month or
    year. Years outside the given range are treated as typos and yield a null date. ``authors``
    and ``languages`` are empty arrays when unknown.
    """
    header = get(split("text", START_MARKER_PATTERN, 2), 0)
    raw_metadata = books.select("file_name", header.alias("header")).select(
        "file_name",
        _extract_header_value("Title").alias("title"),
        _extract_header_value("Subtitle").alias("subtitle"),
        _extract_header_value("Authors?").alias("authors"),
        _extract_header_value("Release Date").alias("released"),
        _extract_header_value("Language").alias("languages"),
        _extract_header_value("Character set encoding|Charset|Encoding").alias(
            "encoding"
        ),
    )
    raw_date = substring_index("released", "[", 1)
    parsed_metadata = raw_metadata.withColumns(
        _parse_date_parts(raw_date, earliest_year, latest_year)
    )

    period_starts = {
        "day": _build_date(col("month"), col("day")),
        "month": _build_date(col("month"), lit(1)),
        "year": _build_date(lit(1), lit(1)),
    }
    precision = coalesce(
        *[when(start.isNotNull(), name) for name, start in period_starts.items()]
    )
    encoding_alias = regexp_replace(upper("encoding"), "[^A-Z0-9]", "")
    authors = transform(
        split("authors", "(?i),? (?:and|&) | ?; ?"), _normalize_person_name
    )
    languages = transform(
        split("languages", "(?i),? and | ?[,;/] ?"), _normalize_language
    )
    return parsed_metadata.select(
        "file_name",
        "title",
        "subtitle",
        _items(authors).alias("authors"),
        coalesce(*period_starts.values()).alias("release_date"),
        precision.alias("date_precision"),
        "release_year",
        _items(languages).alias("languages"),
        _map_with_default(encoding_alias, ENCODING_NAMES, upper("encoding")).alias(
            "encoding"
        ),
        _extract_int(col("released"), r"#(\d+)").alias("ebook_no"),
    )


def find_duplicate_files(books: DataFrame) -> DataFrame:
    """Return one row per duplicate file, with the work's canonical file in ``kept_file``.

    Works are keyed case-insensitively by title, subtitle, authors and languages, so a translation
    is a separate work. Books without a title or an author are excluded. The canonical file is the
    latest release with a valid date, with ties broken by ascending file name.
    """

    def normalize_array(name: str) -> Column:
        return sort_array(transform(name, lambda item: lower(item)))

    work_key = struct(
        lower("title"),
        lower("subtitle"),
        normalize_array("authors"),
        normalize_array("languages"),
    )
    entries = materialize(
        build_clean_catalogue(books).withColumn("work", work_key), "work-files"
    )
    files = entries.filter(isnotnull("title") & (size("authors") > 0))
    sort_key = struct(isnull("release_date"), -unix_date("release_date"), "file_name")
    works = files.groupBy("work").agg(
        F.min(sort_key)["file_name"].alias("kept_file"), count("*").alias("file_count")
    )
    duplicate_works = LookupTable(
        works.filter(col("file_count") > 1), ["work"], uses="file_count"
    )
    return (
        duplicate_works.attach_to_stored(files)
        .filter(col("file_name") != col("kept_file"))
        .select("file_name", "title", "authors", "kept_file", "file_count")
    )
