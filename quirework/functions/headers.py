"""Extract header fields from a plain-text book.

Label patterns are unanchored and case-insensitive, so the first match anywhere in the text is
used. A label with no value on its own line captures the next non-blank line. Every function
returns null for a missing or empty field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, regexp_replace, trim

# Java regexes for the header fields. The first capture group holds the value.
TITLE_PATTERN = r"(?i)Title:\s*(.+?)(?:\r?\n|$)"
AUTHOR_PATTERN = r"(?i)Authors?\s*:\s*(.+?)(?:\r?\n|$)"
RELEASE_DATE_PATTERN = r"(?i)Release Date:\s*(.+?)(?:\r?\n|\[|$)"
LENIENT_RELEASE_DATE_PATTERN = r"(?i)Release Date\s*:\s*(.+?)(?:\r?\n|\[|$)"
LANGUAGE_PATTERN = r"(?i)Language:\s*(\w+)"
ENCODING_PATTERN = r"(?i)(?:Character set encoding|Charset|Encoding)\s*:\s*([\w-]+)"

# Author values that are treated as missing.
AUTHOR_PLACEHOLDERS = ("anonymous", "unknown", "various", "n/a", "none")

# A year is any four digits, so a table with one row per year has at most this many rows.
NUM_POSSIBLE_YEARS = 10_000


def _extract_value(text: Column, pattern: str) -> Column:
    return nullif(trim(regexp_extract(text, pattern, 1)), lit(""))


def title(text: Column) -> Column:
    """Extract the first line of the title."""
    return _extract_value(text, TITLE_PATTERN)


def release_date(text: Column, lenient: bool = False) -> Column:
    """Extract the raw date, up to any ``[``. ``lenient`` allows whitespace before the colon."""
    return _extract_value(
        text, LENIENT_RELEASE_DATE_PATTERN if lenient else RELEASE_DATE_PATTERN
    )


def extract_year(date_text: Column) -> Column:
    """Extract the first four consecutive digits as the year, without range validation."""
    return regexp_extract(date_text, "[0-9]{4}", 0).try_cast("int")


def release_year(text: Column, lenient: bool = False) -> Column:
    return extract_year(release_date(text, lenient))


def language(text: Column) -> Column:
    """Extract the first ASCII word of the language field, preserving case."""
    return _extract_value(text, LANGUAGE_PATTERN)


def encoding(text: Column) -> Column:
    """Extract the first token of the declared character set."""
    return _extract_value(text, ENCODING_PATTERN)


def null_if_placeholder(name: Column) -> Column:
    """Return ``name``, or null if it is blank or a placeholder such as ``Various``."""
    placeholder_pattern = rf"(?i)\A(?:{'|'.join(AUTHOR_PLACEHOLDERS)}|\s+)\z"
    return nullif(regexp_replace(name, placeholder_pattern, ""), lit(""))


def author(text: Column) -> Column:
    """Extract the author line verbatim as a single string; co-authors are not split."""
    return null_if_placeholder(trim(regexp_extract(text, AUTHOR_PATTERN, 1)))
