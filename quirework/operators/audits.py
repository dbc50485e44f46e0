"""Data quality reports showing where the deliberately simple header and marker rules fail."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_instr,
    struct,
    substring_index,
    upper,
    when,
)

from quirework.functions import headers
from quirework.functions.names import name_key
from quirework.functions.text import END_MARKER, START_MARKER, strip_header
from quirework.operators.catalogue import extract_header_fields, fill_missing_label
from quirework.operators.joins import LookupTable
from quirework.scratch import materialize

AUDITED_PATTERNS = {
    "title": headers.TITLE_PATTERN,
    "author": headers.AUTHOR_PATTERN,
    "release_date": headers.RELEASE_DATE_PATTERN,
    "language": headers.LANGUAGE_PATTERN,
}

# Matches any start or end marker variant, including those that boilerplate stripping misses.
MARKER_VARIANT_PATTERN = r"(?i)\*\*\* ?(START|END) OF TH(E|IS) PROJECT"


def _first_match(field: str, pattern: str) -> Column:
    return struct(
        lit(field).alias("field"),
        regexp_extract("text", pattern, 0).alias("matched"),
        regexp_instr("text", lit(pattern)).alias("start"),
        regexp_instr("text", lit(r"(?<![^\r\n])" + pattern)).alias("first_line_start"),
    )


def header_audit(books: DataFrame, start_marker: str = START_MARKER) -> DataFrame:
    """Report header fields extracted mid-line, from a line below their label, or from the body."""
    # Use regexp_instr for all positions, because instr measures offsets in different units.
    marker_start = regexp_instr("text", lit(re.escape(start_marker)))
    matches = array(
        *[_first_match(*field_pattern) for field_pattern in AUDITED_PATTERNS.items()]
    )
    flags = {
        "mid_line": col("start") != col("first_line_start"),
        "next_line": col("matched").rlike(r"(?s):.*[\r\n][^\r\n]"),
        "after_marker": col("marker_start").between(
            1, col("start") - len(start_marker)
        ),
    }
    return (
        books.withColumn("marker_start", marker_start)
        .select("file_name", "marker_start", inline(matches))
        .filter(col("start") > 0)
        .select(
            "file_name", "field", *[flag.alias(name) for name, flag in flags.items()]
        )
        .filter(greatest(*flags))
    )


def marker_audit(
    books: DataFrame, start_marker: str = START_MARKER, end_marker: str = END_MARKER
) -> DataFrame:
    """Report each book's matched markers, removed character count and whether a marker remains."""
    text = coalesce("text", lit(""))
    stripped = books.select(
        "file_name",
        length(text).alias("chars"),
        strip_header(text, start_marker).alias("rest"),
    ).withColumn("body", substring_index("rest", end_marker, 1))
    return stripped.select(
        "file_name",
        (length("rest") < col("chars")).alias("start_cut"),
        (octet_length("body") < octet_length("rest")).alias("end_cut"),
        (col("chars") - length("body")).cast("bigint").alias("removed_chars"),
        col("body").rlike(MARKER_VARIANT_PATTERN).alias("marker_left"),
    )


def audit_encodings(accepted_files: DataFrame) -> DataFrame:
    """Count files and bytes for each combination of declared and detected encoding.

    ``accepted_files`` has the ``text``, ``content_bytes`` and ``status`` of decoded files.
    """
    declared = fill_missing_label(upper(headers.encoding(col("text"))))
    actual = (
        when(col("status") == "repaired", "other")
        .when(length("text") == col("content_bytes"), "ascii")
        .otherwise("utf8")
    )
    return accepted_files.groupBy(
        declared.alias("declared"), actual.alias("actual")
    ).agg(count("*").alias("file_count"), F.sum("content_bytes").alias("content_bytes"))


def find_author_name_variants(books: DataFrame) -> DataFrame:
    """Find distinct author names that share a ``name_key`` and may refer to the same person."""
    authors = extract_header_fields(books, "author").dropna(subset="author")
    author_counts = materialize(
        authors.groupBy("author")
        .agg(count("*").alias("book_count"))
        .withColumn("name_key", name_key(col("author"))),
        "spellings",
    )
    shared_keys = (
        author_counts.filter(col("name_key") != "")
        .groupBy("name_key")
        .agg(count("*").alias("variants"))
        .filter(col("variants") > 1)
    )
    variants = LookupTable(shared_keys, ["name_key"], uses="variants").attach(
        author_counts
    )
    return variants.select("author", "name_key", "book_count", "variants")
