"""Decoding of raw file bytes into text.

``files_df`` has ``file_path``, relative to its folder, and ``file_bytes``. Only gzip files are
passed to Python, because they need a full integrity check and Spark has no built-in for that.
"""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator
from itertools import batched
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    octet_length,
    pandas_udf,
    replace,
    url_encode,
    when,
)

from quirework.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

ACCEPTED_STATUSES = ("loaded", "repaired")
GZIP_SUFFIX = ".gz"
GZIP_ERRORS = (gzip.BadGzipFile, EOFError, zlib.error)
LINES_PER_BATCH = 10_000

# Characters allowed unescaped in a URI path, in addition to letters, digits and "-._*".
URI_PATH_PUNCTUATION = "!$&'()+,:;=@~"


def percent_encode_name(name: Column) -> Column:
    """Percent-encode a file name as in a URI path: a space becomes ``%20`` and ``+`` is kept."""
    encoded = replace(url_encode(name), lit("+"), lit(quote(" ")))
    for character in URI_PATH_PUNCTUATION:
        encoded = replace(encoded, lit(f"%{ord(character):02X}"), lit(character))
    return encoded


def is_hidden(name: Column) -> Column:
    return name.startswith(".") | name.startswith("_")


def _open_byte_stream(stored: bytes, compressed: bool) -> io.BufferedIOBase:
    if compressed and not stored:
        raise EOFError("The file ends before the gzip header")
    return (
        gzip.GzipFile(fileobj=io.BytesIO(stored)) if compressed else io.BytesIO(stored)
    )


def _gunzip_one(stored: bytes | None) -> tuple[bytes | None, str | None]:
    if stored is None:
        return None, None
    try:
        return _open_byte_stream(stored, compressed=True).read(), None
    except GZIP_ERRORS as error:
        return None, f"Damaged gzip: {error}"


def _gunzip_batch(stored: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(
        map(_gunzip_one, stored), columns=["content", "problem"], dtype=object
    )


def _gunzip(stored: Column) -> Column:
    """Return a struct with the decompressed ``content``, or an error message in ``problem``."""
    gunzip_udf = pandas_udf(_gunzip_batch, "content binary, problem string")
    # Mark the UDF nondeterministic so a downstream filter does not decompress every file again.
    return gunzip_udf.asNondeterministic()(stored)


def decode_files(files_df: DataFrame) -> DataFrame:
    """Decode each file, replacing ``file_bytes`` with a ``status`` and related columns.

    The status is the first match among ``nested``, ``hidden``, ``unreadable``, ``empty``,
    ``repaired`` and ``loaded``. Unreadable files have a ``reason``. Repaired and loaded files
    have a ``file_name``, a ``text`` and their decompressed size in ``content_bytes``.
    """
    path = col("file_path")
    raw_bytes = col("file_bytes")
    gunzip_result = col("unpacked")
    is_nested = path.contains("/")
    gzip_bytes = when(
        ~is_nested & ~is_hidden(path) & path.endswith(GZIP_SUFFIX), raw_bytes
    )
    content = coalesce(gunzip_result["content"], raw_bytes).cast("string")
    size = octet_length(content).cast("bigint")
    reason = when(raw_bytes.isNull(), "The file could not be read").otherwise(
        gunzip_result["problem"]
    )
    status = (
        when(is_nested, "nested")
        .when(is_hidden(path), "hidden")
        .when(reason.isNotNull(), "unreadable")
        .when(size == 0, "empty")
        .when(~is_valid_utf8(content), "repaired")
        .otherwise("loaded")
    )
    is_accepted = col("status").isin(*ACCEPTED_STATUSES)
    return (
        files_df.withColumn("unpacked", _gunzip(gzip_bytes))
        .withColumn("status", status)
        .withColumns(
            {
                "reason": when(col("status") == "unreadable", reason),
                "content_bytes": when(is_accepted, size),
                "file_name": when(is_accepted, percent_encode_name(path)),
                "text": when(is_accepted, make_valid_utf8(content)),
            }
        )
        .drop("file_bytes", "unpacked")
    )


def filter_accepted_files(files_df: DataFrame) -> DataFrame:
    """Decode files and keep only those with status ``loaded`` or ``repaired``."""
    return decode_files(files_df).where(col("status").isin(*ACCEPTED_STATUSES))


def _iter_lines(stored: bytes, compressed: bool) -> Iterator[str]:
    try:
        _open_byte_stream(stored, compressed).seek(0, io.SEEK_END)
    except GZIP_ERRORS:
        return
    reader = io.TextIOWrapper(
        _open_byte_stream(stored, compressed), encoding="utf-8", errors="replace"
    )
    if first_line := reader.readline().removeprefix("\N{BYTE ORDER MARK}"):
        yield first_line.removesuffix("\n")
    yield from (line.removesuffix("\n") for line in reader)


def _split_into_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, compressed, raw_bytes in zip(*batch.columns):
            for lines in batched(
                _iter_lines(raw_bytes.as_py(), compressed.as_py()), LINES_PER_BATCH
            ):
                yield pa.record_batch(
                    {"file_name": pa.repeat(name, len(lines)), "line": lines}
                )


def decode_lines(files_df: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``line`` rows for each valid file, using streaming decompression."""
    path = col("file_path")
    input_df = files_df.select(
        percent_encode_name(path).alias("name"),
        path.endswith(GZIP_SUFFIX).alias("compressed"),
        "file_bytes",
    )
    return input_df.mapInArrow(_split_into_lines, "file_name string, line string")
