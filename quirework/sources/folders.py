"""Readers that load folders of plain and gzip-compressed text files as books or as lines.

Subfolders, names that start with ``.`` or ``_``, empty files and corrupt files are skipped without
failing the load. A storage I/O error fails the task, which Spark then retries, so it is never
mistaken for EOF. A file that is deleted during a run also causes a failure. A path may also point
to a single file.
"""

from __future__ import annotations

from collections.abc import Collection
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    replace,
    substring_index,
    timestamp_millis,
    url_decode,
    when,
)

from quirework import filesystem
from quirework.scratch import scratch_path
from quirework.sources.decoding import (
    filter_accepted_files,
    decode_lines,
    is_hidden,
    percent_encode_name,
)

# Spark's text reader would decompress these automatically, without validating them first.
CODEC_EXTENSION_PATTERN = r"(?i)^(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"
OPTIONAL_CODECS = ("bz2", "deflate")
NAMES_PER_PAGE = 200_000

# Hadoop's checksummed local file system cannot open files whose names contain a colon.
WITHOUT_LOCAL_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def _scan_visible_files(spark: SparkSession, file_format: str, path: str) -> DataFrame:
    """Read the non-hidden files directly under ``path``, adding each file's ``quoted_name``.

    Filters on that column prune files before they are opened. Spark also re-evaluates them for
    every row, so they must be cheap.
    """
    _, root = filesystem.resolve_path(spark, path)
    reader = spark.read.options(recursiveFileLookup=True, **WITHOUT_LOCAL_CHECKSUMS)
    df = reader.load(path, file_format).withColumn(
        "quoted_name", col("_metadata.file_name")
    )

    location = substring_index("_metadata.file_path", "://", -1)
    num_segments = root.toUri().getPath().rstrip("/").count("/") + 2
    is_top_level = substring_index(location, "/", num_segments) == location
    return df.filter(is_top_level & ~is_hidden(col("quoted_name")))


def _percent_decode_name(name: Column) -> Column:
    return url_decode(replace(name, lit("+"), lit("%2B")))


def _select_file_columns(binary_df: DataFrame) -> DataFrame:
    return binary_df.select(
        _percent_decode_name(col("quoted_name")).alias("file_path"),
        col("modificationTime").alias("modified_at"),
        col("content").alias("file_bytes"),
    )


def _read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    return _select_file_columns(_scan_visible_files(spark, "binaryFile", path))


def read_books(spark: SparkSession, path: str) -> DataFrame:
    """Read each file's ``file_name`` and full ``text``, preserving line endings and any BOM."""
    return filter_accepted_files(_read_binary_files(spark, path)).select(
        "file_name", "text"
    )


def read_lines(
    spark: SparkSession, path: str, codecs: Collection[str] = ()
) -> DataFrame:
    """Read files as ``file_name`` and ``line`` rows, splitting on LF, CR or CRLF.

    Uncompressed files of any size are split across tasks. A compressed file is fully validated
    before any line is emitted, so a corrupt one produces no rows.

    ``codecs`` lists additional file extensions to decompress, such as ``OPTIONAL_CODECS``. Spark
    decodes these natively, so a bzip2 file is split across tasks and a corrupt file fails the run.
    """
    name = col("quoted_name")
    extension = substring_index(name, ".", -1)
    read_as_binary = extension.rlike(CODEC_EXTENSION_PATTERN) & ~extension.isin(*codecs)
    file_name = when(name.rlike(r"^[\w.-]*\z"), name).otherwise(
        percent_encode_name(_percent_decode_name(name))
    )
    text_lines_df = (
        _scan_visible_files(spark, "text", path)
        .filter(~read_as_binary)
        .select(file_name.alias("file_name"), make_valid_utf8("value").alias("line"))
    )
    binary_df = _select_file_columns(
        _scan_visible_files(spark, "binaryFile", path).filter(read_as_binary)
    )
    return text_lines_df.unionByName(decode_lines(binary_df))


def read_drop_folder(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_path``, ``modified_at`` and ``file_bytes`` for every file under ``path``.

    Spark's readers silently skip hidden and empty files, so the folder is also listed, one page
    of names at a time. ``file_bytes`` is null for nested and hidden files, which are not read.
    """
    schema = "file_path string, modified_ms bigint, size bigint"
    listing_path = scratch_path(spark, "listing")
    spark.createDataFrame([], schema).write.parquet(listing_path)
    for page in batched(filesystem.walk(spark, path), NAMES_PER_PAGE):
        page_table = pa.table(
            list(zip(*page)), names=["file_path", "modified_ms", "size"]
        )
        spark.createDataFrame(page_table).write.mode("append").parquet(listing_path)

    listing_df = spark.read.schema(schema).parquet(listing_path)
    readable_df = _read_binary_files(spark, path)
    skipped_df = listing_df.join(readable_df, "file_path", "anti").select(
        "file_path",
        timestamp_millis("modified_ms").alias("modified_at"),
        when(col("size") == 0, lit(b"")).alias("file_bytes"),
    )
    return readable_df.unionByName(skipped_df)
