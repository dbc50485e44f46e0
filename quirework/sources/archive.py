"""An archive stored as Parquet tables, each at ``<folder>/<table>.parquet``."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quirework.functions.text import Tokenizer

SCHEMAS = {
    "ebooks": "file_name string, text string",
    "text_lines": "file_name string, byte_offset bigint, line string, loaded_at timestamp",
    "raw_files": "file_path string, modified_at timestamp, file_bytes binary",
    "book_deliveries": (
        "delivery_id bigint, file_name string, changed_at timestamp, received_at timestamp,"
        " withdrawn boolean, text string"
    ),
    "book_lookups": "lookup_id bigint, requested_at timestamp, file_name string, phrase string",
    "stop_words": "word string",
    "documents": "doc_id bigint, text string, lang string",
}

# Stop words are inlined into every query plan rather than joined, so the list must stay small.
MAX_STOP_WORDS = 20_000


def read_stop_words(words_df: DataFrame) -> frozenset[str]:
    """Collect stop words from a single-column DataFrame of at most ``MAX_STOP_WORDS`` rows."""
    rows = words_df.coalesce(1).limit(MAX_STOP_WORDS + 1).collect()
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"A stop list may hold at most {MAX_STOP_WORDS} words")
    return frozenset(word for (word,) in rows if word)


def ensure_min_partitions(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition ``df`` by ``key_cols`` if it has too few partitions to utilize the cluster."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > cores
        else df.repartition(cores, *key_cols)
    )


class Archive:
    """Reads an archive's tables using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )

    @cached_property
    def books(self) -> DataFrame:
        return ensure_min_partitions(self.table("ebooks"), "file_name")

    @cached_property
    def lines(self) -> DataFrame:
        return ensure_min_partitions(
            self.table("text_lines"), "byte_offset", "file_name"
        )

    @cached_property
    def documents(self) -> DataFrame:
        return ensure_min_partitions(self.table("documents"), "doc_id")

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The default tokenizer, configured with the archive's stop words."""
        return Tokenizer(read_stop_words(self.table("stop_words")))
