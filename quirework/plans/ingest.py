"""Ingest a landing directory into a stored corpus, tracking the status of every file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quirework.operators.joins import broadcast_if_small
from quirework.sources.decoding import ACCEPTED_STATUSES, decode_files
from quirework.sources.keyed_table import KeyedTable

INGESTION_SCHEMA = (
    "file_path string, modified_at timestamp, status string, reason string,"
    " content_bytes bigint, file_name string, text string"
)


class IngestionStore:
    """The files ingested from one landing directory.

    The corpus, quarantine and manifest are views of the same rows and are committed atomically,
    so an interrupted run cannot leave a file recorded but not loaded, or loaded twice.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._files = KeyedTable(spark, path, INGESTION_SCHEMA, ["file_path"])

    def ingest(self, files: DataFrame) -> None:
        """Decode and upsert files that are new, modified or previously unreadable."""
        if self._files.last_load() >= 0:
            processed = self._files.read().filter(col("status") != "unreadable")
            pending = files.join(
                processed, ["file_path", "modified_at"], "anti"
            ).select("file_path")
            files = files.join(broadcast_if_small(pending), "file_path", "semi")
        self._files.upsert(decode_files(files))

    def corpus(self) -> DataFrame:
        """Return the ``file_name`` and ``text`` of each accepted file."""
        return (
            self._files.read()
            .filter(col("status").isin(*ACCEPTED_STATUSES))
            .select("file_name", "text")
        )

    def quarantine(self) -> DataFrame:
        """Return the ``file_path`` and failure ``reason`` of each unreadable file."""
        unreadable = self._files.read().filter(col("status") == "unreadable")
        return unreadable.select("file_path", "reason")

    def manifest(self) -> DataFrame:
        """Return the ``file_path``, ``status`` and ``content_bytes`` of every file."""
        return self._files.read().select("file_path", "status", "content_bytes")
