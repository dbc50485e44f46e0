"""Shared file source, checkpointing and query lifecycle for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quirework import filesystem
from quirework.scratch import short_lived_scratch
from quirework.sources.archive import SCHEMAS

FILES_PER_BATCH = 1_000

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this context, unless a provider is already configured."""
    provider_unset = spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None
    if provider_unset:
        spark.conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if provider_unset:
            spark.conf.unset(STATE_STORE_PROVIDER_KEY)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet directory or single file at ``path`` as a stream."""
    fs, hadoop_path = filesystem.resolve_path(spark, path)
    if fs.getFileStatus(hadoop_path).isFile():
        # The file source only accepts directories and globs, so use a glob matching just this file.
        path = f"{hadoop_path.getParent()}/{{{hadoop_path.getName()}}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


class StreamingJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables in ``folder``.

    A job restarted on the same folder resumes from its checkpoint. Spark replays the in-flight
    micro-batch, so ``store`` must be idempotent. Late data is never dropped, so jobs set no
    watermark and keep their state in RocksDB rather than on the heap.
    """

    input_table: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's transformations to the input stream."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of query output.

        Intermediate tables first created here are removed when the micro-batch ends.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def _store_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(self.spark):
            self.store(batch_df, batch_id)

    def start(
        self,
        input_path: str,
        files_per_batch: int = FILES_PER_BATCH,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or ``availableNow`` if it is None."""
        stream_df = read_parquet_stream(
            self.spark, input_path, SCHEMAS[self.input_table], files_per_batch
        )
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._store_and_tidy)
        )
        with _use_rocksdb_state_store(self.spark):
            return writer.start()

    def catch_up(
        self, input_path: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Process all available files and return the result."""
        self.start(input_path, files_per_batch).awaitTermination()
        return self.result()
