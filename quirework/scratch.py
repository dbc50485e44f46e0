"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table protects it from executor loss, truncates the lineage of iterative jobs and
gives the optimizer an actual size instead of an estimate.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from quirework import filesystem

# Dictionary encoding does not pay off for high-cardinality terms and weights read only a few times.
QUICK_PARQUET = {"parquet.enable.dictionary": "false"}
PLAIN_PARQUET = QUICK_PARQUET | {"compression": "none", "parquet.writer.version": "v1"}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_RUN_NAME = f"quirework-{uuid.uuid4().hex}"
_run_folders: set[str] = set()
_temporary_paths: ContextVar[list[str]] = ContextVar("short_lived_scratch")


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quirework-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new path inside this run's own folder under ``spark.checkpoint.dir``."""
    run_folder = f"{_shared_folder(spark)}/{_RUN_NAME}"
    _run_folders.add(run_folder)
    path = f"{run_folder}/{label}-{uuid.uuid4().hex[:12]}"
    _temporary_paths.get([]).append(path)
    return path


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``frame`` to a scratch table and return a DataFrame that reads it back."""
    return _store(frame, scratch_path(frame.sparkSession, label), QUICK_PARQUET)


def materialize_measured(frame: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize ``frame`` and return the result with its size in bytes.

    Compression and dictionary encoding are disabled, so the file size reflects the raw data size.
    """
    path = scratch_path(frame.sparkSession, label)
    materialized_df = _store(frame, path, PLAIN_PARQUET)
    return materialized_df, filesystem.get_size_bytes(frame.sparkSession, path)


def _store(frame: DataFrame, path: str, options: dict[str, str]) -> DataFrame:
    frame.write.options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _delete_scratch_path(spark: SparkSession, own_path: str) -> None:
    fs, hadoop_path = filesystem.resolve_path(spark, own_path)
    fs.delete(hadoop_path, True)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Track the scratch tables created in the ``with`` block and delete them on exit."""
    paths = []
    token = _temporary_paths.set(paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for path in paths:
            _delete_scratch_path(spark, path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query in the ``with`` block as soon as it finishes.

    Otherwise they stay on executor disks until garbage collection triggers their cleanup.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)


@contextmanager
def provisional[T](spark: SparkSession, build: Callable[[], T]) -> Iterator[T]:
    """Yield the result of ``build``, then delete the scratch tables it created on exit.

    Tables created by the ``with`` block itself are kept. Shuffle files from both are cleaned up.
    """
    paths = []
    try:
        with short_lived_shuffles(spark):
            token = _temporary_paths.set(paths)
            try:
                result = build()
            finally:
                _temporary_paths.reset(token)
            yield result
    finally:
        for path in paths:
            _delete_scratch_path(spark, path)


class IterationCheckpointer:
    """Checkpoints an iterative job's state, deleting each checkpoint once the next is written."""

    def __init__(self, label: str) -> None:
        self._label = label
        self._path: str | None = None

    def store(self, state_df: DataFrame) -> DataFrame:
        """Materialize ``state_df``. The previously stored state becomes unreadable."""
        spark = state_df.sparkSession
        path = scratch_path(spark, self._label)
        with short_lived_shuffles(spark):
            materialized_df = _store(state_df, path, QUICK_PARQUET)
        if self._path is not None:
            _delete_scratch_path(spark, self._path)
        self._path = path
        return materialized_df


def remove_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch folder, if any. Unsaved results become unreadable."""
    while _run_folders:
        _delete_scratch_path(spark, _run_folders.pop())
