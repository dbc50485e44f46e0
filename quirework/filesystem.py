"""Directory operations for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names directly under ``directory``, or an empty list if it is missing."""
    fs, hadoop_path = resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def walk(spark: SparkSession, directory: str) -> Iterator[tuple[str, int, int]]:
    """Recursively yield each file's relative path, modification time (ms) and size (bytes)."""
    fs, root = resolve_path(spark, directory)
    pending = [("", root)]
    while pending:
        parent, hadoop_path = pending.pop()
        entries = fs.listStatusIterator(hadoop_path)
        while entries.hasNext():
            status = entries.next()
            relative_path = parent + status.getPath().getName()
            if status.isDirectory():
                pending.append((relative_path + "/", status.getPath()))
            else:
                yield relative_path, status.getModificationTime(), status.getLen()


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging directory and rename it to ``path`` if the block succeeds.

    Partial output is never visible at ``path``. If ``path`` already exists, it is left unchanged
    and ``FileExistsError`` is raised. Like streaming checkpoints, this requires a file system with
    atomic directory renames.
    """
    fs, target = resolve_path(spark, path)
    if fs.exists(target):
        raise FileExistsError(f"{path} already exists")
    staging_name = f"_staging-{uuid.uuid4().hex}"
    staging = target.getParent().suffix(f"/{staging_name}")
    try:
        yield staging.toString()
        # If the target was created concurrently, rename moves staging inside it instead of failing.
        renamed = not fs.exists(target) and fs.rename(staging, target)
        if not renamed or fs.exists(target.suffix(f"/{staging_name}")):
            raise FileExistsError(
                f"{path} could not be published; is another run writing it?"
            )
    finally:
        fs.delete(staging, True)
