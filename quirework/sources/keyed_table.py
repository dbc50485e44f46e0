"""A merge-on-read Parquet table that supports upserts without a full rewrite."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from quirework import filesystem
from quirework.operators.joins import broadcast_if_small
from quirework.operators.ranking import row_number_within
from quirework.settings import BROADCAST_BYTES
from quirework.sources.sinks import publish_table

LOADS_PER_SNAPSHOT = 24


class KeyedTable:
    """A table with a unique, non-null ``key``, stored as numbered loads (last write wins).

    Each upsert atomically publishes one ``load=N`` folder, so its cost is proportional to the
    changed rows and an interrupted upsert leaves the table unchanged. Loads are periodically
    compacted into a ``snapshot=N`` folder to keep reads cheap. Nothing is deleted automatically:
    folders older than the latest snapshot may be expired once their readers have finished.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        loads_per_snapshot: int = LOADS_PER_SNAPSHOT,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self.loads_per_snapshot = loads_per_snapshot

    def _numbers(self, kind: str) -> list[int]:
        name_parts = (
            name.partition("=")
            for name in filesystem.list_child_names(self.spark, self.path)
        )
        return [int(load_id) for prefix, _, load_id in name_parts if prefix == kind]

    def last_load(self) -> int:
        """Return the zero-based ID of the latest load, or -1 if there are no loads."""
        return max(self._numbers("load"), default=-1)

    def load(self, load_id: int) -> DataFrame:
        """Read the rows written by a single upsert."""
        return self.spark.read.schema(self.schema).parquet(
            f"{self.path}/load={load_id}"
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert new rows and replace existing ones by key. ``df`` must have one row per key."""
        load_id = self.last_load() + 1
        publish_table(df.to(self.schema), f"{self.path}/load={load_id}")
        if (
            load_id - max(self._numbers("snapshot"), default=0)
            >= self.loads_per_snapshot
        ):
            publish_table(self.read(), f"{self.path}/snapshot={load_id}")

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table as of load ``as_of``, which defaults to the latest load."""
        last_load_id = self.last_load() if as_of is None else as_of
        if last_load_id < 0:
            return self.spark.createDataFrame([], self.schema).limit(0)
        snapshot_id = max(
            (n for n in self._numbers("snapshot") if n <= last_load_id), default=0
        )
        base_path = (
            f"{self.path}/snapshot={snapshot_id}"
            if snapshot_id
            else f"{self.path}/load=0"
        )
        base_df = self.spark.read.schema(self.schema).parquet(base_path)
        if snapshot_id == last_load_id:
            return base_df

        load_paths = [
            f"{self.path}/load={n}" for n in range(snapshot_id + 1, last_load_id + 1)
        ]
        changes_df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*load_paths)
        )
        row_num = row_number_within(self.key, [desc("load")])
        latest_df = (
            changes_df
            if len(load_paths) == 1
            else changes_df.withColumn("_age", row_num).filter("_age = 1")
        )
        changed_keys_df = changes_df.select(self.key)
        if filesystem.get_size_bytes(self.spark, base_path) > BROADCAST_BYTES.of(
            self.spark
        ):
            changed_keys_df = broadcast_if_small(changed_keys_df)
        unchanged_df = base_df.join(changed_keys_df, self.key, "anti")
        return unchanged_df.select(base_df.columns).unionByName(
            latest_df.select(base_df.columns)
        )
