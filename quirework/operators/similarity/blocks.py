"""Vectors materialized once in blocks of bounded size, for pairwise block processing.

Each task reads the blocks for its tiles from storage, two at a time. Vectors are not shuffled per
tile, so disk usage scales with the number of vectors rather than the number of pairs.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    count,
    lit,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from quirework.operators.similarity.tile import Tile
from quirework.scratch import QUICK_PARQUET, scratch_path
from quirework.settings import VECTORS_PER_BLOCK
from quirework.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Below this size, task startup overhead outweighs the gain in parallelism.
MIN_VECTORS_PER_BLOCK = 700

# Blocks hold fewer vectors than the limit when the average entry count per vector exceeds this.
ENTRIES_PER_VECTOR = 100

# Minimum number of tasks across which the pairings of one block are distributed.
MIN_LANES = 4

# The name and contents of a block file.
SerializedBlock = tuple[str, bytes]

# Maps tiles that share a left block to result tables.
TileProcessor = Callable[[Iterator[Tile]], Iterator[pa.Table]]


def choose_block_count(
    spark: SparkSession, num_vectors: int, blocks_for_parallelism: int
) -> int:
    """Choose a block count that respects the size limit and, where worthwhile, uses all cores."""
    min_blocks = math.ceil(num_vectors / VECTORS_PER_BLOCK.of(spark))
    return max(
        1,
        min_blocks,
        min(blocks_for_parallelism, math.ceil(num_vectors / MIN_VECTORS_PER_BLOCK)),
    )


class EntryBlocks:
    """Vector entries packed lazily into blocks. The input should be materialized or cheap to compute.

    The ``key`` columns include ``id`` and are constant within a vector. Every other column is
    collected into a list of its non-null values with a plural name: ``term`` becomes ``terms``.
    """

    def __init__(self, entries: DataFrame, key: Sequence[str] = ("id",)) -> None:
        self.entries = entries.drop("doc_freq")
        self.key = list(key)
        self._spark = entries.sparkSession
        self._cores = self._spark.sparkContext.defaultParallelism

    def _census(self) -> tuple[int, int]:
        """Return the approximate vector count and the exact entry count."""
        num_vectors = approx_count_distinct(xxhash64(*self.key))
        return self.entries.agg(num_vectors, count("*")).first()

    @cached_property
    def _count(self) -> int:
        num_vectors, num_entries = self._census()
        effective_size = max(num_vectors, num_entries // ENTRIES_PER_VECTOR)
        return choose_block_count(
            self._spark, effective_size, math.isqrt(4 * self._cores)
        )

    def _packed(self, partitioned: DataFrame) -> DataFrame:
        key = self.key

        def pack_block(entries: pa.Table) -> pa.Table:
            return _entries_to_vectors(entries.drop_columns("block"), key)

        fields = [f"{name} {dtype}" for name, dtype in self.entries.select(key).dtypes]
        fields += [
            f"{name}s array<{dtype}>" for name, dtype in self.entries.drop(*key).dtypes
        ]
        return partitioned.groupBy("block").applyInArrow(pack_block, ", ".join(fields))

    @cached_property
    def _stored(self) -> RDD:
        block_id = pmod(xxhash64(*self.key), lit(self._count)).cast("int")
        partitioned = self.entries.withColumn("block", block_id).repartitionById(
            self._count, "block"
        )
        path = scratch_path(self._spark, "blocks")
        self._packed(partitioned).write.options(**QUICK_PARQUET).parquet(
            path, compression="snappy"
        )
        # Each block is one file, passed to Python as raw bytes. Pickled rows use far more memory.
        return self._spark.sparkContext.binaryFiles(path, 2 * self._count)

    def against(
        self, right_blocks: EntryBlocks, processor: TileProcessor, schema: str
    ) -> DataFrame:
        """Apply ``processor`` to the tiles pairing each of these blocks with all ``right_blocks``."""
        return self._over_tiles(right_blocks, processor, schema, once=False)

    def among_themselves(self, processor: TileProcessor, schema: str) -> DataFrame:
        """Apply ``processor`` to one tile per unordered block pair, including self-pairs."""
        return self._over_tiles(self, processor, schema, once=True)

    def in_bulk(
        self, processor: Callable[[Tile], Iterator[pa.Table]], schema: str
    ) -> DataFrame:
        """Like ``among_themselves``, but emit Arrow batches for results too large to pass by row."""

        def deduplicate_pairs(
            block_pairs: Iterator[tuple[SerializedBlock, SerializedBlock]],
        ) -> Iterator[tuple]:
            for (left_name, left_bytes), (right_name, right_bytes) in block_pairs:
                if left_name == right_name:
                    yield left_bytes, None
                elif _is_left_block(left_name, right_name):
                    yield left_bytes, right_bytes

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for files in zip(*batch.columns):
                    tile = Tile(
                        *(
                            _deserialize_block(file.as_buffer())
                            for file in files
                            if file.is_valid
                        )
                    )
                    for table in processor(tile):
                        yield from table.combine_chunks().to_batches()

        block_pairs = self._paired_with(self).mapPartitions(deduplicate_pairs)
        tiles = self._spark.createDataFrame(
            block_pairs, "left binary, right binary", verifySchema=False
        )
        return tiles.mapInArrow(process_batches, schema)

    def _paired_with(self, right_blocks: EntryBlocks) -> RDD:
        num_partitions = max(MIN_LANES, math.ceil(4 * self._cores / self._count))
        return self._stored.cartesian(right_blocks._stored.coalesce(num_partitions))

    def _over_tiles(
        self,
        right_blocks: EntryBlocks,
        processor: TileProcessor,
        schema: str,
        once: bool,
    ) -> DataFrame:
        def process_partition(
            block_pairs: Iterator[tuple[SerializedBlock, SerializedBlock]],
        ) -> Iterator[tuple]:
            for _, left_block_pairs in groupby(block_pairs, lambda pair: pair[0][0]):
                for table in processor(_iter_tiles(left_block_pairs, once)):
                    yield from zip(
                        *(column.to_numpy().tolist() for column in table.columns)
                    )

        block_pairs = self._paired_with(right_blocks)
        return self._spark.createDataFrame(
            block_pairs.mapPartitions(process_partition), schema, verifySchema=False
        )


class VectorBlocks(EntryBlocks):
    """Blocks of vectors whose ``terms`` and ``weights`` are already arrays and are shuffled as is."""

    def _census(self) -> tuple[int, int]:
        return self.entries.agg(count("*"), zeroifnull(F.sum(size("weights")))).first()

    def _packed(self, partitioned: DataFrame) -> DataFrame:
        return partitioned.drop("block").sortWithinPartitions("id")


def _entries_to_vectors(entries: pa.Table, key: list[str]) -> pa.Table:
    """Group entries into one row per key, sorted by ``id``."""
    indexed_keys = entries.select(key).append_column(
        "entry", [np.arange(entries.num_rows)]
    )
    groups = (
        indexed_keys.group_by(key, use_threads=False)
        .aggregate([("entry", "list")])
        .sort_by("id")
    )
    entry_indices = groups["entry_list"].combine_chunks()
    vectors = groups.select(key)
    sorted_entries = entries.drop_columns(key).take(entry_indices.flatten())
    for name in sorted_entries.column_names:
        values = sorted_entries[name].combine_chunks()
        parent_indices = (
            pc.list_parent_indices(entry_indices).filter(values.is_valid()).to_numpy()
        )
        offsets = np.searchsorted(
            parent_indices, np.arange(len(entry_indices) + 1)
        ).astype(np.int32)
        list_array = pa.ListArray.from_arrays(offsets, values.drop_null())
        vectors = vectors.append_column(f"{name}s", list_array)
    return vectors


def _deserialize_block(content: bytes | pa.Buffer) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(content)).read(use_threads=False)


def _is_left_block(name: str, other_name: str) -> bool:
    """Return whether ``name`` is the pair's left block, using hash parity to balance the load."""
    is_even = (zlib.crc32(name.encode()) + zlib.crc32(other_name.encode())) % 2 == 0
    return (name < other_name) == is_even


def _iter_tiles(
    left_block_pairs: Iterator[tuple[SerializedBlock, SerializedBlock]], once: bool
) -> Iterator[Tile]:
    left = None
    for (left_name, left_bytes), (right_name, right_bytes) in left_block_pairs:
        left = _deserialize_block(left_bytes) if left is None else left
        if not left.num_rows:
            return
        if once and left_name == right_name:
            yield Tile(left)
        elif (not once or _is_left_block(left_name, right_name)) and (
            right := _deserialize_block(right_bytes)
        ).num_rows:
            yield Tile(left, right)
