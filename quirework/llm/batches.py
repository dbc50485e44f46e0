"""Apply vectorised functions to a DataFrame's text column in size-limited Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quirework.llm.arrays import slice_by_size, lengths_to_offsets
from quirework.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

SLICE_BYTES = 2 << 20

# Spark's default limit allows text batches of tens of megabytes, and each is held in several
# copies: in off-heap Arrow and socket buffers, and again in Python.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def prepare_texts(documents: DataFrame, *carry: Column | str) -> DataFrame:
    """Select the ``carry`` passthrough columns and ``sanitized_text`` for processing in Python.

    As a side effect, set the session's Arrow batch limit to ``BATCH_BYTES`` unless already set.
    """
    conf = documents.sparkSession.conf
    conf.set(BATCH_BYTES_CONFIG_KEY, conf.get(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES)))
    return documents.select(*carry, sanitized_text())


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``limit`` bytes of text, or a single oversized row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + 1
        for row_slice in slice_by_size(sizes, limit):
            yield batch[row_slice]
    pa.default_memory_pool().release_unused()


def map_texts(
    documents: DataFrame,
    map_fn: Callable[[pa.Array], Sequence],
    output_ddl: str,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each document's ``carry`` columns plus those ``map_fn`` computes from its text."""
    input_df = prepare_texts(documents, *carry)
    schema = StructType(
        input_df.schema.fields[:-1] + StructType.fromDDL(output_ddl).fields
    )
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield pa.record_batch(
                [*batch.columns[:-1], *map_fn(batch["text"])], schema=arrow_schema
            )

    return input_df.mapInArrow(map_batches, schema)


def filter_texts(
    documents: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Keep rows whose text satisfies ``predicate``, preserving all columns, without a shuffle."""
    aliases = [f"column_{index}" for index in range(len(documents.columns))]
    input_df = prepare_texts(documents, "*").toDF(*aliases, "text")

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield batch.select(aliases).filter(predicate(batch["text"]))

    return input_df.mapInArrow(filter_batches, input_df.drop("text").schema).toDF(
        *documents.columns
    )


def sample_training_documents(
    documents: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return a deterministic hash-based sample within both limits, or all documents if they fit."""
    sample_hash = xxhash64("doc_id", "text")
    candidates = documents.select(
        sample_hash.alias("lot"), octet_length(sanitized_text())
    )
    total_bytes = 0
    for num_rows, (row_hash, size) in enumerate(
        candidates.orderBy("lot").limit(max_rows + 1).collect()
    ):
        total_bytes += size
        if num_rows == max_rows or total_bytes > max_bytes:
            return documents.where(sample_hash < row_hash)
    return documents


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per segment of ``values``."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))],
    )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list array, which must have no nulls."""
    lengths = pc.list_value_length(lists).to_numpy()
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
