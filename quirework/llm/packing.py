"""Sequence packing that aims to minimise the training sequence count without truncating documents.

``chunk_documents`` tokenizes and splits documents, ``pack_chunks`` assigns each chunk to a
sequence, and ``assemble_sequences`` concatenates each sequence's chunks. Only the length histogram
is collected to the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quirework.llm.arrays import concat_ranges
from quirework.llm.batches import to_binary_array, prepare_texts
from quirework.llm.packing_plan import SequenceLayout, plan_sequences
from quirework.llm.tokenizing import Encoder, Vocabulary
from quirework.scratch import materialize
from quirework.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_SEQUENCE_LENGTH = 2048

CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
SLOT_COLUMNS = (
    "length",
    "first_rank",
    "stop_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def chunk_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of up to ``capacity`` tokens.

    When a document is split, the first chunk holds the remainder and the rest are full. ``piece``
    is the zero-based chunk index, ``start`` is its token offset in the document, and ``ids`` is
    binary. Null or empty text yields only ``end_id``. Every row is treated as a separate document,
    even if its id is null or duplicated.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, doc_offsets in Encoder(
            vocabulary, end_id
        ).encode_batches(batches):
            counts = -(-np.diff(doc_offsets) // capacity)
            doc_idx = np.repeat(np.arange(len(counts)), counts)
            chunk_idx = concat_ranges(0, counts)
            chunk_offsets = np.append(
                0,
                doc_offsets[doc_idx + 1] - (counts[doc_idx] - 1 - chunk_idx) * capacity,
            )
            metadata = [
                chunk_idx.astype(np.int32),
                chunk_offsets[:-1] - doc_offsets[doc_idx],
                np.diff(chunk_offsets),
            ]
            columns = [
                doc_ids.take(doc_idx),
                *metadata,
                to_binary_array(token_ids, chunk_offsets),
            ]
            yield pa.record_batch(columns, schema=CHUNK_SCHEMA)

    texts_df = prepare_texts(documents, col("doc_id").cast("bigint"))
    return texts_df.mapInArrow(chunk_batches, from_arrow_schema(CHUNK_SCHEMA))


def pack_chunks(
    chunks: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    ``chunks`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises ``ValueError``. Extra columns are passed through, but existing ``sequence_id``
    and ``offset`` columns are replaced. Duplicate rows each get their own position, and the
    assignment does not depend on partitioning.
    """
    chunks = chunks.drop("sequence_id", "offset")
    materialized_df = materialize(chunks, "pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    for length, count in materialized_df.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")

    # Safe to broadcast: the plan has only a few slots per length, regardless of the chunk count.
    slots_df = broadcast(
        chunks.sparkSession.createDataFrame(_slots(plan_sequences(histogram)))
    )
    joined_df = _rank_within_length(materialized_df, histogram).join(slots_df, "length")
    return joined_df.where("first_rank <= rank AND rank < stop_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its binary ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences_df = packed_chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces")
    )
    return sequences_df.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _rank_within_length(chunks: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Return each chunk as a ``row`` struct with a zero-based ``rank`` within its ``length``.

    To avoid skew, the n chunks of each length are hashed into about sqrt(n) buckets, which keeps
    both the bucket size and the number of buckets per length small.
    """
    num_buckets = lit(",".join(map(str, np.sqrt(histogram).astype(np.int64) + 1)))
    num_buckets = split(num_buckets, ",").cast("array<bigint>")[
        col("length").cast("int")
    ]
    bucket = pmod(xxhash64("doc_id", "piece"), num_buckets).alias("group")
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("group")
    ) - col("count")
    offsets_df = (
        chunks.groupBy("length", bucket).count().withColumn("earlier", rank_offset)
    )
    window = Window.partitionBy("length", "group").orderBy("row.doc_id", "row.piece")
    return (
        chunks.select(struct("*").alias("row"), "length", bucket)
        .join(offsets_df, ["length", "group"])
        .select(
            "row",
            "length",
            (col("earlier") + row_number().over(window) - 1).alias("rank"),
        )
    )


def _slots(layouts: Sequence[SequenceLayout]) -> pa.Table:
    """Build a lookup table of each layout run's chunk rank range, first sequence id and offset."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for runs, repeats in layouts:
        offset = 0
        for length, copies in runs:
            first_rank = next_rank[length]
            next_rank[length] += copies * repeats
            slots.append(
                (length, first_rank, next_rank[length], copies, sequence_id, offset)
            )
            offset += copies * length
        sequence_id += repeats
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(SLOT_COLUMNS)).T), SLOT_COLUMNS
    )
