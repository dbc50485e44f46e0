"""Multiplication by the cosine similarity matrix without materializing it.

If the unit vectors are the rows of a sparse matrix A, the similarity matrix is A A^T. Multiplying
it by a few dense columns takes three steps:

1. Each block of vectors computes partial sums of the columns by term.
2. Each shard of terms reduces the partial sums and sends each block the totals for its terms.
3. Each block sums those totals by vector.

The cost is linear in the non-zero entries of A. A term that occurs in every vector still yields
only one partial sum per block, and no task holds the whole vocabulary or the whole corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, transform, xxhash64

from quirework.operators.similarity.blocks import choose_block_count
from quirework.operators.similarity.vectors import VectorSet
from quirework.scratch import materialize
from quirework.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

MESSAGE_SCHEMA = "block int, shard int, terms binary, sums binary"


class CosineMatrix:
    """The implicit cosine similarity matrix of the distinct vectors in a set.

    ``rows`` has one row per distinct vector, with its ``id`` and number of ``copies``.
    """

    def __init__(self, vectors: VectorSet) -> None:
        spark = vectors.table.sparkSession
        self._blocks = choose_block_count(
            spark, vectors.size, spark.sparkContext.defaultParallelism
        )
        blocked_vectors = vectors.leaders.select(
            "id",
            "copies",
            pmod(xxhash64("id"), lit(self._blocks)).cast("int").alias("block"),
            transform("terms", lambda term: xxhash64(term)).alias("terms"),
            "weights",
        )
        self._vectors = materialize(blocked_vectors, "matrix")
        self.rows = self._vectors.select("id", "copies")

    def times(self, factors: DataFrame) -> DataFrame:
        """Add a ``product`` column to ``factors``, which is ``rows`` plus a ``factor`` array.

        A row's product is the sum of all factors, each weighted by its number of copies and its
        cosine similarity to that row.
        """
        num_shards = self._blocks
        input_cols = factors.columns

        def sum_by_term(block: pa.Table) -> pa.Table:
            return _sum_by_term(block, num_shards)

        def sum_by_vector(block: pa.Table, totals: pa.Table) -> pa.Table:
            return block.select(input_cols).append_column(
                "product", _sum_by_vector(block, totals)
            )

        blocks = (
            self._vectors.drop("copies")
            .join(factors, "id")
            .repartitionById(num_shards, "block")
        )
        totals = (
            blocks.groupBy("block")
            .applyInArrow(sum_by_term, MESSAGE_SCHEMA)
            .repartitionById(num_shards, "shard")
            .groupBy("shard")
            .applyInArrow(_reduce_shard, MESSAGE_SCHEMA)
            .repartitionById(num_shards, "block")
        )
        schema = ", ".join(f"{name} {dtype}" for name, dtype in factors.dtypes)
        cogrouped = blocks.groupBy("block").cogroup(totals.groupBy("block"))
        return cogrouped.applyInArrow(sum_by_vector, f"{schema}, product array<double>")


def _entries(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's sorted unique term hashes and its COO rows, columns and weights."""
    terms, weights = (block[name].combine_chunks() for name in ("terms", "weights"))
    vocab, col_idx = np.unique(terms.flatten().to_numpy(), return_inverse=True)
    return (
        vocab,
        pc.list_parent_indices(terms).to_numpy(),
        col_idx,
        weights.flatten().to_numpy(),
    )


def _sparse_dense_matmul(
    row_idx: np.ndarray,
    col_idx: np.ndarray,
    weights: np.ndarray,
    num_rows: int,
    dense: np.ndarray,
) -> np.ndarray:
    sums = np.empty((num_rows, dense.shape[1]))
    for j, values in enumerate(dense.T):
        sums[:, j] = np.bincount(row_idx, weights * values.copy()[col_idx], num_rows)
    return sums


def _pack_messages(
    blocks: Sequence[int],
    shards: Sequence[int],
    starts: np.ndarray,
    terms: np.ndarray,
    sums: np.ndarray,
) -> pa.Table:
    """Pack one message per row range delimited by ``starts``, without copying the arrays."""

    def to_binary_array(rows: np.ndarray) -> pa.Array:
        row_bytes = rows.nbytes // max(len(rows), 1)
        offsets = pa.array(
            np.append(starts, len(rows)) * row_bytes, pa.int32()
        ).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(starts), [None, offsets, pa.py_buffer(rows)]
        )

    return pa.table(
        {
            "block": pa.array(blocks, pa.int32()),
            "shard": pa.array(shards, pa.int32()),
            "terms": to_binary_array(terms),
            "sums": to_binary_array(sums),
        }
    )


def _unpack_messages(messages: pa.Table, column: str, dtype: type) -> list[np.ndarray]:
    return [np.frombuffer(packed.as_buffer(), dtype) for packed in messages[column]]


def _sum_by_term(block: pa.Table, num_shards: int) -> pa.Table:
    terms, row_idx, col_idx, weights = _entries(block)
    factors = (
        block["factor"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(block.num_rows, -1)
    )
    weighted_factors = factors * block["copies"].to_numpy()[:, None]
    sums = _sparse_dense_matmul(col_idx, row_idx, weights, len(terms), weighted_factors)
    # Hashes are uniform, so equal hash ranges give balanced shards. Messages go only to shards that
    # own at least one of the block's terms, so there are never more messages than entries.
    shard_ids, starts = np.unique(
        ((terms >> 32) + 2**31) * num_shards >> 32, return_index=True
    )
    block_ids = [block["block"][0].as_py()] * len(shard_ids)
    return _pack_messages(block_ids, shard_ids, starts, terms, sums)


def _reduce_shard(shard: pa.Table) -> pa.Table:
    terms = _unpack_messages(shard, "terms", np.int64)
    sums = _unpack_messages(shard, "sums", np.float64)
    vocab, term_idx = np.unique(np.concatenate(terms), return_inverse=True)
    totals = np.zeros((len(vocab), sum(map(len, sums)) // max(len(term_idx), 1)))
    starts = np.cumsum([0, *map(len, terms)])[:-1]
    term_idx_by_block = np.split(term_idx, starts[1:])
    # Sum in block order so the totals are deterministic regardless of message arrival order.
    for i in np.argsort(shard["block"].to_numpy()):
        indices = term_idx_by_block[i]
        totals[indices] += sums[i].reshape(len(indices), totals.shape[1])
    blocks = shard["block"].to_pylist()
    shards = shard["shard"].to_pylist()
    return _pack_messages(
        blocks, shards, starts, np.concatenate(terms), totals[term_idx]
    )


def _sum_by_vector(block: pa.Table, totals: pa.Table) -> pa.Array:
    terms, row_idx, col_idx, weights = _entries(block)
    shard_sums = _unpack_messages(totals, "sums", np.float64)
    shard_sums = [shard_sums[i] for i in np.argsort(totals["shard"].to_numpy())]
    width = sum(map(len, shard_sums)) // len(terms)
    products = np.empty((block.num_rows, width))
    for j in range(width):
        term_totals = np.concatenate([sums[j::width] for sums in shard_sums])
        products[:, j] = np.bincount(
            row_idx, weights * term_totals[col_idx], block.num_rows
        )
    return pa.array(list(products))
