"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard.

Input rows have a ``vec_id`` and an ``embedding``. A row is excluded from indexing and querying if
its id is null or its vector is null, zero, or has a null or non-finite component. Shorter vectors
are zero-padded. When several vectors share an id, the highest score is used.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quirework.llm.arrays import (
    lengths_to_offsets,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
)
from quirework.llm.batches import flatten_list_array
from quirework.llm.hnsw import NO_NODE, SEARCH_BATCH_SIZE, HnswGraph
from quirework.operators.ranking import top_n_per_group
from quirework.scratch import materialize
from quirework.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

QUERIES_PER_BLOCK = 16_384
MAX_TASKS = 200_000
VISIT = ("task", "shard", "block")

# Each node is a distinct vector; ``id_bounds`` holds each node's offsets into ``vec_ids``.
SHARDS = pa.schema(
    {
        "shard": pa.int32(),
        "vectors": pa.list_(pa.float64()),
        "vec_ids": pa.list_(pa.int64()),
        "id_bounds": pa.list_(pa.int64()),
        "layer_sizes": pa.list_(pa.int64()),
        "neighbours": pa.list_(pa.int32()),
    }
)
FOUND = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()})


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    is_non_zero = exists("embedding", lambda component: component != 0)
    return df.where(col("vec_id").isNotNull() & is_finite & is_non_zero)


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


@dataclass(frozen=True)
class NeighbourIndex:
    """An index with one row of flat arrays per shard. Write ``shards`` as Parquet to save it."""

    shards: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        rows_per_shard: int = 16_384,
        links: int = 16,
        beam: int = 64,
    ) -> NeighbourIndex:
        """Index all valid rows, hash-partitioning by id to spread out duplicate vectors."""
        valid_df = _filter_valid_vectors(vectors)
        num_shards = max(1, math.ceil(valid_df.count() / rows_per_shard))
        partitioned_df = valid_df.withColumn(
            "shard", _hash_partition_id(num_shards)
        ).repartitionById(num_shards, "shard")

        def build_shard(shard_rows: pa.Table) -> pa.Table:
            return _build_shard(shard_rows, links, beam)

        shards_df = partitioned_df.groupBy("shard").applyInArrow(
            build_shard, from_arrow_schema(SHARDS)
        )
        return cls(materialize(shards_df, "neighbour-index"))

    def search(self, queries: DataFrame, k: int = 20, beam: int = 256) -> DataFrame:
        """Return ``rank``, ``vec_id`` and ``score`` of the approximate top ``k`` per ``query_id``.

        Self-matches are excluded by id. Scores are exact in double precision, and ties are broken
        by the smaller id. A wider ``beam`` increases both recall and cost.
        """
        return self._merged(queries, k, max(beam, k + 1))

    def recall(self, queries: DataFrame, k: int = 20, beam: int = 256) -> float:
        """Compute the recall@k of ``search`` against an exact brute-force search."""
        approx_df = self.search(queries, k, beam).select(
            "query_id", "vec_id", lit(1).alias("found")
        )
        exact_df = self._merged(queries, k, None).join(
            approx_df, ["query_id", "vec_id"], "left"
        )
        return exact_df.agg(coalesce(avg(zeroifnull("found")), lit(1.0))).first()[0]

    def _merged(self, queries: DataFrame, k: int, beam: int | None) -> DataFrame:
        """Search every (shard, query block) pair and merge only the local top ``k`` results."""
        queries_df = _filter_valid_vectors(queries)
        num_blocks = max(1, math.ceil(queries_df.count() / QUERIES_PER_BLOCK))
        num_shards = 1 + (self.shards.agg(F.max("shard")).first()[0] or 0)
        shard_ids, block_ids = (
            explode(sequence(lit(0), lit(count - 1)))
            for count in (num_shards, num_blocks)
        )
        num_tasks = min(num_shards * num_blocks, MAX_TASKS)
        task_id = (
            (col("shard").cast("long") * num_blocks + col("block")) % num_tasks
        ).cast("int")
        grouped = [
            df.withColumn("task", task_id)
            .repartitionById(num_tasks, "task")
            .groupBy(*VISIT)
            for df in (
                self.shards.withColumn("block", block_ids),
                queries_df.withColumns(
                    {"block": _hash_partition_id(num_blocks), "shard": shard_ids}
                ),
            )
        ]

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _search_shard(shard, block, k, beam)

        candidates_df = (
            grouped[0]
            .cogroup(grouped[1])
            .applyInArrow(search_shard, from_arrow_schema(FOUND))
        )
        ranked_df = top_n_per_group(
            candidates_df, ["query_id"], k, [desc("score"), "vec_id"]
        )
        return ranked_df.select(
            "query_id", col("place").alias("rank"), "vec_id", "score"
        )


def _to_matrix(embeddings: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, truncated or zero-padded to ``width`` (default: the longest)."""
    values, offsets = flatten_list_array(embeddings)
    columns = concat_ranges(0, np.diff(offsets))
    matrix = np.zeros((len(embeddings), max(width or 0, columns.max() + 1)))
    matrix[offsets_to_segment_ids(offsets), columns] = values
    return matrix[:, :width]


def _to_scaled_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Convert to float32 for graph traversal, scaling so that products cannot overflow."""
    max_abs = np.abs(vectors).max(axis=axis, keepdims=True)
    return (vectors / np.where(max_abs > 0, max_abs, 1)).astype(np.float32)


def _build_shard(shard_rows: pa.Table, links: int, beam: int) -> pa.Table:
    unique_vectors, node_ids = np.unique(
        _to_matrix(shard_rows["embedding"]), axis=0, return_inverse=True
    )
    permutation = np.argsort(mix64(np.arange(len(unique_vectors))))
    vectors = unique_vectors[permutation]
    node_ids = np.argsort(permutation)[node_ids]
    node_ids, vec_ids = np.unique([node_ids, shard_rows["vec_id"].to_numpy()], axis=1)
    graph = HnswGraph.build(_to_scaled_float32(vectors), links, beam)
    arrays = (
        vectors,
        vec_ids,
        lengths_to_offsets(np.bincount(node_ids)),
        graph.layer_sizes,
        graph.neighbours,
    )
    return pa.table(
        [shard_rows["shard"][:1], *([array.ravel()] for array in arrays)], schema=SHARDS
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, beam: int | None
) -> pa.Table:
    """Find each query's top ``k`` in one shard using HNSW, or brute force if ``beam`` is None."""
    if not (shard.num_rows and block.num_rows):
        return FOUND.empty_table()
    vectors, vec_ids, id_offsets, layer_sizes, neighbours = (
        flatten_list_array(shard[name])[0] for name in SHARDS.names[1:]
    )
    vectors = vectors.reshape(layer_sizes[0], -1)
    graph = HnswGraph(
        _to_scaled_float32(vectors),
        layer_sizes,
        neighbours.reshape(layer_sizes.sum(), -1),
    )
    queries = _to_matrix(block["embedding"], vectors.shape[1])
    query_ids = block["vec_id"].to_numpy()
    results = []
    for start in range(0, len(queries), SEARCH_BATCH_SIZE):
        batch = queries[start : start + SEARCH_BATCH_SIZE]
        if beam is None:
            candidates = np.argsort(-(batch @ vectors.T), axis=1)
        else:
            candidates = graph.search(_to_scaled_float32(batch, axis=1), beam)
        query_idx, node_ids, scores = _rerank_candidates(
            batch, vectors, candidates, k + 1
        )
        # Only a vector's smallest ids can reach the top k. Keep one extra in case of a self-match.
        id_counts = np.minimum(np.diff(id_offsets)[node_ids], k + 1)
        columns = {
            "query_id": np.repeat(query_ids[start + query_idx], id_counts),
            "vec_id": vec_ids[concat_ranges(id_offsets[node_ids], id_counts)],
            "score": np.repeat(scores, id_counts),
        }
        results.append(pd.DataFrame(columns))
    ranked = pd.concat(results).sort_values(
        ["score", "vec_id"], ascending=[False, True]
    )
    matches = ranked[ranked["query_id"] != ranked["vec_id"]].drop_duplicates(
        ["query_id", "vec_id"]
    )
    return pa.Table.from_pandas(
        matches.groupby("query_id").head(k), FOUND, preserve_index=False
    )


def _rerank_candidates(
    queries: np.ndarray, vectors: np.ndarray, candidates: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query index, node id and exact score for each query's top ``count``, keeping ties."""
    scores = np.stack(
        [(vectors[row] * query).sum(axis=1) for query, row in zip(queries, candidates)]
    )
    scores[candidates == NO_NODE] = -np.inf
    cutoffs = np.sort(scores, axis=1)[:, -count:][:, :1]
    query_idx, candidate_idx = np.nonzero((scores >= cutoffs) & (candidates != NO_NODE))
    return (
        query_idx,
        candidates[query_idx, candidate_idx],
        scores[query_idx, candidate_idx],
    )
