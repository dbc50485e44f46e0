"""Test HNSW search against exact inner-product search."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from quirework.llm import neighbours
from quirework.llm.hnsw import NO_NODE, HnswGraph
from quirework.llm.neighbours import NeighbourIndex
from tests.comparing import assert_rows
from tests.llm.corpora import with_conflicting_columns


def make_vectors_df(spark, rows: list[tuple]):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    columns = [[row[0] for row in rows], [row[1] for row in rows]]
    return with_conflicting_columns(
        spark.createDataFrame(pa.table(columns, schema=schema))
    )


def exact_nearest(rows: list[tuple], k: int) -> list[tuple]:
    expected = []
    for query_id, query in rows:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
        ]
        ranked = enumerate(
            sorted(pair for pair in scores if pair[1] != query_id)[:k], start=1
        )
        expected += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in ranked
        ]
    return expected


@pytest.mark.parametrize("shape", ["even", "uneven norms", "tight clusters"])
def test_hnsw_search_has_high_recall(shape):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3_100, 24))
    if shape == "uneven norms":
        points *= rng.lognormal(0, 0.5, (len(points), 1))
    if shape == "tight clusters":
        points = points[rng.integers(30, size=len(points))] + 0.05 * points
    queries, vectors = np.split(points.astype(np.float32), [100])

    graph = HnswGraph.build(vectors, links=16, beam=64)
    ground_truth = np.argsort(-queries @ vectors.T)[:, :10]
    assert (
        np.mean(list(map(np.isin, ground_truth, graph.search(queries, beam=64))))
        >= 0.95
    )
    assert graph.layer_sizes.tolist() == [3_000, 187, 11, 1]
    assert all(
        len(set(row[row != NO_NODE])) == np.sum(row != NO_NODE)
        for row in graph.neighbours
    )


def test_search_merges_results_across_shards_and_query_blocks(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 40)
    points = np.random.default_rng(1).normal(size=(3_000, 16))
    vectors_df = make_vectors_df(spark, list(enumerate(points)))
    NeighbourIndex.build(vectors_df, rows_per_shard=1_000).shards.write.parquet(
        str(tmp_path / "kept")
    )
    index = NeighbourIndex(spark.read.parquet(str(tmp_path / "kept")))
    queries_df = vectors_df.filter("vec_id < 100")

    rows = index.search(queries_df, k=10, beam=16).collect()
    scores = points[:100] @ points.T
    np.fill_diagonal(scores, -np.inf)
    assert [row.score for row in rows] == pytest.approx(
        [scores[r[0], r[2]] for r in rows], 1e-12
    )
    ground_truth = np.argsort(-scores)[:, :10]
    recall = np.mean([row.vec_id in ground_truth[row.query_id] for row in rows])
    assert index.shards.count() == 3 and len(rows) == 1_000 and recall >= 0.9
    assert index.recall(queries_df, k=10, beam=16) == pytest.approx(recall)


@pytest.mark.parametrize("k", [5, 500])
def test_search_handles_ties_duplicates_and_invalid_vectors(spark, k):
    rng = np.random.default_rng(2)
    valid_rows = [(vec_id, [1.0, 2.0, 0.0]) for vec_id in range(0, 120, 2)]
    valid_rows += [
        (vec_id, [1.0, *rng.integers(-2, 3, 2)]) for vec_id in range(1, 60, 2)
    ]
    valid_rows += [(200, [-3.0]), (201, [0.0, 0.0, 0.0, 2.0**200])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = (
        valid_rows
        + valid_rows[:3]
        + list(enumerate(invalid_vectors, 300))
        + [(None, [9.0, 9.0, 9.0])]
    )
    vectors_df = make_vectors_df(spark, rows)
    index = NeighbourIndex.build(vectors_df, rows_per_shard=40)
    assert_rows(index.search(vectors_df, k), exact_nearest(valid_rows, k))


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = make_vectors_df(spark, [])
    single_df = make_vectors_df(spark, [(1, [1.0])])
    assert NeighbourIndex.build(empty_df).search(single_df).collect() == []
    index = NeighbourIndex.build(single_df)
    assert index.search(empty_df).collect() == index.search(single_df).collect() == []
