"""Tests for graph algorithms on pathological graphs and the nearest-neighbour book graph."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import pytest

from quirework.operators import graphs
from quirework.queries.similarity import (
    book_centrality,
    book_communities,
    nearest_books_for_all,
    reading_paths,
)
from tests import brute_force
from tests.archives import make_df
from tests.comparing import assert_rows


@pytest.fixture(params=["small_archive", "odd_archive"])
def archive(request) -> str:
    if request.param == "odd_archive":
        request.getfixturevalue("tight_limits")
    return request.getfixturevalue(request.param)


def test_connected_components_of_chain_star_and_pair(spark):
    chain = [f"c{n:03}" for n in range(120)]
    leaves = [f"leaf{n}" for n in range(40)]
    edges = [
        *pairwise(chain),
        *[(leaf, "hub") for leaf in leaves],
        ("y", "x"),
        ("x", "y"),
    ]
    labels = graphs.connected_components(
        make_df(spark, "id string, other string", edges)
    )
    assert_rows(
        graphs.with_group_sizes(labels).select("id", "first_id", "size"),
        [
            (v, min(group), len(group))
            for group in (chain, [*leaves, "hub"], "xy")
            for v in group
        ],
    )


def test_components_linked_to_min_vertex_converge_in_one_iteration(
    spark, written_plans
):
    edges = [(vertex, vertex % 3) for vertex in range(3, 900)]
    labels = graphs.connected_components(
        make_df(spark, "id bigint, other bigint", edges)
    )
    assert_rows(labels, [(vertex, vertex % 3) for vertex in range(900)])
    # Three writes: the input edges, one merge table and the remaining edges.
    assert len(written_plans) == 3


def test_pagerank_converges_on_cycles_where_extrapolation_fails(spark):
    vertices = [*"abcd", *[f"feeder{n}" for n in range(8)], "alone"]
    edges = [*pairwise("abcda"), *[(source, "a") for source in vertices[4:-1]]]
    scores = graphs.pagerank(
        make_df(spark, "id string", [(vertex,) for vertex in vertices]),
        make_df(
            spark,
            "id string, other string, share double",
            [(*edge, 1.0) for edge in edges],
        ),
    )
    expected = brute_force.pagerank(vertices, dict.fromkeys(edges, 1))
    assert dict(scores.collect()) == pytest.approx(expected, rel=0.01)


def test_centrality_is_within_one_percent_of_reference(spark, archive):
    corpus = brute_force.corpus(archive)
    edges = {
        (a, b): corpus.cosine(a, b) for a in corpus.names for b in corpus.nearest(a)
    }
    rows = book_centrality(spark, archive).collect()

    scores = {row.file_name: row.score for row in rows}
    assert scores == pytest.approx(brute_force.pagerank(corpus.names, edges), rel=0.01)
    assert sum(row.score for row in rows) == pytest.approx(1)
    in_degrees = Counter(target for _, target in edges)
    assert all(row.recommended_by == in_degrees[row.file_name] for row in rows)


def test_reading_paths_are_shortest(spark, archive):
    adjacency = brute_force.corpus(archive).nearest_links()
    distances = brute_force.shortest_path_lengths(adjacency, "10.txt")
    expected = [
        (
            name,
            distance,
            min((v for v in adjacency[name] if distances[v] < distance), default=None),
        )
        for name, distance in distances.items()
    ]
    assert_rows(reading_paths(spark, archive), expected)


def test_book_without_terms_reaches_only_itself(spark, odd_archive):
    corpus = brute_force.corpus(odd_archive)
    isolated_book = min(corpus.texts.keys() - corpus.names)
    assert_rows(
        reading_paths(spark, odd_archive, isolated_book), [(isolated_book, 0, None)]
    )


def test_centrality_from_stored_neighbours_matches_reference(
    spark, odd_archive, tmp_path
):
    path = str(tmp_path / "nearest")
    nearest_books_for_all(spark, odd_archive, path)
    corpus = brute_force.corpus(odd_archive)
    edges = {
        (a, b): corpus.cosine(a, b) for a in corpus.names for b in corpus.nearest(a)
    }
    scores = book_centrality(spark, odd_archive, neighbours=path).select(
        "file_name", "score"
    )
    expected = brute_force.pagerank(corpus.names, edges)
    assert dict(scores.collect()) == pytest.approx(expected, rel=0.01)


def test_communities_match_ten_rounds_of_synchronous_label_propagation(spark, archive):
    corpus = brute_force.corpus(archive)
    adjacency = corpus.nearest_links()
    labels = {name: name for name in corpus.names}
    for _ in range(10):
        votes = {
            name: Counter(labels[v] for v in {name, *adjacency[name]})
            for name in labels
        }
        labels = {
            name: max(sorted(counts), key=counts.get) for name, counts in votes.items()
        }
    sizes = Counter(labels.values())
    expected = [(name, label, sizes[label]) for name, label in labels.items()]
    assert_rows(book_communities(spark, archive), expected)
