"""Tests that author network metrics computed from yearly aggregates match an explicit edge list."""

from __future__ import annotations

import random
from collections import defaultdict
from functools import cache
from statistics import fmean

import pytest

from quirework.operators import lineage, network
from tests import brute_force
from tests.archives import make_df
from tests.comparing import assert_rows

SCHEMA = "author string, first_year int"
SAMPLE_AUTHORS = [
    ("Ann", 2000),
    ("Bob", 2000),
    ("Cy", 2001),
    ("Dee", 2005),
    ("Eve", 2006),
    ("Fay", 2030),
]
YEARS = [0, 0, 1234, 1971, 1976, 1982, 1982, 9999]
YEARS += random.Random(1).choices(range(1990, 2025), k=30)
FIRST_YEAR_BY_AUTHOR = {f"author {7 * i % 41}": year for i, year in enumerate(YEARS)}
WINDOWS = [-1, 0, 1, 5, 50_000]


def edges_within(window: int) -> list[tuple[str, str]]:
    return [
        (a, b)
        for a in FIRST_YEAR_BY_AUTHOR
        for b in FIRST_YEAR_BY_AUTHOR
        if 0 < FIRST_YEAR_BY_AUTHOR[b] - FIRST_YEAR_BY_AUTHOR[a] <= window
    ]


@pytest.fixture
def authors(spark):
    return make_df(spark, SCHEMA, list(FIRST_YEAR_BY_AUTHOR.items()))


def test_small_network_matches_hand_computed_values(spark):
    authors_df = make_df(spark, SCHEMA, SAMPLE_AUTHORS)
    degrees = network.compute_author_degrees(authors_df).select(
        "author", "out_degree", "in_degree"
    )
    assert_rows(
        degrees,
        [
            ("Ann", 2, 0),
            ("Bob", 2, 0),
            ("Cy", 2, 2),
            ("Dee", 1, 3),
            ("Eve", 0, 2),
            ("Fay", 0, 0),
        ],
    )
    window_stats = network.window_sweep(authors_df).select(
        "window_years", "edges", "avg_in_degree"
    )
    assert_rows(
        window_stats,
        [(1, 3, 0.5), (2, 3, 0.5), (5, 7, 1.17), (10, 9, 1.5), (20, 9, 1.5)],
    )


@pytest.mark.parametrize("window", WINDOWS)
def test_edges_degrees_and_yearly_counts_match_reference(authors, window):
    edges = edges_within(window)
    assert_rows(
        network.influence_edges(authors, window).select("influencer", "influenced"),
        edges,
    )
    assert_rows(
        network.compute_author_degrees(authors, window).select(
            "author", "out_degree", "in_degree"
        ),
        [
            (n, sum(a == n for a, _ in edges), sum(b == n for _, b in edges))
            for n in FIRST_YEAR_BY_AUTHOR
        ],
    )
    yearly_counts = network.year_to_year_flows(authors, window).collect()
    assert sum(row.edges for row in yearly_counts) == len(edges)

    expected = sorted(edges, key=lambda edge: (FIRST_YEAR_BY_AUTHOR[edge[0]], edge))[:3]
    actual = network.earliest_edges(authors, window, n=3).select(
        "influencer", "influenced"
    )
    assert_rows(actual, expected)


@pytest.mark.parametrize("window", WINDOWS)
def test_reach_matches_shortest_paths_from_every_author(authors, window):
    successors = defaultdict(set)
    for influencer, influenced in edges_within(window):
        successors[influencer].add(influenced)
    expected = []
    for name in FIRST_YEAR_BY_AUTHOR:
        hops = [
            distance
            for distance in brute_force.shortest_path_lengths(successors, name).values()
            if distance
        ]
        expected.append(
            (name, len(hops), fmean(hops) if hops else None, max(hops, default=None))
        )
    assert_rows(lineage.compute_influence_reach(authors, window), expected)


@pytest.mark.parametrize("window", WINDOWS)
def test_eras_and_generations_match_components_and_longest_paths(authors, window):
    edges = edges_within(window)
    adjacency = brute_force.build_undirected_graph(edges)

    @cache
    def get_generation(name: str) -> int:
        return max((get_generation(a) + 1 for a, b in edges if b == name), default=0)

    expected = []
    for name in FIRST_YEAR_BY_AUTHOR:
        component = brute_force.shortest_path_lengths(adjacency, name)
        earliest_author = min(
            component, key=lambda member: (FIRST_YEAR_BY_AUTHOR[member], member)
        )
        expected.append((name, earliest_author, len(component), get_generation(name)))
    assert_rows(lineage.compute_author_generations(authors, window), expected)


@pytest.mark.parametrize("window", WINDOWS)
def test_pagerank_matches_reference(authors, window):
    scores = brute_force.pagerank(
        list(FIRST_YEAR_BY_AUTHOR), {(b, a): 1 for a, b in edges_within(window)}
    )
    expected = [
        (name, year, scores[name]) for name, year in FIRST_YEAR_BY_AUTHOR.items()
    ]
    assert_rows(lineage.compute_author_pagerank(authors, window), expected)
