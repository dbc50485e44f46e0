"""Tests that disk and memory usage stay proportional to input size. All data is synthetic."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quirework import settings
from quirework.operators import words
from quirework.operators.learning import cosine_matrix
from quirework.operators.similarity import prefixes, tile
from quirework.queries.index import QUERIES, get_query_sql
from tests.archives import VOCABULARY, timestamp_at, book, make_df, write_archive
from tests.comparing import assert_rows, assert_tables_equal, run_sql
from tests.plans import get_query_plan

BOOKS, TERMS_PER_BOOK = 120, 40
ENTRIES = BOOKS * TERMS_PER_BOOK


@pytest.fixture(scope="module")
def dense_archive(tmp_path_factory) -> str:
    """Write an archive where all book pairs share terms, with a lookup and redelivery per book."""
    rng = random.Random(5)
    bodies = [
        " ".join(rng.choices(VOCABULARY[:50], k=TERMS_PER_BOOK))
        for _ in range(BOOKS - 9)
    ]
    ebooks = [
        (f"{n}.txt", book(body, Author=f"Author {n % 100}", Release_Date=1990 + n % 4))
        for n, body in enumerate(bodies + bodies[:1] * 9)
    ]
    return write_archive(
        tmp_path_factory.mktemp("dense"),
        ebooks=ebooks,
        book_lookups=[
            (n, timestamp_at(n), name, None) for n, (name, _) in enumerate(ebooks)
        ],
        book_deliveries=[
            (n, name, timestamp_at(n), timestamp_at(n), False, text)
            for n, (name, text) in enumerate(ebooks)
        ],
    )


def test_weight_leaders_avoids_sorting_every_book(spark, dense_archive, written_plans):
    leaderboard_df = QUERIES["weight_leaders"](spark, dense_archive)
    assert not any(
        "Sort [file_name" in plan
        for plan in [*written_plans, get_query_plan(leaderboard_df)]
    )
    assert_tables_equal(
        leaderboard_df, run_sql(get_query_sql("weight_leaders"), dense_archive)
    )


def test_word_pairs_partition_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(words, "CHARACTERS_PER_TASK", 500, raising=False)
    tokens = [f"w{n:04}" for n in range(4_000)]
    rows = [
        ("long.txt", 1_000 * n, token, timestamp_at(0))
        for n, token in enumerate(tokens)
    ]
    pairs_df = words.word_pairs(make_df(spark, "text_lines", rows))
    assert_rows(pairs_df, [(*pair, 1, 1) for pair in zip(tokens, tokens[1:])])
    partition_counts_df = (
        pairs_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < 200


def test_block_sums_are_not_copied_in_memory():
    num_vectors = 200
    terms_per_vector = 100
    num_factors = 40
    block = pa.table(
        {
            "block": [0] * num_vectors,
            "copies": [1] * num_vectors,
            "terms": np.arange(num_vectors * terms_per_vector)
            .reshape(num_vectors, terms_per_vector)
            .tolist(),
            "weights": [[0.1] * terms_per_vector] * num_vectors,
            "factor": [[1.0] * num_factors] * num_vectors,
        }
    )
    tracemalloc.start()
    term_sums = cosine_matrix._sum_by_term(block, 1)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 1.5 * term_sums.nbytes
    products = cosine_matrix._sum_by_vector(
        block, cosine_matrix._reduce_shard(term_sums)
    )
    assert products.flatten().to_numpy() == pytest.approx(1)
