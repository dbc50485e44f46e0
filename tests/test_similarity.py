"""Tests for exact and approximate search against a brute-force cosine similarity matrix."""

from __future__ import annotations

import math
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from quirework.functions.text import Tokenizer
from quirework.operators.similarity import (
    nearest,
    prefixes,
    sieve,
    single,
    threshold,
    tile,
)
from quirework.operators.similarity.vectors import VectorSet
from quirework.operators.weighting import TfIdf, from_book_vectors
from quirework.queries.inputs import load_book_vectors
from quirework.queries.similarity import (
    approx_nearest_books,
    approx_similar_pairs,
    book_families,
    nearest_books_for_all,
    similar_pairs_above_threshold,
    top_similar_pairs,
)
from quirework.queries.weighting import book_vectors
from quirework.sources.archive import Archive
from tests import brute_force
from tests.archives import VOCABULARY, make_df, write_archive
from tests.comparing import assert_rows

LARGE_VOCABULARY = ["".join(pair) for pair in product(VOCABULARY, repeat=2)]
FRUIT_BOOKS = [
    ("1.txt", "apple apple banana"),
    ("2.txt", "Apple, cherry!"),
    ("3.txt", "The ox of 42"),
    ("4.txt", "durian"),
    ("10.txt", "banana cherry cherry"),
]
CLOSE_PAIR_COSINE = math.sqrt(0.4)


@pytest.fixture(scope="module")
def fruit(spark):
    return TfIdf(make_df(spark, "ebooks", FRUIT_BOOKS), Tokenizer())


@pytest.fixture(scope="module")
def odd_vectors(spark, odd_archive):
    archive = Archive(spark, odd_archive)
    return VectorSet.of(TfIdf(archive.books, archive.tokenizer).vectors())


def write_corpus_archive(archive_dir, terms_by_book: dict[str, list[str]]) -> str:
    return write_archive(
        archive_dir,
        ebooks=[(name, " ".join(terms)) for name, terms in terms_by_book.items()],
    )


def get_expected_neighbour_rows(corpus: brute_force.Corpus) -> list[tuple]:
    return [
        (name, rank, neighbour, corpus.cosine(name, neighbour))
        for name in corpus.names
        for rank, neighbour in enumerate(corpus.nearest(name), start=1)
    ]


def get_pairs_meeting_threshold(
    corpus: brute_force.Corpus, min_similarity: float
) -> list[tuple]:
    rows, columns = np.nonzero(np.triu(corpus.cosines.round(6) >= min_similarity, 1))
    pairs = [
        (corpus.names[row], corpus.names[column]) for row, column in zip(rows, columns)
    ]
    return [(*pair, corpus.cosine(*pair)) for pair in pairs]


def test_tfidf_corpus_size_includes_books_without_terms(fruit):
    shared_term_idf = math.log(2) + 1
    unique_term_idf = math.log(3) + 1
    weights_df = fruit.weights().filter("file_name IN ('1.txt', '3.txt', '4.txt')")
    assert_rows(
        weights_df.select("word", "tfidf"),
        [
            ("apple", shared_term_idf * 2 / 3),
            ("banana", shared_term_idf / 3),
            ("durian", unique_term_idf),
        ],
    )


@pytest.mark.parametrize(
    ("book", "expected"),
    [
        ("10.txt", [(1, "2.txt", CLOSE_PAIR_COSINE), (2, "1.txt", 0.2)]),
        ("2.txt", [(1, "1.txt", CLOSE_PAIR_COSINE), (2, "10.txt", CLOSE_PAIR_COSINE)]),
        ("3.txt", []),
        ("4.txt", []),
        ("unknown.txt", []),
    ],
)
def test_finds_nearest_neighbours_of_single_book(fruit, book, expected):
    assert_rows(single.similar_books(fruit.top_terms(), book), expected)


@pytest.mark.parametrize("dense_share", [0.0, 0.02, 2.0])
def test_chunked_tile_matches_brute_force_for_dense_and_sparse_products(
    odd_archive, monkeypatch, dense_share
):
    monkeypatch.setattr(tile, "CELLS_PER_SLAB", 200)
    monkeypatch.setattr(tile, "DENSE_SHARE", dense_share)
    corpus = brute_force.corpus(odd_archive)
    left_names = corpus.names[::2]
    right_names = corpus.names[1::2]

    def make_block(names: list[str]) -> pa.Table:
        vectors = [corpus.vectors[name] for name in names]
        weights = [list(vector.values()) for vector in vectors]
        return pa.table(
            {"id": names, "terms": list(map(list, vectors)), "weights": weights}
        )

    similarity_tile = tile.Tile(
        make_block(left_names[::-1]), make_block(right_names[::-1])
    )
    matrix = np.vstack([chunk for _, chunk in similarity_tile.slabs()])
    assert matrix == pytest.approx(corpus.cosines[::2, 1::2])


@pytest.mark.parametrize("least", [0.05, 0.3, 0.66, 1.0])
def test_threshold_search_matches_brute_force(odd_archive, odd_vectors, least):
    expected = get_pairs_meeting_threshold(brute_force.corpus(odd_archive), least)
    assert_rows(
        threshold.find_pairs_above(odd_vectors, least).drop("shared_terms"), expected
    )


def test_similarity_threshold_is_inclusive(spark):
    books_df = make_df(
        spark, "ebooks", [("a", "oak elm"), ("b", "elm ash"), ("c", "ash oak")]
    )
    vectors = VectorSet.of(TfIdf(books_df, Tokenizer()).vectors())
    expected = [("a", "b", 0.5, 1), ("a", "c", 0.5, 1), ("b", "c", 0.5, 1)]
    assert_rows(threshold.find_pairs_above(vectors, 0.5), expected)


def test_index_finds_all_similar_pairs_in_typical_archive(spark, small_archive):
    expected = get_pairs_meeting_threshold(brute_force.corpus(small_archive), 0.5)
    assert_rows(
        similar_pairs_above_threshold(spark, small_archive).drop("shared_terms"),
        expected,
    )


@pytest.mark.parametrize("n", [1, 3])
def test_closest_pairs_include_pairs_below_all_thresholds(fruit, n):
    ranking = [
        (1, "1.txt", "2.txt", CLOSE_PAIR_COSINE),
        (2, "10.txt", "2.txt", CLOSE_PAIR_COSINE),
    ]
    ranking += [(3, "1.txt", "10.txt", 0.2)]
    assert_rows(
        threshold.find_closest_pairs(VectorSet.of(fruit.vectors()), n), ranking[:n]
    )


def test_stored_vectors_can_be_reloaded_for_search(spark, odd_archive, tmp_path):
    path = str(tmp_path / "vectors")
    book_vectors(spark, odd_archive, path)
    vectors = VectorSet.of(from_book_vectors(spark.read.parquet(path)))
    expected = get_pairs_meeting_threshold(brute_force.corpus(odd_archive), 0.5)
    assert_rows(threshold.find_pairs_above(vectors).drop("shared_terms"), expected)


def test_threshold_must_be_positive(odd_vectors):
    with pytest.raises(ValueError, match="positive"):
        threshold.find_pairs_above(odd_vectors, 0)


def test_handles_archive_with_no_pairs_above_threshold(spark, tmp_path):
    rng = random.Random(0)
    archive_dir = write_corpus_archive(
        tmp_path, {str(n): rng.sample(LARGE_VOCABULARY[:400], 40) for n in range(50)}
    )
    corpus = brute_force.corpus(archive_dir)
    assert similar_pairs_above_threshold(spark, archive_dir).collect() == []
    assert_rows(
        book_families(spark, archive_dir), [(name, name, 1) for name in corpus.names]
    )
    ranking = sorted(
        get_pairs_meeting_threshold(corpus, 0.01),
        key=lambda pair: (-round(pair[2], 6), pair),
    )
    expected = [(rank, *pair) for rank, pair in enumerate(ranking[:20], start=1)]
    assert_rows(top_similar_pairs(spark, archive_dir), expected)


def test_duplicate_vectors_are_capped_before_neighbour_search(odd_vectors):
    input_sizes = []

    def record_size_and_search(vectors: VectorSet):
        input_sizes.append(vectors.size)
        return nearest.find_nearest_neighbours(vectors, 2)

    odd_vectors.neighbours_by(record_size_and_search, 2)
    assert input_sizes == [odd_vectors.size - 36 + 3]


@pytest.mark.parametrize("archive", ["odd_archive", "medium_archive"])
def test_hashing_has_high_recall_and_no_false_positives(spark, request, archive):
    archive_dir = request.getfixturevalue(archive)
    expected = {
        (a, b): cosine
        for a, b, cosine in get_pairs_meeting_threshold(
            brute_force.corpus(archive_dir), 0.5
        )
    }
    rows = approx_similar_pairs(spark, archive_dir).collect()
    actual = {(a, b): cosine for a, b, cosine in rows}
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    assert len(rows) == len(actual) >= 0.95 * len(expected)
    assert all(pair in actual for pair, cosine in expected.items() if cosine > 1 - 1e-9)


def test_hashing_finds_pairs_with_very_different_term_weights(spark, tmp_path):
    terms_by_book = {}
    for pair_id in range(200):
        terms_a, terms_b = (
            LARGE_VOCABULARY[start : start + 20]
            for start in (40 * pair_id, 40 * pair_id + 20)
        )
        terms_by_book |= {
            f"{pair_id}a": terms_a * 7 + terms_b * 2,
            f"{pair_id}b": terms_a * 2 + terms_b * 7,
        }
    assert (
        approx_similar_pairs(
            spark, write_corpus_archive(tmp_path, terms_by_book)
        ).count()
        >= 197
    )


def test_hashing_scores_far_fewer_candidates_than_exact_search(spark, medium_archive):
    vectors = load_book_vectors(Archive(spark, medium_archive)).table
    candidate_count = sieve.filter_pairs_by_sketch(vectors, 0.5, 0.998).count()
    assert candidate_count < prefixes.generate_candidate_pairs(vectors, 0.5).count() / 2


def validate_and_score_neighbours(corpus: brute_force.Corpus, rows: list) -> float:
    """Validate scores and ranks; return total similarity as a fraction of the exact top-5 total."""
    neighbours_by_book = {name: [] for name in corpus.names}
    for name, neighbour, rank, cosine in sorted(rows, key=lambda row: row.place):
        assert cosine == pytest.approx(corpus.cosine(name, neighbour))
        assert (
            cosine > 0
            and name != neighbour
            and rank == len(neighbours_by_book[name]) + 1 <= 5
        )
        neighbours_by_book[name].append((-round(cosine, 6), neighbour))
    assert all(
        neighbours == sorted(set(neighbours))
        for neighbours in neighbours_by_book.values()
    )
    off_diagonal_cosines = corpus.cosines - np.diag(np.diag(corpus.cosines))
    return (
        sum(row.cosine_similarity for row in rows)
        / np.sort(off_diagonal_cosines)[:, -5:].sum()
    )


def test_approximate_neighbour_similarity_is_close_to_exact(spark, medium_archive):
    rows = approx_nearest_books(spark, medium_archive).collect()
    assert (
        validate_and_score_neighbours(brute_force.corpus(medium_archive), rows) > 0.95
    )
