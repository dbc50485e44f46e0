"""Test duplicate classes and link counts against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from quirework.llm import jaccard_join, shingle_sets
from quirework.llm.chosen_paths import ChosenPathSearch
from quirework.llm.jaccard_join import JaccardJoin
from quirework.llm.shingle_sets import ShingleSets
from tests import brute_force
from tests.comparing import assert_rows
from tests.llm.corpora import (
    documents,
    check_and_drop_extra_columns,
    make_edge_case_rows,
    generate_text,
)


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").lower().encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def jaccard(left: set, right: set) -> float:
    overlap = len(left & right)
    return overlap and overlap / (len(left) + len(right) - overlap)


def reference_duplicate_classes(rows: list[tuple]) -> list[tuple]:
    doc_shingles = {
        doc_id: shingles(text) for doc_id, text in rows if doc_id is not None
    }
    edges = [
        (a, b)
        for a, b in combinations(doc_shingles, 2)
        if jaccard(doc_shingles[a], doc_shingles[b]) >= 0.8
    ]
    graph = brute_force.build_undirected_graph(edges)
    return [
        (
            doc_id,
            min(brute_force.shortest_path_lengths(graph, doc_id)),
            len(graph[doc_id]),
        )
        for doc_id in doc_shingles
    ]


def apply_word_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{rng.random()}"
    return " ".join(words)


def make_corpus_with_duplicates() -> list[tuple]:
    rng = random.Random(0)
    original = generate_text(rng, 200)
    shared_prefix = generate_text(rng, 60)
    sliding_window_words = generate_text(rng, 600).split()
    texts = [apply_word_edits(rng, original, rng.randint(1, 5)) for _ in range(60)]
    texts += [original] * 70 + [original.upper().replace(" ", "\n ")]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(3, 40))}" for _ in range(40)
    ]
    texts += [
        " ".join(sliding_window_words[start : start + 150])
        for start in range(0, 450, 15)
    ]
    texts += ["Two words", "two  WORDS", "two words more", "", None]
    rng.shuffle(texts)
    return list(enumerate(texts)) + make_edge_case_rows()


@pytest.mark.parametrize("dense_share", [0, 500, 10**9])
def test_similarities_are_exact_with_dense_and_sparse_counting(
    monkeypatch, dense_share
):
    monkeypatch.setattr(shingle_sets, "DENSE_PAIR_SHARE", dense_share)
    monkeypatch.setattr(shingle_sets, "PAIRS_PER_STEP", 5_000)
    monkeypatch.setattr(shingle_sets, "DENSE_CELLS_PER_STEP", 5_000)
    texts = [text for _, text in make_corpus_with_duplicates()[:100] if text]
    reference_sets = list(map(shingles, texts))
    actual = ShingleSets.of(pa.array(texts), 5).similarities(
        slice(0, 30), slice(30, len(texts))
    )
    assert actual.tolist() == [
        [jaccard(left, right) for right in reference_sets[30:]]
        for left in reference_sets[:30]
    ]


def test_signature_match_rate_approximates_jaccard_similarity():
    rng = random.Random(1)
    originals = [generate_text(rng, 150) for _ in range(300)]
    variants = [apply_word_edits(rng, text, 4) for text in originals]
    left, right = (
        ShingleSets.of(pa.array(texts), 5).signatures()
        for texts in (originals, variants)
    )
    expected = [jaccard(shingles(a), shingles(b)) for a, b in zip(originals, variants)]
    errors = (left == right).mean(axis=1) - expected
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.042


def test_classes_link_counts_and_deduplicated_rows_match_brute_force(spark):
    rows = make_corpus_with_duplicates()
    expected = reference_duplicate_classes(rows)
    join = JaccardJoin(documents(spark, rows))
    assert_rows(join.classes(), expected)
    retained_ids = {None} | {class_id for _, class_id, _ in expected}
    deduplicated_rows = [row for row in set(rows) if row[0] in retained_ids]
    assert_rows(
        check_and_drop_extra_columns(join.keep_one_per_class()), deduplicated_rows
    )


@pytest.fixture
def passed_on(monkeypatch) -> list[int]:
    """Capture the ids of all rows that tiles and cores emit to ``_classes_of`` during a test."""
    ids = []
    original_classes_of = jaccard_join._classes_of

    def capture_ids(links_df):
        ids.extend(row.id for row in links_df.collect())
        return original_classes_of(links_df)

    monkeypatch.setattr(jaccard_join, "_classes_of", capture_ids)
    return ids


@pytest.mark.usefixtures("tight_limits")
def test_loose_cluster_is_tiled_and_tight_cluster_skips_pairwise_comparison(
    spark, passed_on
):
    rng = random.Random(2)
    loose_cluster_text = generate_text(rng, 200)
    tight_cluster_text = generate_text(rng, 300)
    rows = make_corpus_with_duplicates()
    rows += [
        (1_000 + i, apply_word_edits(rng, loose_cluster_text, rng.randint(1, 4)))
        for i in range(150)
    ]
    rows += [
        (2_000 + i, apply_word_edits(rng, tight_cluster_text, 2)) for i in range(200)
    ]
    search = ChosenPathSearch(recall=0.9999, bucket_limit=6)
    join = JaccardJoin(documents(spark, rows), search, sets_per_block=25)
    assert_rows(join.classes(), reference_duplicate_classes(rows))
    rows_per_cluster = Counter(doc_id // 1_000 for doc_id in passed_on)
    assert 150 < rows_per_cluster[1] < 150 * 8 and rows_per_cluster[2] == 200


def test_finds_pairs_exactly_at_threshold_at_max_search_depth(spark):
    rows = []
    for pair_id in range(4_000):
        words = [f"p{pair_id}w{pos}" for pos in range(54)]
        rows += [
            (2 * pair_id, " ".join(words)),
            (2 * pair_id + 1, " ".join(words[: 44 - pair_id % 2])),
        ]
    search = ChosenPathSearch(recall=0.98, bucket_limit=1)
    classes_df = JaccardJoin(documents(spark, rows), search).classes()
    matched_pair_ids = {
        row.class_id // 2 for row in classes_df.filter("n_links = 1").collect()
    }
    assert (
        all(pair_id % 2 == 0 for pair_id in matched_pair_ids)
        and len(matched_pair_ids) >= 0.97 * 2_000
    )


def test_higher_recall_requires_more_runs():
    assert (
        ChosenPathSearch(recall=0.5).runs
        < ChosenPathSearch().runs
        < ChosenPathSearch(recall=0.99999).runs
    )
    assert ChosenPathSearch(threshold=1.0).runs == 1
    with pytest.raises(ValueError, match="recall"):
        ChosenPathSearch(recall=1.0)


def test_deduplicates_doc_ids_and_handles_empty_input(spark):
    join = JaccardJoin(
        documents(spark, [(1, "one text"), (1, "another text"), (2, None)])
    )
    assert_rows(join.classes(), [(1, 1, 0), (2, 2, 0)])
    assert_rows(join.keep_one_per_class().select("doc_id"), [(1,), (2,)])
    assert JaccardJoin(documents(spark, [])).classes().collect() == []
