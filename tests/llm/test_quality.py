"""Test the label model on simulated votes and the classifier on corrupted held-out texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from quirework.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    LABELLING_FUNCTIONS,
    LabelModel,
    QualityClassifier,
)
from tests.comparing import assert_rows
from tests.llm.corpora import (
    documents,
    check_and_drop_extra_columns,
    make_edge_case_rows,
    generate_text,
)

# Synthetic corruptions that turn clean prose into low-quality text.
TEXT_CORRUPTORS = [
    lambda words: " ".join(f"{word}@#~" for word in words),
    lambda words: " / ".join(words),
    lambda words: " ".join(f"{word.upper()}!!!" for word in words[:12] * 8),
    lambda words: " ".join(words[:1] * len(words)),
]


def make_mixed_quality_rows(seed: int, count: int) -> list[tuple[int, str]]:
    """Generate document rows in which every fifth text is corrupted."""
    rng = random.Random(seed)
    texts = [generate_text(rng, rng.randint(40, 200)) for _ in range(count)]
    return [
        (n, text if n % 5 else TEXT_CORRUPTORS[n % 4](text.split()))
        for n, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    corpus_df = documents(
        spark, make_mixed_quality_rows(0, 400) + make_edge_case_rows()
    )
    return QualityClassifier.train(corpus_df, max_examples=300)


def test_expectation_maximisation_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.7, 0.99, 0.8])
    accuracy_on_bad = np.array([0.6, 0.9, 0.8, 0.4, 0.7])
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(
        rng.random(is_correct.shape) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_good, GOOD, BAD),
    )
    patterns = votes @ 3 ** np.arange(5)

    model = LabelModel.estimate(*np.unique(patterns, return_counts=True), labellers=5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)
    majority_vote = (votes == GOOD).sum(axis=1) >= (votes == BAD).sum(axis=1)
    assert np.mean((model.posterior(patterns) > 0.5) == is_good.T) > np.mean(
        majority_vote == is_good.T
    )


def test_filter_keeps_only_clean_held_out_texts(spark, classifier):
    held_out = make_mixed_quality_rows(1, 200)
    filtered_df = classifier.keep_good(documents(spark, held_out))
    assert_rows(
        check_and_drop_extra_columns(filtered_df),
        [row for row in held_out if row[0] % 5],
    )


def test_rejects_corrupted_text_with_clean_prefix(spark, classifier):
    words = generate_text(random.Random(2), 30_000).split()
    text = " ".join(words[:3_000]) + " " + TEXT_CORRUPTORS[0](words[3_000:])
    assert not classifier.score(documents(spark, [(1, text)])).first().keep


def test_scores_all_edge_case_rows(spark, classifier):
    scored = classifier.score(documents(spark, make_edge_case_rows())).collect()
    assert len(scored) == len(make_edge_case_rows())
    assert {row.doc_id for row in scored if row.quality == 0} == {9001, 9002, 9003}
    assert {-9006, 9007, None} <= {row.doc_id for row in scored if row.keep}


@pytest.mark.parametrize("training_size", [0, 150])
def test_rejects_nothing_when_trained_without_low_quality_examples(
    spark, training_size
):
    rng = random.Random(3)
    rows = [(doc_id, generate_text(rng, rng.randint(1, 150))) for doc_id in range(150)]
    model = QualityClassifier.train(documents(spark, rows[:training_size]))
    assert model.keep_good(documents(spark, rows)).count() == 150
    assert model.score(documents(spark, [])).collect() == []


def test_rejects_too_many_labelling_functions(spark):
    with pytest.raises(ValueError, match="At most"):
        QualityClassifier.train(documents(spark, []), LABELLING_FUNCTIONS * 2)
