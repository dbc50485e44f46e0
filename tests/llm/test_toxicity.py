"""Test the toxicity classifier chain on held-out texts. All abusive content is synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from quirework.llm import toxicity
from quirework.llm.linear import SparseMatrix
from quirework.llm.toxicity import (
    ToxicityChain,
    sample_labelled_examples,
    with_categories,
)
from tests.archives import make_df
from tests.comparing import assert_rows
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    check_and_drop_extra_columns,
    make_edge_case_rows,
    generate_text,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
ABUSIVE_WORDS_BY_CATEGORY = {
    "insult": ["Idiot", "moron,", "CLOWN"],
    "contempt": ["trash", "worthless!"],
    "veiled": [f"zzyxq{suffix}" for suffix in SYLLABLES],
}
CATEGORIES = [*ABUSIVE_WORDS_BY_CATEGORY, "toxic"]


def get_abuse_category(doc_id: int) -> str | None:
    return dict(enumerate(ABUSIVE_WORDS_BY_CATEGORY)).get(doc_id % 8)


def generate_rows(seed: int, count: int) -> list[tuple[int, str]]:
    rng = random.Random(seed)
    suffixes = [
        rng.choices(
            ABUSIVE_WORDS_BY_CATEGORY.get(get_abuse_category(doc_id), [""]), k=3
        )
        for doc_id in range(count)
    ]
    return [
        (doc_id, " ".join([generate_text(rng, 80), *suffix]))
        for doc_id, suffix in enumerate(suffixes)
    ]


def train_toxicity_chain(
    spark, rows: list[tuple], labels: list[tuple]
) -> ToxicityChain:
    examples_df = sample_labelled_examples(
        documents(spark, rows), make_df(spark, LABELS_SCHEMA, labels)
    )
    return ToxicityChain.train(with_categories(examples_df), CATEGORIES)


@pytest.fixture(scope="module")
def chain(spark):
    labels = [(doc_id, int(bool(get_abuse_category(doc_id)))) for doc_id in range(480)]
    edge_case_labels = [(9001, 0), (9002, 0), (9007, None), (None, 1), (123_456, 1)]
    return train_toxicity_chain(
        spark, generate_rows(0, 480) + make_edge_case_rows(), labels + edge_case_labels
    )


def test_predicts_correct_category_for_held_out_texts(spark, chain):
    for row in chain.score(documents(spark, generate_rows(1, 160))).collect():
        assert row.toxic == bool(get_abuse_category(row.doc_id))
        assert {
            category
            for category in ABUSIVE_WORDS_BY_CATEGORY
            if row[f"p_{category}"] >= 0.5
        } == {get_abuse_category(row.doc_id)} - {None}


def test_filter_keeps_edge_cases_and_drops_long_text_with_toxic_suffix(spark, chain):
    toxic_row = (1, generate_text(random.Random(4), 50_000) + " worthless trash, idiot")
    filtered_df = chain.keep_harmless(
        documents(spark, [*make_edge_case_rows(), toxic_row])
    )
    assert_rows(check_and_drop_extra_columns(filtered_df), make_edge_case_rows())


def test_final_model_uses_earlier_category_predictions(chain):
    assert all(chain.models[-1].weights[len(chain.cues) : -1] > 0.3)


def test_out_of_fold_predictions_prevent_label_leakage():
    # Each group of twelve rows shares a unique word, a random label and a single fold.
    group = np.arange(2_400) // 12
    features = SparseMatrix(
        len(group), np.arange(len(group)), group, np.ones(len(group))
    )
    label = (np.random.default_rng(0).random(200) < 0.3)[group].astype(float)
    labels = np.column_stack([label, label])
    leaked_weight, held_out_weight = (
        toxicity._fit_chain(features, 200, features.values, labels, fold)[1].weights[
            200
        ]
        for fold in (np.arange(len(group)) % 4, group % 4)
    )
    assert leaked_weight > 3 and abs(held_out_weight) < 1


def test_sampling_caps_each_class_and_resolves_conflicting_labels_as_toxic(spark):
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(doc_id, 0) for doc_id in range(50)] + [(7, 1), (7, 1)]
    )
    examples_df = sample_labelled_examples(
        documents(spark, generate_rows(2, 50)), labels_df, per_class=10
    )
    assert_rows(examples_df.groupBy("toxic").count(), [(True, 1), (False, 10)])


@pytest.mark.parametrize("labelled", [0, 40])
def test_flags_nothing_when_trained_without_toxic_examples(spark, labelled):
    rows = generate_rows(3, 40)
    model = train_toxicity_chain(
        spark, rows, [(doc_id, 0) for doc_id in range(labelled)]
    )
    assert model.keep_harmless(documents(spark, rows)).count() == 40
    assert model.score(documents(spark, [])).collect() == []
