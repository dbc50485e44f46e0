"""Model tests using holdout books, synthetic ground truth or a dense linear algebra reference."""

from __future__ import annotations

import random
from statistics import median

import numpy as np
import pytest

from quirework import settings
from quirework.functions.text import Tokenizer
from quirework.operators.learning import gaps
from quirework.plans.gap_filling import impute_missing_values
from tests import brute_force
from tests.archives import VOCABULARY, book, make_df, write_archive
from tests.comparing import assert_rows

TOPIC_WORDS = [VOCABULARY[start : start + 12] for start in range(0, 48, 12)]


def pad_for_split(text: str, held_out: bool) -> str:
    """Pad the text so that its length assigns it to the holdout or training split."""
    return text + " " * ((-len(text) + (not held_out)) % gaps.HOLDOUT_MODULUS)


def themed_books(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(TOPIC_WORDS[i % 4], k=80)) for i in range(80)]
    rows = [(str(i), text) for i, text in enumerate(texts)]
    return make_df(spark, "ebooks", [*rows, ("null", None), ("blank", "of the")])


def test_holdout_labels_do_not_leak_into_training(spark):
    def make_text(body: str, author: str, held_out: bool) -> str:
        return pad_for_split(book(body, Author=author), held_out)

    rows = [(f"ann{n}", make_text("oak elm", "Ann", False)) for n in range(6)]
    rows += [(f"bob{n}", make_text("fir yew", "Bob", False)) for n in range(5)]
    rows += [(f"misfiled{n}", make_text("fir yew", "Ann", True)) for n in range(9)]
    rows += [
        ("too few", make_text("oak elm", "Cy", True)),
        ("anonymous", make_text("yew", "Various", False)),
        ("no clue", make_text("ash", "Unknown", True)),
        ("termless", make_text("of the", "Ann", True)),
        ("null", None),
    ]
    reports = impute_missing_values(
        make_df(spark, "ebooks", rows), Tokenizer(), "author"
    )
    assert_rows(
        reports["predictions"],
        [("anonymous", None, "Bob"), ("no clue", None, "Ann")]
        + [(f"misfiled{n}", "Ann", "Bob") for n in range(9)],
    )
    assert_rows(reports["held_out_quality"], [(9, 0.0)])


def test_predictions_are_null_without_training_data(spark):
    text = pad_for_split(
        book("oak", Language="Dutch", Release_Date=1999), held_out=True
    )
    books = make_df(
        spark, "ebooks", [("a", text), ("b", book("elm", Release_Date=2915))]
    )
    languages = gaps.predict_languages(books, Tokenizer())
    assert_rows(languages, [("a", "dutch", None), ("b", None, None)])
    assert_rows(
        gaps.estimate_years(books, Tokenizer()), [("a", 1999, None), ("b", None, None)]
    )


def cosines_to_centroids(
    corpus: brute_force.Corpus, clusters: np.ndarray
) -> np.ndarray:
    membership = np.eye(20)[clusters]
    dot_products = corpus.cosines @ membership
    return dot_products / np.sqrt(
        np.maximum((membership * dot_products).sum(axis=0), 1e-300)
    )


def is_equal_across_duplicates(corpus: brute_force.Corpus, values: np.ndarray) -> bool:
    rows, columns = np.nonzero(corpus.cosines > 1 - 1e-12)
    return np.array_equal(values[rows], values[columns])


@pytest.fixture(params=["medium_archive", "odd_archive"])
def archive(request) -> str:
    if request.param == "odd_archive":
        request.getfixturevalue("tight_limits")
    return request.getfixturevalue(request.param)
