"""Test the log-bilinear model and n-gram scores against reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from quirework.llm.language_model import (
    SUFFIX_BUCKETS,
    SMOOTHING,
    LanguageModel,
    tokenize_texts,
)
from quirework.llm.log_bilinear import (
    NOISE_SAMPLES,
    TOKENS_PER_NOISE_GROUP,
    LogBilinear,
)
from tests.comparing import assert_rows
from tests.llm.corpora import WORDS, documents, make_edge_case_rows, generate_text


def reference_tokens(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


def reference_ngram_scores(
    train_rows: list[tuple], eval_rows: list[tuple]
) -> list[tuple]:
    counts = Counter(
        token for _, text in train_rows for token in reference_tokens(text)
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    rows = []
    for doc_id, text in eval_rows:
        token_counts = [counts[token] for token in reference_tokens(text)]
        base_score = math.fsum(
            math.log10((count + 0.1) / total) for count in token_counts
        )
        rows.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), base_score)
        )
    return rows


@pytest.fixture
def network() -> LogBilinear:
    rng = np.random.default_rng(0)
    untrained = LogBilinear.untrained(rng.dirichlet(np.ones(7)), dimensions=3)
    return replace(untrained, flat=rng.normal(0, 0.5, len(untrained.flat)))


def reference_network_scores(
    network: LogBilinear, second_last: int, last: int
) -> np.ndarray:
    inputs, positions, outputs, biases = network._parts(network.flat)
    return (
        outputs @ (inputs[second_last] @ positions[0] + inputs[last] @ positions[1])
        + biases
    )


def test_probabilities_match_softmax_of_scores(network):
    histories = np.indices((8, 8, 7)).reshape(3, -1)
    actual = np.exp(
        network.log_probabilities(histories, network.log_normalisers())
    ).reshape(8, 8, 7)
    for context in np.ndindex(8, 8):
        weights = network.unigram * np.exp(reference_network_scores(network, *context))
        assert actual[context] == pytest.approx(weights / weights.sum(), rel=1e-5)


def test_nce_gradient_matches_finite_differences(network):
    histories = np.random.default_rng(1).integers(
        7, size=(3, TOKENS_PER_NOISE_GROUP + 5)
    )
    noise = np.random.default_rng(2).choice(7, (2, NOISE_SAMPLES), p=network.unigram)

    def nce_objective(params: np.ndarray) -> float:
        total = 0.0
        for position, (*context, symbol) in enumerate(histories.T):
            logits = reference_network_scores(
                replace(network, flat=params), *context
            ) - math.log(NOISE_SAMPLES)
            noise_samples = noise[position // TOKENS_PER_NOISE_GROUP]
            total -= (
                np.logaddexp(0, -logits[symbol])
                + np.logaddexp(0, logits[noise_samples]).sum()
            )
        return total

    deltas = 1e-5 * np.eye(len(network.flat))
    expected = [
        (nce_objective(network.flat + d) - nce_objective(network.flat - d)) / 2e-5
        for d in deltas
    ]
    assert network.slope(histories, np.random.default_rng(2)) == pytest.approx(
        expected, abs=1e-3
    )


@pytest.mark.parametrize("lexicon_size", [500_000, 40])
def test_counts_are_exact_whether_broadcast_or_joined(spark, lexicon_size):
    rng = random.Random(0)
    train_rows = [
        (doc_id, generate_text(rng, 80)) for doc_id in range(30)
    ] + make_edge_case_rows()
    eval_rows = [*train_rows, (100, "Never SEEN words, É and é"), (100, "X x\x0bx")]
    model = LanguageModel.train(
        documents(spark, train_rows), shortlist=16, lexicon_size=lexicon_size
    )
    result = model.score(documents(spark, eval_rows)).toArrow()
    assert len(model.lexicon.tokens) <= lexicon_size
    assert model.total == sum(len(reference_tokens(text)) for _, text in train_rows)
    assert_rows(
        result.drop_columns("score"), reference_ngram_scores(train_rows, eval_rows)
    )
    assert all(-math.inf < score < 0 for score in result["score"].to_pylist())

    # Within each symbol, the probabilities of its tokens and one unseen token sum to 1.
    tokens, counts = (column.to_numpy() for column in model.counts.toArrow().columns)
    symbols = model.lexicon.symbols(tokens, model.lexicon.tokens.get_indexer(tokens))
    masses = np.bincount(symbols, counts + SMOOTHING)
    masses[:SUFFIX_BUCKETS] += SMOOTHING
    assert masses == pytest.approx(model.lexicon.masses)


def test_learned_word_order_improves_held_out_scores(spark):
    rng = random.Random(1)

    def generate_random_walk() -> list[str]:
        steps = np.cumsum([rng.randrange(40), *rng.choices([1, 2], k=199)])
        return [WORDS[step % 40] for step in steps]

    model = LanguageModel.train(
        documents(spark, [(n, " ".join(generate_random_walk())) for n in range(600)])
    )
    words = generate_random_walk()
    held_out = [(0, " ".join(words)), (1, " ".join(rng.sample(words, len(words))))]
    ordered, shuffled = (
        model.score(documents(spark, held_out)).orderBy("doc_id").collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < 2 * ordered.score


def test_histories_do_not_cross_document_boundaries(spark):
    model = LanguageModel.train(documents(spark, []))
    _, offsets = tokenize_texts(pa.array(["a b", "", "c"]))
    bos_id = len(model.lexicon.masses)
    assert model.lexicon.histories(np.arange(6), offsets).tolist() == [
        [bos_id, bos_id, 0, bos_id, bos_id, bos_id],
        [bos_id, 0, 1, bos_id, bos_id, 4],
        [0, 1, 2, 3, 4, 5],
    ]
    assert model.score(documents(spark, [])).collect() == []
    assert_rows(
        model.score(documents(spark, [(1, "a")])).drop("score"), [(1, 2, 0, 0.0)]
    )
