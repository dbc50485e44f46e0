"""A weakly supervised document quality classifier that needs no manual labels.

Overlapping heuristic labelling functions vote on every document. Expectation-maximisation
estimates the accuracy of each one from their agreement (Dawid and Skene, 1979), and the resulting
posteriors are used as soft labels to train a linear scorer on hashed features.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quirework.llm.arrays import mix64, offsets_to_segment_ids, sum_segments, sigmoid
from quirework.llm.batches import filter_texts, map_texts, sample_training_documents
from quirework.llm.linear import SPARSE_COLUMNS, LinearModel, SparseMatrix, fit_logistic
from quirework.llm.words import Words, count_features
from quirework.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

ABSTAIN, GOOD, BAD = range(3)

# A document's votes are encoded as one base-3 integer, so a corpus has at most 3 ** 12 patterns.
MAX_LABELLING_FUNCTIONS = 12
HASH_BUCKETS = 1 << 18
L2_PENALTY = 0.01

# Label model priors, weighted by a pseudo-count of PRIOR_DOCUMENTS: most documents are good, and
# a labeller rarely rejects a good document and detects half of the bad ones.
PRIOR_DOCUMENTS = 10
PRIOR_GOOD_SHARE = 0.9
PRIOR_ACCURACY_ON_GOOD = 0.99
PRIOR_ACCURACY_ON_BAD = 0.5
MAX_EM_STEPS = 500

# Punctuation that is common in prose. All other ASCII punctuation is classified as symbols.
PROSE_PUNCTUATION = ".,;:'\"()-?"
SPACE, LOWER, UPPER, DIGIT, MARK, SYMBOL = range(6)


def _build_byte_class_table() -> np.ndarray:
    table = np.full(256, SYMBOL, np.uint8)
    table[128:] = LOWER
    charsets = (
        string.whitespace,
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
    )
    for byte_class, characters in enumerate((*charsets, PROSE_PUNCTUATION)):
        table[list(characters.encode())] = byte_class
    return table


BYTE_CLASSES = _build_byte_class_table()


@dataclass(frozen=True)
class LabellingFunction:
    """A threshold rule that votes on one metric from ``compute_defect_metrics``.

    It abstains between its two thresholds and on texts with fewer than ``min_words`` words.
    """

    defect: str
    good_up_to: float
    bad_from: float
    min_words: int = 8


LABELLING_FUNCTIONS = (
    LabellingFunction("symbols", 0.03, 0.08),
    LabellingFunction("words_ending_in_symbols", 0.1, 0.25),
    LabellingFunction("non_letters", 0.15, 0.25, min_words=30),
    LabellingFunction("letterless_words", 0.1, 0.3),
    LabellingFunction("capitals", 0.2, 0.5),
    LabellingFunction("digits", 0.1, 0.4, min_words=30),
    LabellingFunction("stuttering", 0.08, 0.25),
    LabellingFunction("repeated_phrases", 0.3, 0.6, min_words=30),
    LabellingFunction("narrow_vocabulary", 0.2, 0.3, min_words=30),
    LabellingFunction("commonest_word", 0.15, 0.25, min_words=30),
)


def _classify_boundary_bytes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte classes of each word's first and last byte."""
    return (
        BYTE_CLASSES[words.data[words.starts]],
        BYTE_CLASSES[words.data[words.ends - 1]],
    )


def _flag_repeated_words(words: Words) -> np.ndarray:
    """Return a mask of the words that repeat the previous word in the same text."""
    is_repeat = np.zeros(len(words.hashes), bool)
    is_repeat[1:] = (np.diff(words.hashes) == 0) & (np.diff(words.texts) == 0)
    return is_repeat


def _count_trigrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and count of each distinct word trigram in each text."""
    hashes, offsets = words.shingles(3)
    text_ids, _, counts = count_features(offsets_to_segment_ids(offsets), hashes)
    return text_ids, counts


def compute_defect_metrics(words: Words) -> dict[str, np.ndarray]:
    """Compute language-independent defect metrics, from 0 to 1, for each text."""
    byte_classes = np.frombuffer(
        words.data.tobytes().translate(BYTE_CLASSES.tobytes()), np.uint8
    )
    n_word_bytes = np.maximum(sum_segments(words.lengths, words.bounds), 1)
    n_words = np.maximum(words.per_text, 1)
    first_class, last_class = _classify_boundary_bytes(words)
    trigram_text_ids, trigram_counts = _count_trigrams(words)
    text_ids, _, counts = count_features(words.texts, words.hashes)
    top_word_counts = np.zeros(len(n_words), np.int64)
    np.maximum.at(top_word_counts, text_ids, counts)

    def byte_fraction(mask: np.ndarray) -> np.ndarray:
        return (
            np.diff(np.searchsorted(np.flatnonzero(mask), words.byte_bounds))
            / n_word_bytes
        )

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return sum_segments(mask, words.bounds) / n_words

    return {
        "symbols": byte_fraction(byte_classes == SYMBOL),
        "words_ending_in_symbols": word_fraction(last_class == SYMBOL),
        "non_letters": byte_fraction(byte_classes >= DIGIT),
        "letterless_words": word_fraction(
            (first_class >= DIGIT) & (last_class >= DIGIT)
        ),
        "capitals": byte_fraction(byte_classes == UPPER),
        "digits": byte_fraction(byte_classes == DIGIT),
        "stuttering": word_fraction(_flag_repeated_words(words)),
        "repeated_phrases": np.bincount(
            trigram_text_ids, trigram_counts - 1, len(n_words)
        )
        / n_words,
        "narrow_vocabulary": 1
        - np.log1p(np.bincount(text_ids, minlength=len(n_words))) / np.log1p(n_words),
        "commonest_word": top_word_counts / n_words,
    }


def encode_votes(words: Words, labellers: Sequence[LabellingFunction]) -> np.ndarray:
    """Encode each text's votes as a base-3 integer with one digit per labeller."""
    metrics = compute_defect_metrics(words)
    patterns = np.zeros(len(words.per_text), np.int64)
    for position, labeller in enumerate(labellers):
        metric = metrics[labeller.defect]
        votes = np.select(
            [metric >= labeller.bad_from, metric <= labeller.good_up_to], [BAD, GOOD]
        )
        patterns += 3**position * np.where(
            words.per_text < labeller.min_words, ABSTAIN, votes
        )
    return patterns


def extract_hashed_features(words: Words) -> SparseMatrix:
    """Return each text's hashed word, word shape and trigram repetition frequencies."""
    first_class, last_class = _classify_boundary_bytes(words)
    middle_class = BYTE_CLASSES[words.data[words.starts + words.lengths // 2]]
    shapes = (
        (_flag_repeated_words(words) * 8 + first_class) * 8 + middle_class
    ) * 8 + last_class
    trigram_text_ids, trigram_counts = _count_trigrams(words)
    repeat_buckets = np.repeat(-np.minimum(trigram_counts, 4), trigram_counts)
    text_ids, features, counts = count_features(
        np.concatenate(
            [words.texts, words.texts, np.repeat(trigram_text_ids, trigram_counts)]
        ),
        np.concatenate([words.hashes, mix64(shapes), mix64(repeat_buckets)]),
    )
    frequencies = counts / words.per_text[text_ids]
    return SparseMatrix(
        len(words.per_text), text_ids, features % HASH_BUCKETS, frequencies
    )


@dataclass(frozen=True)
class LabelModel:
    """The class prior and each labeller's accuracy when it votes on good and on bad documents."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def estimate(
        cls, patterns: np.ndarray, doc_counts: np.ndarray, labellers: int
    ) -> LabelModel:
        """Fit the model to vote ``patterns`` and their counts by expectation-maximisation."""
        good_votes, bad_votes = _decode_votes(patterns, labellers)
        all_votes = good_votes + bad_votes

        def m_step(good_weights: np.ndarray, bad_weights: np.ndarray) -> LabelModel:
            return cls(
                _smooth_rate(
                    good_weights.sum(),
                    good_weights.sum() + bad_weights.sum(),
                    PRIOR_GOOD_SHARE,
                ),
                _smooth_rate(
                    good_weights @ good_votes,
                    good_weights @ all_votes,
                    PRIOR_ACCURACY_ON_GOOD,
                ),
                _smooth_rate(
                    bad_weights @ bad_votes,
                    bad_weights @ all_votes,
                    PRIOR_ACCURACY_ON_BAD,
                ),
            )

        posteriors = np.zeros(len(patterns))
        model = m_step(posteriors, posteriors)
        for _ in range(MAX_EM_STEPS):
            previous = posteriors
            posteriors = model._posterior(good_votes, bad_votes)
            model = m_step(doc_counts * posteriors, doc_counts * (1 - posteriors))
            if np.allclose(previous, posteriors, atol=1e-7):
                break
        return model

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good given each vote pattern."""
        return self._posterior(*_decode_votes(patterns, len(self.accuracy_on_good)))

    def _posterior(self, good_votes: np.ndarray, bad_votes: np.ndarray) -> np.ndarray:
        return sigmoid(
            np.log(self.good_share / (1 - self.good_share))
            + good_votes @ np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
            + bad_votes @ np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        )


def _decode_votes(
    patterns: np.ndarray, labellers: int
) -> tuple[np.ndarray, np.ndarray]:
    votes = patterns[:, None] // 3 ** np.arange(labellers) % 3
    return (votes == GOOD).astype(float), (votes == BAD).astype(float)


def _smooth_rate(successes: np.ndarray, trials: np.ndarray, prior: float) -> np.ndarray:
    return (successes + PRIOR_DOCUMENTS * prior) / (trials + PRIOR_DOCUMENTS)


@dataclass(frozen=True)
class QualityClassifier:
    """Scores document quality from 0 to 1.

    Null, empty and blank texts score 0. Each row is scored only on its full text, even if its id
    is null or duplicated. If trained on an empty corpus, it accepts any text with at least one word.
    """

    label_model: LabelModel
    scorer: LinearModel

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
        max_examples: int = 8_000,
        max_example_bytes: int = 32 << 20,
    ) -> QualityClassifier:
        """Estimate the labellers' accuracies on all documents, then fit the scorer on a sample.

        The sample has at most ``max_examples`` documents and ``max_example_bytes`` of text.
        """
        if len(labellers) > MAX_LABELLING_FUNCTIONS:
            raise ValueError(
                f"At most {MAX_LABELLING_FUNCTIONS} labellers can be combined"
            )

        def compute_votes(texts: pa.Array) -> list:
            return [encode_votes(Words(texts), labellers)]

        def build_examples(texts: pa.Array) -> list:
            words = Words(texts)
            return [
                encode_votes(words, labellers),
                *extract_hashed_features(words).to_lists(),
            ]

        votes = map_texts(documents, compute_votes, "pattern bigint", carry=())
        patterns, counts = (
            votes.groupBy("pattern").count().toArrow().sort_by("pattern").columns
        )
        label_model = LabelModel.estimate(
            patterns.to_numpy(), counts.to_numpy(), len(labellers)
        )

        sample = sample_training_documents(documents, max_examples, max_example_bytes)
        examples = map_texts(
            sample, build_examples, f"pattern bigint, {SPARSE_COLUMNS}"
        )
        examples = examples.toArrow().sort_by("doc_id")
        scorer = fit_logistic(
            SparseMatrix.from_table(examples),
            HASH_BUCKETS,
            label_model.posterior(examples["pattern"].to_numpy()),
            L2_PENALTY,
            prior_logit=np.log(PRIOR_GOOD_SHARE / (1 - PRIOR_GOOD_SHARE)),
        )
        return cls(label_model, scorer)

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``quality`` and a ``keep`` flag for ``quality >= threshold``."""
        scored = map_texts(
            documents, lambda texts: [self._quality(texts)], "quality double"
        )
        return scored.withColumn("keep", col("quality") >= threshold)

    def keep_good(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows with a quality of at least ``threshold``, preserving all columns."""
        return filter_texts(documents, lambda texts: self._quality(texts) >= threshold)

    def _quality(self, texts: pa.Array) -> np.ndarray:
        words = Words(texts)
        return self.scorer.probabilities(extract_hashed_features(words)) * (
            words.per_text > 0
        )
