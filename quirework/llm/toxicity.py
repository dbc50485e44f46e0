"""Multi-label toxicity classification with a chain of linear models.

Each model uses a text's word features and the predicted probabilities of the preceding categories
(Read et al., "Classifier Chains for Multi-label Classification", 2011). Training uses out-of-fold
probabilities to match inference, where the models have not seen the text.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    broadcast,
    col,
    count_if,
    inline,
    when,
    xxhash64,
)

from quirework.llm.arrays import mix64
from quirework.llm.batches import (
    filter_texts,
    map_texts,
    sample_training_documents,
    sanitized_text,
)
from quirework.llm.linear import SPARSE_COLUMNS, LinearModel, SparseMatrix, fit_logistic
from quirework.llm.words import NOT_ALPHANUMERIC, Words, count_features
from quirework.scratch import materialize
from quirework.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Seed words used to assign categories to documents that are already labelled toxic.
SEED_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "worthless",
    ),
}

SeedWords = Mapping[str, Sequence[str]]

STEM_BYTES = (5, 7)
L2_PENALTY = 0.1

# Prior log-odds that a text belongs to a category, a probability of about 5%.
PRIOR_LOGIT = -3.0

# Feature selection thresholds: the minimum ratio of a feature's frequency inside a category to
# its frequency outside it, and the minimum G-test statistic for that difference.
MIN_FREQUENCY_RATIO = 4.0
MIN_EVIDENCE = 10.0

# Term frequency cap: further occurrences of a feature have no effect.
TELLING_USES = 3


def sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, per_class: int = 5_000
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``toxic`` for at most ``per_class`` ids of each class.

    Rows with a null id or label are ignored. An id with conflicting labels counts as toxic.
    """
    doc_labels = labels.where(col("doc_id").isNotNull()).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    toxic, non_toxic = (
        doc_labels.where(col("toxic") == is_toxic).orderBy(F.hash("doc_id"), "doc_id")
        for is_toxic in (True, False)
    )
    sampled_labels = broadcast(toxic.limit(per_class).union(non_toxic.limit(per_class)))
    return materialize(
        documents.select("doc_id", sanitized_text()).join(sampled_labels, "doc_id"),
        "examples",
    )


def with_categories(
    examples: DataFrame, seed_words: SeedWords = SEED_WORDS
) -> DataFrame:
    """Derive a label column for each ``seed_words`` category, plus ``veiled``, from ``toxic``.

    A toxic example belongs to every category with a matching seed word, or ``veiled`` if none match.
    """
    seed_matches = {
        category: sanitized_text().rlike(
            rf"(?iu)\b(?:{'|'.join(map(re.escape, words))})\b"
        )
        for category, words in seed_words.items()
    }
    categorized = examples.withColumns(
        {name: col("toxic") & matched for name, matched in seed_matches.items()}
    )
    return categorized.withColumn(
        "veiled", col("toxic") & ~array_max(F.array(*seed_words))
    )


def extract_word_features(texts: pa.Array, seed_words: SeedWords) -> SparseMatrix:
    """Count the words, word stems and per-category seed word matches in each text.

    Pooling a category's seed words into one feature lets a few labels generalize to all of them.
    """
    seed_texts = pa.array(
        [" ".join(terms) for terms in seed_words.values()], pa.string()
    )
    words, seeds = (
        Words(pc.utf8_lower(array), NOT_ALPHANUMERIC) for array in (texts, seed_texts)
    )
    text_indices = [words.texts]
    hashes = [words.hashes]
    for category_index, seed_hashes in enumerate(
        np.split(seeds.hashes, seeds.bounds[1:-1])
    ):
        text_indices.append(words.texts[np.isin(words.hashes, seed_hashes)])
        hashes.append(mix64(np.full(len(text_indices[-1]), category_index)))
    for stem_length in STEM_BYTES:
        has_stem = words.lengths > stem_length
        text_indices.append(words.texts[has_stem])
        hashes.append(mix64(words.prefixes(stem_length)[has_stem]))
    rows, features, counts = count_features(
        np.concatenate(text_indices), np.concatenate(hashes)
    )
    return SparseMatrix(len(texts), rows, features, counts)


@dataclass(frozen=True)
class FeatureVocabulary:
    """A set of ``features`` and their relative frequencies in non-toxic texts."""

    features: pd.Index
    harmless_rates: np.ndarray

    def __len__(self) -> int:
        return len(self.features)

    def only(self, mask: np.ndarray) -> FeatureVocabulary:
        return FeatureVocabulary(self.features[mask], self.harmless_rates[mask])

    def excess(self, counts: SparseMatrix) -> SparseMatrix:
        """Return the clipped log2 ratio of each count to a length-scaled non-toxic baseline.

        Long texts contain almost any word occasionally and must not be flagged for length alone.
        """
        lengths = np.bincount(counts.rows, counts.values, counts.height)
        vocab_indices = self.features.get_indexer(counts.columns)
        vocab_counts = replace(counts, columns=vocab_indices).cells(vocab_indices >= 0)
        baseline = (
            MIN_FREQUENCY_RATIO
            * self.harmless_rates[vocab_counts.columns]
            * lengths[vocab_counts.rows]
        )
        ratio = np.clip((1 + vocab_counts.values) / (1 + baseline), 1, 1 + TELLING_USES)
        return replace(vocab_counts, values=np.log2(ratio))


@dataclass(frozen=True)
class ToxicityChain:
    """One linear model per category, over the selected features (``cues``) and earlier predictions.

    A null text is treated as empty and scored as a text with no selected features. Each row is
    scored independently on its full text, even if its id is null or duplicated. A chain trained
    without positive examples flags nothing.
    """

    categories: tuple[str, ...]
    seed_words: SeedWords
    cues: FeatureVocabulary
    models: tuple[LinearModel, ...]

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        categories: Sequence[str],
        seed_words: SeedWords = SEED_WORDS,
        num_folds: int = 4,
        max_examples: int = 10_000,
        max_example_bytes: int = 32 << 20,
    ) -> ToxicityChain:
        """Fit the chain in the order of ``categories``, which are boolean columns of ``examples``.

        At most ``max_examples`` rows and ``max_example_bytes`` of text are used. A null label
        excludes the row from that category only. Identical texts are assigned to the same fold.
        """
        sample = sample_training_documents(
            examples, max_examples, max_example_bytes
        ).select(
            "text",
            xxhash64("text").alias("lot"),
            F.array(*[col(name).cast("double") for name in categories]).alias("labels"),
        )
        vocabulary = _select_candidate_features(sample, len(categories), seed_words)

        def featurize(texts: pa.Array) -> list:
            counts = extract_word_features(texts, seed_words)
            features_per_row = np.bincount(counts.rows, minlength=len(texts))
            return [features_per_row, *vocabulary.excess(counts).to_lists()]

        featurized = map_texts(
            sample, featurize, f"size long, {SPARSE_COLUMNS}", ["lot", "labels"]
        )
        table = featurized.toArrow().sort_by("lot")
        labels = (
            pc.list_flatten(table["labels"]).to_numpy().reshape(-1, len(categories))
        )
        features_per_row = table["size"].to_numpy()
        fold_ids = table["lot"].to_numpy() % num_folds
        models = _fit_chain(
            SparseMatrix.from_table(table),
            len(vocabulary),
            features_per_row,
            labels,
            fold_ids,
        )
        is_used = np.any([model.weights != 0 for model in models], axis=0)
        is_used[len(vocabulary) :] = True
        models = tuple(
            replace(model, weights=model.weights[is_used]) for model in models
        )
        return cls(
            tuple(categories),
            seed_words,
            vocabulary.only(is_used[: len(vocabulary)]),
            models,
        )

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return each ``doc_id`` with a ``p_<category>`` probability for every category.

        A row is ``toxic`` if the probability of the last category, which summarizes the others,
        is at least ``threshold``.
        """
        score_columns = [f"`p_{category}`" for category in self.categories]
        predict = partial(_predict, self.seed_words, self.cues, self.models)
        scored = map_texts(
            documents, predict, ", ".join(f"{name} double" for name in score_columns)
        )
        return scored.withColumn("toxic", col(score_columns[-1]) >= threshold)

    def keep_harmless(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter out toxic rows, preserving all columns."""
        predict = partial(_predict, self.seed_words, self.cues, self.models)
        return filter_texts(documents, lambda texts: predict(texts)[-1] < threshold)


def _predict(
    seed_words: SeedWords,
    cues: FeatureVocabulary,
    models: Sequence[LinearModel],
    texts: pa.Array,
) -> list[np.ndarray]:
    matrix = cues.excess(extract_word_features(texts, seed_words))
    probabilities = []
    for column, model in enumerate(models, len(cues)):
        probabilities.append(model.probabilities(matrix))
        matrix = matrix.with_column(column, probabilities[-1])
    return probabilities


def _select_candidate_features(
    sample: DataFrame, num_categories: int, seed_words: SeedWords
) -> FeatureVocabulary:
    """Build a vocabulary of candidate features from rows with ``text`` and ``labels``.

    A candidate occurs in at least two rows of a category and is at least twice as frequent there
    as in non-toxic rows. The many other features are never collected to the driver.
    """

    def featurize(texts: pa.Array) -> list[pa.Array]:
        return extract_word_features(texts, seed_words).to_lists()

    featurized = map_texts(sample, featurize, SPARSE_COLUMNS, ["labels"])
    exploded = featurized.select("labels", inline(arrays_zip("features", "amounts")))
    in_category = [col("labels")[index] > 0 for index in range(num_categories)]
    masked_counts = [
        when(mask, col("amounts")).otherwise(0)
        for mask in (*in_category, ~in_category[-1])
    ]
    feature_counts = exploded.groupBy("features").agg(
        F.array(*map(F.sum, masked_counts)).alias("uses"),
        F.array(*map(count_if, in_category)).alias("holders"),
    )
    feature_counts = materialize(feature_counts, "feature-counts")
    class_counts = [col("uses")[index] for index in range(num_categories + 1)]
    totals = feature_counts.agg(*map(F.sum, class_counts)).first()
    *rates, harmless_rate = (
        count / (total or 1) for count, total in zip(class_counts, totals)
    )
    candidate_conditions = [
        (col("holders")[index] >= 2) & (rate >= 2 * harmless_rate)
        for index, rate in enumerate(rates)
    ]
    candidates = feature_counts.where(array_max(F.array(*candidate_conditions))).select(
        "features", harmless_rate
    )
    features, harmless_rates = candidates.toArrow().sort_by("features").columns
    return FeatureVocabulary(pd.Index(features.to_numpy()), harmless_rates.to_numpy())


def _fit_chain(
    features: SparseMatrix,
    vocab_size: int,
    features_per_row: np.ndarray,
    labels: np.ndarray,
    fold_ids: np.ndarray,
) -> list[LinearModel]:
    """Fit the models on ``vocab_size`` word columns followed by one column per category.

    ``features_per_row`` counts all features in each row, including out-of-vocabulary ones.
    """
    models, previous_predictions = [], []

    def fit_predict(
        train_mask: np.ndarray, targets: np.ndarray
    ) -> tuple[LinearModel, np.ndarray]:
        is_predictive = _flag_predictive_features(
            features,
            vocab_size,
            features_per_row,
            train_mask & targets,
            train_mask & ~targets,
        )
        matrix = features.cells(is_predictive[features.columns])
        for column, probabilities in enumerate(previous_predictions, vocab_size):
            matrix = matrix.with_column(column, probabilities)
        model = fit_logistic(
            matrix,
            vocab_size + labels.shape[1],
            targets,
            L2_PENALTY,
            train_mask,
            PRIOR_LOGIT,
        )
        return model, model.probabilities(matrix)

    for label in labels.T:
        is_labelled, targets = ~np.isnan(label), label > 0
        models.append(fit_predict(is_labelled, targets)[0])
        if len(models) < labels.shape[1]:
            oof_predictions = np.zeros(len(label))
            for held_out in fold_ids == np.unique(fold_ids)[:, None]:
                oof_predictions[held_out] = fit_predict(
                    is_labelled & ~held_out, targets
                )[1][held_out]
            previous_predictions.append(oof_predictions)
    return models


def _flag_predictive_features(
    features: SparseMatrix,
    vocab_size: int,
    features_per_row: np.ndarray,
    positive: np.ndarray,
    negative: np.ndarray,
) -> np.ndarray:
    """Flag features that are significantly more frequent in ``positive`` than ``negative`` rows."""
    class_features = [
        features.columns[mask[features.rows]] for mask in (positive, negative)
    ]
    observed = np.array(
        [np.bincount(columns, minlength=vocab_size) for columns in class_features]
    )
    class_totals = np.array(
        [features_per_row[positive].sum(), features_per_row[negative].sum()]
    )
    expected = np.outer(class_totals / max(class_totals.sum(), 1), observed.sum(axis=0))
    log_ratio = np.log(np.maximum(observed, 1e-9) / np.maximum(expected, 1e-9))
    g_statistic = 2 * (observed * log_ratio).sum(axis=0)
    return (log_ratio[0] - log_ratio[1] >= np.log(MIN_FREQUENCY_RATIO)) & (
        g_statistic >= MIN_EVIDENCE
    )
