"""Scores documents by their probability under a neural language model trained on the corpus.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. The network
predicts a symbol: either a frequent token or a bucket of tokens grouped by suffix. Within a bucket,
a token's probability is proportional to its smoothed corpus count, so the vocabulary is unbounded
and the probabilities of all tokens sum to 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from quirework.llm.arrays import lengths_to_offsets, mix64, sum_segments
from quirework.llm.batches import (
    flatten_list_array,
    to_list_array,
    map_texts,
    slice_text_batches,
    prepare_texts,
)
from quirework.llm.log_bilinear import LogBilinear
from quirework.llm.words import Words
from quirework.operators.joins import HotKeys
from quirework.scratch import materialize
from quirework.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

SMOOTHING = 0.1

# A token is a 64-bit hash whose low bits encode its suffix bucket.
SUFFIX_BUCKETS = 1 << 10
SUFFIX_BYTES = 3
END_TOKEN = 0

MAX_BUFFERED_TOKENS = 2_000_000
WARM_UP_TOKENS = 2_000_000
WARM_UP_RATES = (0.3, 0.1)
LEARNING_RATE = 0.1
PARAMETERS_PER_ROW = 16


def tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of tokens, including end tokens, and the offsets of each text."""
    words = Words(pc.ascii_lower(texts))
    suffix_buckets = mix64(words.suffixes(SUFFIX_BYTES)).view(np.int64) & (
        SUFFIX_BUCKETS - 1
    )
    tokens = words.hashes.view(np.int64) & -SUFFIX_BUCKETS | suffix_buckets
    return np.insert(tokens, words.bounds[1:], END_TOKEN), lengths_to_offsets(
        words.per_text + 1
    )


@dataclass(frozen=True)
class Lexicon:
    """The most frequent tokens, by descending count. The top ``shortlist`` get their own symbols.

    ``masses`` holds each symbol's smoothed count: suffix buckets first, then the shortlist. Every
    suffix bucket reserves mass for one unseen token.
    """

    tokens: pd.Index
    counts: np.ndarray
    shortlist: int
    masses: np.ndarray

    def symbols(self, tokens: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Map ``tokens`` to symbols. ``ranks`` holds their lexicon indices, or -1 if absent."""
        in_shortlist = (ranks >= 0) & (ranks < self.shortlist)
        return np.where(
            in_shortlist, SUFFIX_BUCKETS + ranks, tokens & (SUFFIX_BUCKETS - 1)
        )

    def histories(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one trigram per column: the two preceding symbols in the text, then the target."""
        rows = [symbols]
        for _ in range(2):
            rows.insert(0, np.roll(rows[0], 1))
            rows[0][offsets[:-1]] = len(self.masses)
        return np.stack(rows)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    ``counts`` is a materialized table of every ``token`` in the training texts and its ``count``.
    """

    counts: DataFrame
    total: int
    distinct: int
    lexicon: Lexicon
    network: LogBilinear

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        dimensions: int = 16,
        shortlist: int = 1024,
        lexicon_size: int = 500_000,
    ) -> LanguageModel:
        """Count and train on all tokens in ``documents``, treating null texts as empty.

        A single task first trains on a sample of about ``WARM_UP_TOKENS`` tokens, so that all tasks
        warm-start from the same embeddings and their results can be averaged. Counts for at most
        ``lexicon_size`` tokens are sent to the tasks; the rest are looked up with a join.
        """
        texts = prepare_texts(documents)
        partial_counts = texts.mapInArrow(_count_tokens, "token bigint, count bigint")
        counts = partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        counts = materialize(counts, "token-counts")
        lexicon, total, distinct = _build_lexicon(counts, shortlist, lexicon_size)
        network = LogBilinear.untrained(
            lexicon.masses / lexicon.masses.sum(), dimensions
        )

        sample_key = pmod(xxhash64("doc_id", "text"), lit(max(total, 1)))
        warm_up = prepare_texts(
            documents.where(sample_key < WARM_UP_TOKENS), sample_key.alias("lot")
        )
        warm_up = materialize(
            warm_up.repartition(1).sortWithinPartitions("lot"), "warm-up"
        )
        for rate in WARM_UP_RATES:
            network = _train_averaged_epoch(
                network, lexicon, warm_up.select("text"), rate
            )
        network = _train_averaged_epoch(network, lexicon, texts, LEARNING_RATE)
        return cls(counts, total, distinct, lexicon, network)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        Known tokens are those seen in training. Both scores are log10 probabilities of the full
        text: ``base_score`` under smoothed unigram counts and ``score`` under the model. A null or
        empty text is a single end token. Rows with null or duplicate ids are scored individually.
        """
        smoothed_total = self.total + SMOOTHING * (self.distinct + 1)
        score_fn = partial(
            _score_texts, self.lexicon, self.network, self.network.log_normalisers()
        )
        schema = "n_tokens long, counted double, predicted double, rare array<long>"
        scored = map_texts(documents, score_fn, schema)
        scored = materialize(
            scored.withColumn("row", monotonically_increasing_id()), "scores"
        )

        # Tokens outside the lexicon were scored as unseen; correct them using their actual counts.
        rare = scored.select("row", explode("rare").alias("token"))
        known = HotKeys.of(rare, ["token"]).join(rare, self.counts).groupBy("row")
        gain = F.sum(log10(1 + col("count") / SMOOTHING))
        corrections = known.agg(count("*").alias("found"), gain.alias("gain"))
        log_counts = col("counted") + zeroifnull("gain")
        with_rare_count = scored.withColumn("rare", size("rare"))
        return with_rare_count.join(corrections, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_tokens") - col("rare") + zeroifnull("found")).alias("n_known"),
            (log_counts - col("n_tokens") * math.log10(smoothed_total)).alias(
                "base_score"
            ),
            (log_counts + col("predicted")).alias("score"),
        )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate token counts within a task, flushing the buffer to bound memory use."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        groups = pa.concat_tables(tables).group_by("token", use_threads=False)
        return (
            groups.aggregate([("count", "sum")])
            .rename_columns(["token", "count"])
            .to_batches()
        )

    buffer = []
    for batch in slice_text_batches(batches):
        if sum(map(len, buffer)) > MAX_BUFFERED_TOKENS:
            yield from merge_counts(buffer)
            buffer = []
        tokens, counts = np.unique(tokenize_texts(batch["text"])[0], return_counts=True)
        buffer.append(pa.table({"token": tokens, "count": counts}))
    if buffer:
        yield from merge_counts(buffer)


def _build_lexicon(
    counts: DataFrame, shortlist: int, max_size: int
) -> tuple[Lexicon, int, int]:
    """Return the lexicon, the total token count and the distinct token count."""
    # The histogram is small enough to collect: N tokens have fewer than sqrt(2N) distinct counts.
    histogram = counts.groupBy("count").agg(count("*").alias("tokens")).toPandas()
    histogram = histogram.sort_values("count", ascending=False)
    count_cutoff = max(
        histogram["count"][histogram["tokens"].cumsum() > max_size], default=0
    )
    frequent = counts.where(col("count") > count_cutoff).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("token", "ascending")])
    tokens, freqs = (column.to_numpy() for column in frequent.columns)

    masses = np.full(SUFFIX_BUCKETS, SMOOTHING)
    by_suffix = counts.groupBy(col("token").bitwiseAND(SUFFIX_BUCKETS - 1))
    for bucket, total, distinct in by_suffix.agg(F.sum("count"), count("*")).collect():
        masses[bucket] += total + SMOOTHING * distinct
    top_masses = freqs[:shortlist] + SMOOTHING
    masses -= np.bincount(
        tokens[:shortlist] & (SUFFIX_BUCKETS - 1), top_masses, SUFFIX_BUCKETS
    )
    lexicon = Lexicon(
        pd.Index(tokens), freqs, shortlist, np.concatenate([masses, top_masses])
    )
    return (
        lexicon,
        int(histogram["count"] @ histogram["tokens"]),
        int(histogram["tokens"].sum()),
    )


def _train_averaged_epoch(
    network: LogBilinear, lexicon: Lexicon, texts: DataFrame, learning_rate: float
) -> LogBilinear:
    """Train one model replica per partition and average them, weighted by token count."""

    def iter_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in slice_text_batches(batches):
            tokens, offsets = tokenize_texts(batch["text"])
            symbols = lexicon.symbols(tokens, shortlist.get_indexer(tokens))
            yield lexicon.histories(symbols, offsets)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seed = TaskContext.get().partitionId()
        replica, n_tokens = network.trained_on(
            iter_trigrams(batches), learning_rate, seed
        )
        delta = np.pad(
            replica.flat - network.flat, (0, -len(replica.flat) % PARAMETERS_PER_ROW)
        )
        rows = np.arange(len(delta) // PARAMETERS_PER_ROW + 1)
        columns = [
            rows[1:],
            np.full(rows[-1], n_tokens),
            to_list_array(delta, rows * PARAMETERS_PER_ROW),
        ]
        yield pa.record_batch(columns, ["row", "seen", "change"])

    shortlist = lexicon.tokens[: lexicon.shortlist]
    lexicon = replace(
        lexicon, tokens=shortlist, counts=lexicon.counts[: lexicon.shortlist]
    )
    updates = texts.mapInArrow(train, "row long, seen long, change array<float>").where(
        "seen > 0"
    )
    means = [f"sum(change[{i}] * seen) / sum(seen)" for i in range(PARAMETERS_PER_ROW)]
    averaged = (
        updates.groupBy("row").agg(array(*map(expr, means)).alias("change")).toArrow()
    )
    if not averaged.num_rows:
        return network
    delta = flatten_list_array(averaged.sort_by("row")["change"])[0][
        : len(network.flat)
    ]
    return replace(network, flat=network.flat + delta.astype(np.float32))


def _score_texts(
    lexicon: Lexicon, network: LogBilinear, normalisers: np.ndarray, texts: pa.Array
) -> list:
    """Compute the score components for each text.

    Returns the token count, the sum of log10 smoothed counts, the remaining log10 term of the model
    score, and the tokens outside the lexicon.
    """
    tokens, offsets = tokenize_texts(texts)
    ranks = lexicon.tokens.get_indexer(tokens)
    is_rare = ranks < 0
    counts = np.zeros(len(tokens))
    counts[~is_rare] = lexicon.counts[ranks[~is_rare]]
    symbols = lexicon.symbols(tokens, ranks)
    log_probs = network.log_probabilities(
        lexicon.histories(symbols, offsets), normalisers
    )
    log_probs -= np.log(lexicon.masses)[symbols]
    return [
        np.diff(offsets),
        sum_segments(np.log10(counts + SMOOTHING), offsets),
        sum_segments(log_probs, offsets) / math.log(10),
        to_list_array(
            tokens[is_rare], lengths_to_offsets(sum_segments(is_rare, offsets))
        ),
    ]
