"""Test the vectorized helpers against plain Python references."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length

from quirework.llm.arrays import find_component_roots
from quirework.llm.batches import (
    map_texts,
    slice_text_batches,
    sample_training_documents,
)
from quirework.llm.linear import SparseMatrix, fit_logistic
from quirework.llm.words import Words
from tests import brute_force
from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.corpora import documents, generate_text


@given(st.lists(st.text("aaab\x00é語 \n\x0b\xa0", max_size=60), max_size=6))
@settings(deadline=None, database=None)
def test_word_and_shingle_hashes_match_iff_values_match(texts):
    words = Words(pa.array(["sliced off", *texts], pa.string())[1:])
    tokenized = [text.encode().split() for text in texts]
    assert words.per_text.tolist() == list(map(len, tokenized))

    shingles = [
        tuple(tokens[i : i + 3])
        for tokens in tokenized
        if tokens
        for i in range(max(len(tokens) - 2, 1))
    ]
    for values, hashes in (
        (sum(tokenized, []), words.hashes),
        (shingles, words.shingles(3)[0]),
    ):
        assert (
            len(set(zip(values, hashes, strict=True)))
            == len(set(values))
            == len(set(hashes))
        )


def test_batch_slices_are_bounded_without_splitting_texts():
    batch = pa.record_batch({"text": ["aaa", "b", "c" * 50, "", "dd"]})
    slices = [part["text"].to_pylist() for part in slice_text_batches([batch], limit=6)]
    assert slices == [["aaa", "b"], ["c" * 50], ["", "dd"]]


def test_connected_component_root_is_min_vertex():
    left, right = np.random.default_rng(0).integers(300, size=(2, 200))
    graph = brute_force.build_undirected_graph(zip(left.tolist(), right.tolist()))
    expected = [
        min(brute_force.shortest_path_lengths(graph, vertex)) for vertex in range(300)
    ]
    assert find_component_roots(300, left, right).tolist() == expected


def test_logistic_regression_recovers_weights_from_soft_labels():
    features = np.random.default_rng(0).normal(size=(500, 3))
    rows, columns = np.nonzero(features)
    targets = 1 / (1 + np.exp(-features @ [2, -1, 0] - 0.5))
    model = fit_logistic(
        SparseMatrix(500, rows, columns, features[rows, columns]), 4, targets, 1e-3
    )
    assert [*model.weights, model.bias] == pytest.approx([2, -1, 0, 0, 0.5], abs=0.05)


def test_training_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    rng = random.Random(0)
    corpus_df = documents(
        spark, [(doc_id, generate_text(rng, 20)) for doc_id in range(100)]
    )
    assert sample_training_documents(corpus_df, 100, 10**6).count() == 100
    sample_df = sample_training_documents(corpus_df, 30, 10**6)
    assert sample_df.count() == 30
    assert_rows(
        sample_training_documents(corpus_df.coalesce(1), 30, 10**6),
        collect_sorted_rows(sample_df),
    )
    (total_bytes,) = (
        sample_training_documents(corpus_df, 100, 2_000)
        .agg(F.sum(octet_length("text")))
        .first()
    )
    assert 1_800 < total_bytes <= 2_000


def test_invalid_utf8_is_replaced_before_reaching_python(spark):
    # Synthetic text that is deliberately invalid UTF-8.
    invalid_df = (
        spark.range(1).toDF("doc_id").withColumn("text", lit(b"a\xff").cast("string"))
    )
    result_df = map_texts(invalid_df, lambda texts: [texts.to_pylist()], "seen string")
    assert_rows(result_df, [(0, "a\N{REPLACEMENT CHARACTER}")])
