"""Test packing plans against lower bounds and packed sequences against the input documents."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from quirework.llm import packing
from quirework.llm.packing_plan import (
    SequenceLayout,
    pack_best_fit_decreasing,
    fit_patterns,
    plan_sequences,
)
from quirework.llm.tokenizing import Vocabulary
from tests.archives import make_df
from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.corpora import (
    NO_COALESCE_SETTINGS,
    documents,
    make_edge_case_rows,
    reference_token_ids,
    generate_text,
    unpack_token_ids,
)


def check_and_count_sequences(
    layouts: list[SequenceLayout], histogram: np.ndarray
) -> int:
    """Assert that the layouts match the length histogram exactly and return the sequence count."""
    slot_counts = np.zeros_like(histogram)
    for runs, repeats in layouts:
        assert (
            0 < sum(length * copies for length, copies in runs) < len(histogram)
            and repeats > 0
        )
        for length, copies in runs:
            slot_counts[length] += copies * repeats
    assert slot_counts.tolist() == histogram.tolist()
    return sum(repeats for _, repeats in layouts)


def check_contiguous_sequences(packed_rows: list, capacity: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for rows in sequences.values():
        *offsets, end = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets and end <= capacity
    return sequences


@pytest.mark.parametrize("scale", [1, 10**7])
@pytest.mark.parametrize("median", [6, 60, 150])
def test_sequence_count_is_near_lower_bound(median, scale):
    lengths = (
        np.random.default_rng(0).lognormal(np.log(median), 1, 5_000).astype(int) % 256
        + 1
    )
    histogram = np.bincount(lengths, minlength=257) * scale
    lower_bound = np.ceil(histogram @ np.arange(257) / 256)
    assert (
        check_and_count_sequences(plan_sequences(histogram), histogram)
        <= 1.005 * lower_bound + 1
    )


def test_patterns_find_optimal_packing_missed_by_best_fit():
    histogram = np.bincount([44, 31, 25, 40, 33, 27], minlength=101) * 1_000
    patterns, repeats = fit_patterns(histogram)
    assert set(patterns.sum(axis=1)) == {100} and repeats.sum() == pytest.approx(2_000)
    assert check_and_count_sequences(plan_sequences(histogram), histogram) == 2_000
    assert (
        check_and_count_sequences(
            pack_best_fit_decreasing(histogram.tolist()), histogram
        )
        > 2_200
    )


def test_packs_lengths_with_no_matching_pattern():
    histogram = np.bincount([60] * 5 + [35] * 7 + [2] * 9, minlength=101)
    assert check_and_count_sequences(plan_sequences(histogram), histogram) == 6


def test_packs_each_token_once_and_splits_only_long_documents(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, generate_text(rng, rng.randint(1, 150))) for doc_id in range(150)
    ] + make_edge_case_rows()
    rows += [(200 + extra, " a" * (254 + extra)) for extra in range(3)]
    chunks_df = packing.chunk_documents(
        documents(spark, rows), Vocabulary(), end_id=0, capacity=256
    )
    packed_df = packing.pack_chunks(chunks_df, capacity=256)
    packed_rows = packed_df.collect()

    expected = []
    for doc_id, text in rows:
        ids = reference_token_ids(text, 0)
        ends = sorted(range(len(ids), 0, -256))
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append((doc_id, chunk_index, start, end - start, ids[start:end]))
    actual = [
        (row.doc_id, row.piece, row.start, row.length, unpack_token_ids(row.ids))
        for row in packed_rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)

    sequences = check_contiguous_sequences(packed_rows, 256)
    assert len(sequences) <= sum(row.length for row in packed_rows) / 256 + 4
    assembled = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert assembled == {
        seq_id: b"".join(row.ids for row in chunks)
        for seq_id, chunks in sequences.items()
    }


@pytest.mark.usefixtures("tight_limits")
def test_packing_balances_skewed_lengths_and_is_independent_of_partitioning(
    spark, configure
):
    configure(NO_COALESCE_SETTINGS)
    rows = [
        (doc_id, 0, 30 if doc_id % 10 else 1 + doc_id % 64) for doc_id in range(2_000)
    ]
    chunks_df = make_df(spark, "doc_id bigint, piece int, length bigint", rows)
    chunks_df = chunks_df.withColumns(
        {name: lit(7) for name in ("rank", "row", "group", "offset")}
    )
    packed_df = packing.pack_chunks(chunks_df.repartition(5), 64)
    check_contiguous_sequences(packed_df.collect(), 64)
    assert_rows(
        packing.pack_chunks(chunks_df.coalesce(1), 64), collect_sorted_rows(packed_df)
    )
    partition_counts_df = (
        packed_df.filter("offset >= 0").groupBy(spark_partition_id()).count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 700


def test_empty_input_yields_no_sequences_and_invalid_chunk_lengths_raise(spark):
    chunks_df = packing.chunk_documents(documents(spark, []), Vocabulary(), end_id=0)
    assert packing.assemble_sequences(packing.pack_chunks(chunks_df)).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        rows = [(1, 0, 65), (2, 0, None), (3, 0, 64)]
        packing.pack_chunks(
            make_df(spark, "doc_id bigint, piece int, length bigint", rows), 64
        )
