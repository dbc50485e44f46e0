"""Test the q-gram filter against brute-force edit distance, using perturbed synthetic items."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from quirework.llm import qgrams
from quirework.llm.decontamination import Benchmark
from quirework.llm.qgrams import PassageIndex, MatchTolerance
from tests.archives import make_df
from tests.comparing import assert_rows
from tests.llm.corpora import (
    documents,
    check_and_drop_extra_columns,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.plans import get_query_plan

ITEMS_SCHEMA = "item_id bigint, text string"


def normalize_text(text: str) -> str:
    return re.sub(
        " +", " ", "".join(c.casefold()[0] if c.isalnum() else " " for c in text)
    )


def reference_min_edit_distance(
    item: str, text: str, tolerance: MatchTolerance
) -> float:
    """Return the minimum edit distance of any item passage within its edit budget, or infinity.

    Computes a dynamic programming table over the whole text for every offset in the item.
    """
    item_codes, text_codes = (np.array(list(map(ord, chars))) for chars in (item, text))
    min_length = max(min(len(item), tolerance.passage_chars), tolerance.min_chars)
    starts = np.arange(len(item) - min_length + 1)
    positions = np.arange(len(text) + 1, dtype=np.int16)
    dp_rows = np.zeros((len(starts), len(positions)), np.int16)
    length = 0
    min_edits = np.inf
    while len(starts):
        mismatches = text_codes != item_codes[starts + length, None]
        costs = np.minimum(dp_rows[:, :-1] + mismatches, dp_rows[:, 1:] + 1)
        dp_rows = (
            np.minimum.accumulate(np.hstack([dp_rows[:, :1] + 1, costs]) - positions, 1)
            + positions
        )
        edits, length = dp_rows.min(axis=1), length + 1
        if length >= min_length and edits.min() <= tolerance.edits_allowed(length):
            min_edits = min(min_edits, edits.min())
        is_candidate = edits <= min(min_edits - 1, tolerance.edits_allowed(len(item)))
        is_candidate &= starts + length < len(item)
        starts = starts[is_candidate]
        dp_rows = dp_rows[is_candidate]
    return min_edits


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply random character edits, mostly of one type to maximize alignment drift."""
    dominant_edit = rng.choice([("q", 0), ("q", 1), ("", 1)])
    for _ in range(num_edits):
        pos, (inserted, num_deleted) = rng.randrange(len(text)), rng.choice(
            [dominant_edit] * 4 + [("z", 1)]
        )
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


@pytest.mark.parametrize(
    "tolerance",
    [MatchTolerance(), MatchTolerance(50, 0.16, 5, 12), MatchTolerance(40, 0)],
)
@pytest.mark.parametrize("small_steps", [False, True])
def test_qgram_filter_has_no_false_negatives(monkeypatch, tolerance, small_steps):
    if small_steps:
        for name in ("CHARACTERS_PER_STEP", "HITS_PER_STEP", "BANDS_PER_STEP"):
            monkeypatch.setattr(qgrams, name, 300)
    rng = random.Random(0)
    items = [generate_text(rng, length) for length in (2, 7, 12, 25, 60)] + ["ab " * 50]
    texts = []
    for _ in range(120):
        item = rng.choice(items[1:])
        edited_item = apply_random_edits(
            rng, item, rng.randint(0, len(item) // rng.choice([4, 30]))
        )
        texts.append(
            f"{generate_text(rng, rng.choice([0, 20]))}{edited_item}{generate_text(rng, rng.choice([0, 20]))}"
        )

    expected = {}
    for item_index, item in enumerate(normalize_text(item).strip() for item in items):
        for text_index, text in enumerate(texts):
            if (
                edits := reference_min_edit_distance(
                    item, normalize_text(text), tolerance
                )
            ) < np.inf:
                expected[text_index, item_index] = edits

    matches = PassageIndex(items, tolerance).search(texts)
    assert dict(zip(zip(matches.texts, matches.items), matches.edits)) == expected
    assert 20 < len(expected) < 120


@pytest.mark.parametrize("length", [50, 77, 100, 230])
def test_finds_partial_match_and_span_at_every_offset(length):
    item = normalize_text(generate_text(random.Random(3), 90)).replace(" ", "")
    texts = [
        f"www {item[start : start + length]} www"
        for start in range(len(item) - length + 1)
    ]
    matches = PassageIndex([item]).search(texts)
    assert matches.texts.tolist() == list(range(len(texts)))
    assert set(zip(matches.edits, matches.starts, matches.ends)) == {(0, 4, 4 + length)}


@pytest.mark.parametrize("length", [50, 60, 79, 100, 150])
def test_partial_match_allows_full_edit_budget_at_every_offset(length):
    rng = random.Random(4)
    item = normalize_text(generate_text(rng, 90)).replace(" ", "")
    offsets = range(len(item) - length + 1)
    texts = [
        apply_random_edits(rng, item[start : start + length], length // 10)
        for start in offsets
    ]
    assert PassageIndex([item]).search(texts).texts.tolist() == list(offsets)


def test_finds_every_13_word_ngram():
    words = generate_text(random.Random(5), 90).split()
    texts = [" ".join(words[start : start + 13]) for start in range(len(words) - 12)]
    assert PassageIndex([" ".join(words)]).search(texts).texts.tolist() == list(
        range(len(texts))
    )


def test_passage_matches_even_if_substrings_exceed_edit_budget():
    item = normalize_text(generate_text(random.Random(6), 90)).replace(" ", "")
    texts = [item[20:52] + "q" * edits + item[52 + edits : 90] for edits in (7, 8)]
    matches = PassageIndex([item]).search(texts)
    assert (matches.texts.tolist(), matches.edits.tolist()) == ([0], [7])


def test_does_not_match_across_text_boundaries():
    item = generate_text(random.Random(1), 16)
    halves = [item[: len(item) // 2], item[len(item) // 2 :]]
    assert not len(PassageIndex([item]).search(halves).texts)


def test_rejects_error_rate_too_high_for_qgram_size():
    with pytest.raises(ValueError, match="error_rate"):
        MatchTolerance(error_rate=0.2, q=8)


@pytest.mark.parametrize("chars_per_pass", [1_000_000, 300])
def test_reports_match_spans_and_removes_contaminated_documents(spark, chars_per_pass):
    rng = random.Random(2)
    short_item = generate_text(rng, 14)
    long_item = generate_text(rng, 90)
    padding = generate_text(rng, 50_000) + " 𝔄 ...\n"
    items = [
        (1, short_item),
        (1, short_item),
        (2, long_item),
        (3, None),
        (4, ""),
        (5, "x"),
        (None, generate_text(rng, 9)),
    ]
    contaminated_rows = [
        (10, padding + short_item),
        (11, long_item.upper().replace(" ", " -- ")),
        (
            12,
            f"{generate_text(rng, 30)} {apply_random_edits(rng, long_item[100:300], 6)} {short_item}",
        ),
    ]
    corpus_df = documents(spark, contaminated_rows + make_edge_case_rows())
    benchmark = Benchmark(
        with_conflicting_columns(make_df(spark, ITEMS_SCHEMA, items)),
        chars_per_pass=chars_per_pass,
    )

    report = {row.doc_id: row for row in benchmark.find_in(corpus_df).collect()}
    flagged = [row for row in report.values() if row.contaminated]
    matched_item_ids = {
        row.doc_id: [match.item_id for match in row.matches] for row in flagged
    }
    assert matched_item_ids == {10: [1], 11: [2], 12: [1, 2]}
    assert report.keys() == {
        doc_id for doc_id, _ in contaminated_rows + make_edge_case_rows()
    }
    assert report[10].matches == [
        (1, 0, len(padding), len(padding) + len(short_item.rstrip(".")))
    ]
    assert_rows(
        check_and_drop_extra_columns(benchmark.keep_clean(corpus_df)),
        make_edge_case_rows(),
    )


def test_empty_inputs_have_no_matches_and_filter_does_not_shuffle(spark):
    benchmark = Benchmark(make_df(spark, ITEMS_SCHEMA, []))
    clean_df = benchmark.keep_clean(
        make_df(spark, "doc_id bigint, text string", make_edge_case_rows())
    )
    assert_rows(clean_df, make_edge_case_rows())
    assert "Exchange" not in get_query_plan(clean_df)
    assert benchmark.find_in(documents(spark, [])).collect() == []
