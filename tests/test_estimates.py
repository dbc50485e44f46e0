"""Tests that sketch-based estimates stay within their documented error bounds."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from quirework.operators.vocabulary import LENGTH_PERCENTILES
from quirework.queries.catalogue import BOOK_LANGUAGES_SQL
from quirework.queries.vocabulary import (
    approx_book_length_quantiles,
    approx_vocabulary_sizes,
)
from quirework.queries.words import WORD_COUNT_SQL, approx_frequent_words
from tests import brute_force
from tests.comparing import collect_sorted_rows, run_sql


@pytest.fixture(params=["odd_archive", "medium_archive"])
def archive(request) -> str:
    return request.getfixturevalue(request.param)


def counts_by_language(archive_dir: str) -> dict[str, list]:
    corpus = brute_force.corpus(archive_dir)
    languages = dict(collect_sorted_rows(run_sql(BOOK_LANGUAGES_SQL, archive_dir)))
    groups = defaultdict(list)
    for name in corpus.names:
        for group in (languages[name] or "(none)", "(all)"):
            groups[group].append(corpus.counts[name])
    return groups


def test_frequent_words(spark, archive):
    counts = dict(collect_sorted_rows(run_sql(WORD_COUNT_SQL, archive)))
    total = sum(counts.values())
    rows = approx_frequent_words(spark, archive).collect()
    assert {word for word in counts if counts[word] >= total / 1000} <= {
        row.word for row in rows
    }
    for word, estimate, total_words in rows:
        assert total_words == total
        assert abs(estimate - counts[word]) <= total / 2000 <= counts[word]


def test_vocabulary_sizes(spark, archive):
    groups = counts_by_language(archive)
    rows = approx_vocabulary_sizes(spark, archive).collect()
    assert sorted(row.language for row in rows) == sorted(groups)
    for language, occurrences, distinct_terms in rows:
        assert occurrences == sum(counts.total() for counts in groups[language])
        assert distinct_terms == pytest.approx(
            len(set().union(*groups[language])), rel=0.03
        )


def test_length_quantiles(spark, archive):
    groups = counts_by_language(archive)
    rows = approx_book_length_quantiles(spark, archive).collect()
    assert (
        len({row[:2] for row in rows})
        == len(rows)
        == len(groups) * len(LENGTH_PERCENTILES)
    )
    for language, percent, n, length in rows:
        lengths = sorted(counts.total() for counts in groups[language])
        min_rank = math.floor((percent - 1) * n / 100)
        max_rank = math.ceil((percent + 1) * n / 100)
        assert n == len(lengths)
        assert length in lengths[max(min_rank - 1, 0) : max_rank]
