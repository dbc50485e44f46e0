"""Fuzz tests that compare the text queries with their reference SQL on random input."""

from __future__ import annotations

import random

import pytest

from quirework.functions.text import END_MARKER, ENGLISH_STOP_WORDS, START_MARKER
from quirework.queries.index import QUERIES, get_query_sql
from tests.archives import BOM, timestamp_at, write_archive
from tests.comparing import assert_tables_equal, run_sql

# The synthetic texts are random combinations of these fragments.
HEADER_LABELS = [
    "Title:",
    "SUBTITLE:",
    "Author:",
    "authors :",
    "Release Date:",
    "release date :",
]
HEADER_LABELS += ["Language:", "Charset:", "Character set encoding :"]
MARKERS = [START_MARKER, END_MARKER, "***start of this project", "*"]
VALUES = [
    "oak",
    "Elm",
    "the",
    "ox",
    "Various",
    "n/a",
    "1999",
    "20051",
    "0007",
    "UTF-8",
    "don't",
]
VALUES += [
    "[",
    ":",
    "_",
    "é",
    "𝔄",
    "\N{KELVIN SIGN}",
    "\N{ARABIC-INDIC DIGIT ONE}",
    BOM,
]
SEPARATORS = [
    " ",
    " ",
    " ",
    "\n",
    "\n",
    "\r\n",
    "\r",
    "\t",
    "\v",
    "\f",
    "\xa0",
    "\x85",
    "\u2028",
]

TEXT_QUERIES = [
    "book_catalogue",
    "book_authors",
    "valid_books",
    "catalogue_cube",
    "header_audit",
    "marker_audit",
    "strip_boilerplate",
    "clean_book_text",
    "term_counts",
    "term_collocations",
    "concordance",
    "word_count",
    "word_pairs",
]


def generate_scrambled_text(rng: random.Random, max_fragments: int) -> str:
    fragment_pools = rng.choices(
        [HEADER_LABELS, MARKERS, VALUES, SEPARATORS],
        [3, 1, 6, 7],
        k=rng.randint(0, max_fragments),
    )
    return "".join(map(rng.choice, fragment_pools))


@pytest.fixture(scope="module")
def scrambled_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    rng = random.Random(11)
    return write_archive(
        tmp_path_factory.mktemp("scrambled"),
        ebooks=[(f"{n}.txt", generate_scrambled_text(rng, 30)) for n in range(4_000)],
        text_lines=[
            (
                f"{n % 40}.txt",
                n * 9_000,
                generate_scrambled_text(rng, 6),
                timestamp_at(0),
            )
            for n in range(4_000)
        ],
        book_lookups=[(1, timestamp_at(0), None, "Oak, the title")],
        stop_words=[(word,) for word in ENGLISH_STOP_WORDS],
    )


@pytest.mark.parametrize("name", TEXT_QUERIES)
def test_query_matches_sql_on_random_text(spark, scrambled_archive, name):
    expected = run_sql(get_query_sql(name), scrambled_archive)
    assert expected.num_rows > 20
    assert_tables_equal(QUERIES[name](spark, scrambled_archive), expected)


def test_catalogue_cleanup_handles_random_text(spark, scrambled_archive):
    assert (
        len(QUERIES["catalogue_cleanup"](spark, scrambled_archive).collect()) == 4_000
    )
