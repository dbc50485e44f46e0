"""Tests for the stored inverted index and catalogue cleanup."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from itertools import batched

import pytest

from quirework.operators import cleanup, search
from quirework.queries.vocabulary import inverted_index
from quirework.sources.archive import Archive
from quirework.sources.sinks import read_postings
from tests import brute_force
from tests.archives import BOM, book, make_df
from tests.comparing import assert_rows


def reference_postings(archive_dir: str) -> dict[str, list[tuple[str, int]]]:
    corpus = brute_force.corpus(archive_dir)
    postings = defaultdict(list)
    for name in corpus.names:
        for word, count in corpus.counts[name].items():
            postings[word].append((name, count))
    return postings


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("block_size", [1, 7])
def test_posting_blocks_are_independent_of_shard_boundaries(
    spark, odd_archive, block_size
):
    archive = Archive(spark, odd_archive)
    expected = [
        (word, block_no, len(postings), block)
        for word, postings in reference_postings(odd_archive).items()
        for block_no, block in enumerate(batched(postings, block_size))
    ]
    assert_rows(
        search.inverted_index(archive.books, archive.tokenizer, block_size), expected
    )


def test_stored_index_supports_lookup_by_word(spark, odd_archive, tmp_path):
    path = str(tmp_path / "index")
    inverted_index(spark, odd_archive, path)
    expected = [
        ("bald", *posting) for posting in reference_postings(odd_archive)["bald"]
    ]
    assert_rows(read_postings(spark, path, "bald", "absent"), expected)


def collect_cleaned_entries(
    spark, texts: list[str | None], *columns: str
) -> list[tuple]:
    books_df = make_df(
        spark, "ebooks", [(f"{index:02}", text) for index, text in enumerate(texts)]
    )
    catalogue_df = (
        cleanup.build_clean_catalogue(books_df).orderBy("file_name").select(*columns)
    )
    return [tuple(row) for row in catalogue_df.collect()]


def test_full_titles_are_parsed_from_matching_header_labels(spark):
    cases = {
        f"{BOM}Title: Salt\r\n     Roads \xa0\r\n\r\nAuthor: Ann": ("Salt Roads", None),
        "Subtitle: Notes\nTITLE : Salt: A Tale\n   Mended: 2020": (
            "Salt: A Tale",
            "Notes",
        ),
        "Title:\n\nAuthor: Ann\n": (None, None),
        book("Title: only in the body"): (None, None),
        None: (None, None),
    }
    assert collect_cleaned_entries(spark, list(cases), "title", "subtitle") == list(
        cases.values()
    )


def test_author_names_are_split_and_normalized(spark):
    cases = {
        "Ann Oak and Bo Elm; Cy Fir & Di Ash": [
            "Ann Oak",
            "Bo Elm",
            "Cy Fir",
            "Di Ash",
        ],
        "Oak, Ann B.": ["Ann B. Oak"],
        "Bo Elm, Jr.": ["Bo Elm, Jr."],
        "ANN B. OAK\t": ["Ann B. Oak"],
        "Anonymous and Ann de Oak": ["Ann de Oak"],
        "Various": [],
    }
    texts = [book("", Authors=raw_authors) for raw_authors in cases]
    assert collect_cleaned_entries(spark, texts, "authors") == [
        (names,) for names in cases.values()
    ]


def test_date_parsing_preserves_source_precision(spark):
    may_ninth = (date(1994, 5, 9), "day", None)
    cases = {
        "May 9, 1994 [EBook #2001]": (date(1994, 5, 9), "day", 2001),
        "9th May 1994": may_ninth,
        "1994-05-09": may_ninth,
        "5/9/94": may_ninth,
        "12/16/16": (date(2016, 12, 16), "day", None),
        "September, 2011": (date(2011, 9, 1), "month", None),
        "February 30, 2011": (date(2011, 2, 1), "month", None),
        "Spring 2020\n      Last mended: July 2024": (date(2020, 1, 1), "year", None),
        "June 1, 2915": (None, None, None),
        "[EBook #1999]": (None, None, 1999),
    }
    texts = [book("", Release_Date=raw_date) for raw_date in cases]
    parsed = collect_cleaned_entries(
        spark, texts, "release_date", "date_precision", "ebook_no"
    )
    assert parsed == list(cases.values())


def test_languages_and_encodings_are_normalized(spark):
    cases = {
        ("Français", "ISO Latin-1"): (["French"], "ISO-8859-1"),
        ("ENGLISH and Latin", "utf8"): (["English", "Latin"], "UTF-8"),
        ("old english", "koi8-r"): (["Old English"], "KOI8-R"),
        ("", ""): ([], None),
    }
    texts = [
        book("", Language=language, Charset=charset) for language, charset in cases
    ]
    assert collect_cleaned_entries(spark, texts, "languages", "encoding") == list(
        cases.values()
    )


def test_only_superseded_releases_of_same_work_are_duplicates(spark):
    def make_release(
        title: str,
        release_date: object,
        author: str = "Ann Oak",
        language: str = "Dutch",
    ) -> str:
        return book(
            "Text.",
            Title=title,
            Author=author,
            Release_Date=release_date,
            Language=language,
        )

    files = {
        "first": make_release("Elms", 1999),
        "latest": make_release("ELMS", "May 9, 2004", "Oak, Ann"),
        "earlier that year": make_release("Elms", "March 2004"),
        "mistyped year": make_release("Elms", 2905),
        "translation": make_release("Elms", 2010, language="Deutsch"),
        "namesake": make_release("Elms", 2010, "Bo Ash"),
        "blank title": make_release("", 2001),
        "another blank title": make_release("", 2002),
        "unreadable": None,
    }
    duplicates_df = cleanup.find_duplicate_files(
        make_df(spark, "ebooks", list(files.items()))
    )
    expected_duplicates = ("first", "earlier that year", "mistyped year")
    assert_rows(
        duplicates_df,
        [(name, "Elms", ["Ann Oak"], "latest", 4) for name in expected_duplicates],
    )
