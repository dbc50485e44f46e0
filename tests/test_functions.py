"""Tests for column expressions against hand-computed expected values."""

from __future__ import annotations

from datetime import date
from functools import partial

import pytest
from pyspark.sql.functions import lit

from quirework.functions import headers, text
from quirework.functions.dates import to_utc_date
from quirework.functions.names import name_key
from quirework.functions.numbers import quantize_score, rounded_ratio
from quirework.functions.text import END_MARKER, START_MARKER, Tokenizer
from tests.archives import timestamp_at

lenient_year = partial(headers.release_year, lenient=True)


@pytest.fixture
def value_of(spark):
    def evaluate(column_fn, value):
        return spark.range(1).select(column_fn(lit(value).cast("string"))).first()[0]

    return evaluate


@pytest.mark.parametrize(
    ("field", "header", "expected"),
    [
        (headers.title, "TITLE:  Salt Roads  \r\n", "Salt Roads"),
        (headers.title, "Title: Salt Roads", "Salt Roads"),
        (headers.title, "Subtitle: Notes\nTitle: Salt Roads\n", "Notes"),
        (headers.title, "Title:\n\nAuthor: Ann\n", "Author: Ann"),
        (headers.title, "Title: Salt\n  Roads\n", "Salt"),
        (headers.title, "no header here", None),
        (headers.title, None, None),
        (headers.release_date, "Release Date: May 1, 2004 [EBook #7]\n", "May 1, 2004"),
        (headers.release_year, "Release Date: May 1, 2004 [EBook #7]\n", 2004),
        (headers.release_year, "Release Date : 1999\n", None),
        (lenient_year, "Release Date : 1999\n", 1999),
        (headers.release_year, "Release Date: undated [EBook #5029]\n", None),
        (headers.release_year, "Release Date: [EBook #12345]\n", 1234),
        (headers.language, "Language: Old English\n", "Old"),
        (headers.language, "Language: Français\n", "Fran"),
        (headers.encoding, "Charset : ISO-8859-1\n", "ISO-8859-1"),
        (headers.encoding, "Character set encoding: ISO Latin-1\n", "ISO"),
        (headers.author, "Authors : Ann and Bob\n", "Ann and Bob"),
        (headers.author, "Author: VARIOUS\n", None),
        (headers.author, "Author: Various\t\n", "Various\t"),
        (headers.author, "Author: \t", None),
        (headers.author, "Author: Unknown Soldier\n", "Unknown Soldier"),
    ],
)
def test_header_fields(value_of, field, header, expected):
    assert value_of(field, header) == expected


@pytest.mark.parametrize(
    ("passage", "words", "terms"),
    [
        ("The cat, the CAT.", ["The", "cat", "the", "CAT"], ["cat", "cat"]),
        ("don't well-known", ["dont", "wellknown"], ["don", "well", "known"]),
        ("abc123def 42", ["abc123def", "42"], ["abc", "def"]),
        ("café naïve", ["caf", "nave"], ["caf"]),
        ("ox other said", ["ox", "other", "said"], ["other"]),
        ("red\vfox\tden", ["red\vfox", "den"], ["red", "fox", "den"]),
        ("red\xa0fox", ["redfox"], ["red", "fox"]),
        ("?! --", [], []),
    ],
)
def test_words_and_terms_are_tokenized_differently(value_of, passage, words, terms):
    assert value_of(text.words, passage) == words
    assert value_of(Tokenizer().terms, passage) == terms


@pytest.mark.parametrize(
    ("whole", "body"),
    [
        (f"head\n{START_MARKER} X ***\nbody\n{END_MARKER} X ***\nfoot", "body\n"),
        (f"𝔄 head\r\n{START_MARKER} X ***\r\nbody", "body"),
        (f"body\n{END_MARKER} X ***\nfoot", "body\n"),
        (
            f"{START_MARKER} A\none\n{START_MARKER} B\ntwo",
            f"one\n{START_MARKER} B\ntwo",
        ),
        (f"{END_MARKER}\n{START_MARKER}\nbody", "body"),
        (f"{START_MARKER}\n{END_MARKER}", ""),
        (f"head\n{START_MARKER} X ***", f"head\n{START_MARKER} X ***"),
        (
            "head\n*** START OF THIS PROJECT\nbody",
            "head\n*** START OF THIS PROJECT\nbody",
        ),
        (None, None),
    ],
)
def test_body(value_of, whole, body):
    assert value_of(text.body, whole) == body


def test_tokenizer_is_configurable(value_of):
    tokenizer = Tokenizer(
        stop_words={"ox"}, min_length=2, start_marker="[(", end_marker=")]"
    )
    assert value_of(tokenizer.terms, "head [( line\nan ox, the cat )] foot") == [
        "an",
        "the",
        "cat",
    ]
    assert value_of(Tokenizer(stop_words=()).terms, "the cat") == ["the", "cat"]


def test_cleaning_does_not_trim(value_of):
    assert value_of(text.normalized, "The cat, the CAT.") == "the cat the cat "
    remove_stop_words = partial(
        text.without_stop_words, stop_words=text.ENGLISH_STOP_WORDS
    )
    assert value_of(remove_stop_words, "the cat the cat ") == " cat cat "
    assert value_of(remove_stop_words, "the") == " "
    assert value_of(remove_stop_words, "") == ""


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("Ré, Ann", "ann re"),
        ("ANN  RÉ", "ann re"),
        ("Bo B. Bo", "b bo bo"),
        ("Łø 7", "łø"),
    ],
)
def test_name_key(value_of, name, key):
    assert value_of(name_key, name) == key


def test_rounds_half_up_and_division_by_zero_is_null(spark):
    ratios = [
        rounded_ratio(lit(a), lit(b)) for a, b in [(1, 8), (2**62, 2**61), (1, 0)]
    ]
    assert tuple(spark.range(1).select(*ratios).first()) == (0.13, 2.0, None)
    assert (
        spark.range(1).select(quantize_score(lit(1 - 1e-15), 6)).first()[0] == 1_000_000
    )


def test_to_utc_date_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    dates = (
        spark.range(1)
        .select(
            to_utc_date(lit(timestamp_at(23.9))), to_utc_date(lit(timestamp_at(24)))
        )
        .first()
    )
    assert tuple(dates) == (date(2025, 1, 6), date(2025, 1, 7))
