"""The body of a book and the two ways of cutting text into units.

*Words* serve the word counts: punctuation is deleted, case and digits stay, so ``Well-known``
is ``Wellknown``. *Terms* serve weighting and similarity: everything outside a-z separates, so
the same text is ``well`` and ``known``.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    greatest,
    instr,
    lit,
    lower,
    position,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    substr,
    substring_index,
    transform,
    when,
)

# The literal, case-sensitive marks between an archive's notices and the book itself.
START_MARKER = "*** START OF THE PROJECT"
END_MARKER = "*** END OF THE PROJECT"

WORD_CHARACTER = r"[\p{Alnum}\x0B]"

# English function words that carry no subject matter.
ENGLISH_STOP_WORDS = frozenset("""
    a about all also an and are as at be been being but by can could did do does for from had has
    have he her here him his how i if in into is it its may me might more my no not of on one or
    our out said shall she should so than that the their them then there these they this those to
    two up us was we were what when where which who will with would you your
    """.split())


def words(text: Column) -> Column:
    """The words of ``text`` in order. A vertical tab is neither deleted nor a separator."""
    unpunctuated = regexp_replace(text, r"[^\p{Alnum}\s]+", "")
    return regexp_extract_all(unpunctuated, lit(f"{WORD_CHARACTER}+"), 0)


def has_words(text: Column) -> Column:
    return text.rlike(WORD_CHARACTER)


def extract_alpha_tokens(text: Column, min_length: int = 1) -> Column:
    """The maximal a-z runs of the lower-cased text that have at least ``min_length`` letters."""
    return regexp_extract_all(lower(text), lit(f"[a-z]{{{min_length},}}"), 0)


def strip_header(text: Column, start_marker: str = START_MARKER) -> Column:
    """What follows the first marker's line; all of ``text`` without a marker or a line end."""
    line_end = position(lit("\n"), text, instr(text, start_marker))
    return substr(text, line_end + 1)


def body(
    text: Column, start_marker: str = START_MARKER, end_marker: str = END_MARKER
) -> Column:
    """``text`` without its header and footer. A marker that is absent cuts nothing."""
    return substring_index(strip_header(text, start_marker), end_marker, 1)


def normalized(text: Column) -> Column:
    """Lower-cased ``text`` with one space in place of each run of characters outside a-z."""
    return regexp_replace(lower(text), "[^a-z]+", " ")


def without_stop_words(normalized_text: Column, stop_words: Collection[str]) -> Column:
    """Normalized text in which each stop word has merged into the space around it."""
    blanked = transform(
        split(normalized_text, " "),
        lambda word: when(is_in_set(word, stop_words), " ").otherwise(word),
    )
    return regexp_replace(array_join(blanked, " "), " {2,}", " ")


def is_in_set(word: Column, choices: Collection[str]) -> Column:
    """Set membership, with the choices in a fixed order so that equal plans are recognised."""
    return word.isin(sorted(choices))


def build_bigrams(items: Column) -> Column:
    """Each item but the last as ``first_word``, beside the ``second_word`` that follows it."""
    count = greatest(size(items) - 1, lit(0))
    pairs = arrays_zip(F.slice(items, 1, count), F.slice(items, 2, count))
    return pairs.cast("array<struct<first_word: string, second_word: string>>")


@dataclass(frozen=True)
class Tokenizer:
    """The rules that turn a whole book into its terms."""

    stop_words: Collection[str] = ENGLISH_STOP_WORDS
    min_length: int = 3
    start_marker: str = START_MARKER
    end_marker: str = END_MARKER

    def body(self, text: Column) -> Column:
        return body(text, self.start_marker, self.end_marker)

    def keywords(self, phrase: Column) -> Column:
        """The terms of a piece of text in which markers mean nothing, in order, with repeats."""
        return F.filter(
            extract_alpha_tokens(coalesce(phrase, lit("")), self.min_length),
            lambda run: ~is_in_set(run, self._effective_stop_words()),
        )

    def terms(self, text: Column) -> Column:
        """The terms of a book's body in order, with repeats; none for a null text."""
        return self.keywords(self.body(text))

    def _effective_stop_words(self) -> list[str]:
        return [word for word in self.stop_words if len(word) >= self.min_length]
