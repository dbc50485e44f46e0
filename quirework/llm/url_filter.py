"""Allow or block pages by URL, using explicit rules with boosted trees as the fallback.

Parsing, rules, features and trees are all Spark SQL expressions, so scoring stays in the JVM.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    length,
    lit,
    log1p,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    split,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from quirework.llm.boosting import BoostedTrees
from quirework.operators.joins import LookupTable

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate advertising, adult content, gambling, drugs or spam.
UNWANTED_HOST_WORDS = (
    "ads adserver adult betting bets casino escort jackpot lottery malware payday phishing pills"
    " poker porn slots spam viagra warez xxx"
).split()


@dataclass(frozen=True)
class UrlRule:
    """A rule matching ``host`` and all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return concat(lit("."), host).endswith(f".{self.host}") & path.startswith(
            self.path
        )


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing only A-Z."""
    raw_host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(raw_host, string.ascii_uppercase, string.ascii_lowercase)


def _parse_urls(pages: DataFrame, *passthrough_columns: str) -> DataFrame:
    url = coalesce(col("url"), lit(""))
    parsed = pages.select(
        *passthrough_columns,
        url.alias("url"),
        extract_host(url).alias("host"),
        regexp_extract(url, "://[^/?#]*([^?#]*)", 1).alias("path"),
        regexp_extract(url, r"^[^?#]*\?([^#]*)", 1).alias("query"),
    )
    return parsed.withColumn("suffix", substring_index("host", ".", -1))


def _count_occurrences(text: Column, character: Column | str) -> Column:
    return length(text) - length(replace(text, lit(character)))


def _character_ratio(text: Column, characters: str) -> Column:
    return regexp_count(text, lit(f"[{characters}]")) / greatest(length(text), lit(1))


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of ``text`` in bits per character."""
    characters = array_remove(array_distinct(split(text, "")), "")
    probabilities = transform(
        characters, lambda char: _count_occurrences(text, char) / length(text)
    )
    return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))


def _build_lexical_features() -> dict[str, Column]:
    url, host, path, query = map(col, ("url", "host", "path", "query"))
    labelled_count = zeroifnull("suffix_labelled")
    blocked_count = zeroifnull("suffix_blocked")
    return {
        "url_length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "host_depth": _count_occurrences(host, "."),
        "path_depth": _count_occurrences(path, "/"),
        "host_hyphens": _count_occurrences(host, "-"),
        "host_vowel_ratio": _character_ratio(host, "aeiou"),
        "host_digit_ratio": _character_ratio(host, "0-9"),
        "url_digit_ratio": _character_ratio(url, "0-9"),
        "host_entropy": _entropy(host),
        "url_entropy": _entropy(url),
        "parameters": regexp_count(query, lit("[^&]+")),
        "suffix_length": length("suffix"),
        "suffix_popularity": log1p(labelled_count),
        "suffix_block_rate": blocked_count / (labelled_count + 1),
    }


def label_by_host_words(
    pages: DataFrame, keywords: Sequence[str] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Weakly label an unlabelled crawl: a ``url`` is ``blocked`` if a host token is a keyword."""
    host_words = split(extract_host(col("url")), "[^a-z]+")
    return pages.select(
        "url", arrays_overlap(host_words, lit(list(keywords))).alias("blocked")
    )


@dataclass(frozen=True)
class UrlFilter:
    """A boosted-tree classifier over lexical URL features and host suffix statistics."""

    suffixes: LookupTable
    trees: BoostedTrees

    @classmethod
    def train(cls, labelled_urls: DataFrame, max_examples: int = 20_000) -> UrlFilter:
        """Train on the ``url`` and ``blocked`` columns, ignoring rows where either is null.

        Suffix statistics cover all rows. The trees are fitted on at most ``max_examples`` rows.
        """
        examples = labelled_urls.select("url", col("blocked").cast("boolean")).dropna()
        parsed = _parse_urls(examples, "blocked")
        suffix_stats = parsed.groupBy("suffix").agg(
            count("*").alias("suffix_labelled"),
            count_if("blocked").alias("suffix_blocked"),
        )
        suffixes = LookupTable(suffix_stats, ["suffix"])
        sample = parsed.orderBy(xxhash64("url"), "blocked").limit(max_examples)
        features = _build_lexical_features()
        rows = suffixes.attach(sample).select("blocked", *features.values()).collect()
        matrix = np.array(sorted(rows), float).reshape(len(rows), 1 + len(features))
        return cls(
            suffixes, BoostedTrees.fit(list(features), matrix[:, 1:], matrix[:, 0])
        )

    def judge(
        self, pages: DataFrame, rules: Sequence[UrlRule] = (), threshold: float = 0.5
    ) -> DataFrame:
        """Return ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` per ``page_id``.

        The longest matching rule applies; ties go to the longer host, then to the blocking rule.
        If no rule matches, a score of at least ``threshold`` blocks the page. A URL that is null
        or lacks ``://`` has an empty host and path. Rows are not deduplicated.
        """
        parsed = self.suffixes.attach(_parse_urls(pages, "page_id"), "left")
        sorted_rules = sorted(
            rules, key=lambda r: (-len(r.name), -len(r.host), r.verdict != BLOCK)
        )
        rule_matches = [
            when(rule.fits(col("host"), col("path")), lit([rule.name, rule.verdict]))
            for rule in sorted_rules
        ]
        scored = parsed.withColumns(_build_lexical_features()).withColumns(
            {
                "ruling": coalesce(*rule_matches, lit(None).cast("array<string>")),
                "block_score": self.trees.probability(),
            }
        )
        model_verdict = when(col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
        return scored.select(
            "page_id",
            "host",
            "path",
            col("ruling")[0].alias("rule"),
            coalesce(col("ruling")[1], model_verdict).alias("verdict"),
            "block_score",
        )
