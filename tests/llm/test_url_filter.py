"""Test URL rules on hand-written cases and boosted trees on held-out URLs. All URLs are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from quirework.llm import url_filter
from quirework.llm.boosting import BoostedTrees
from quirework.llm.queries import URL_RULES
from quirework.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    UrlFilter,
    label_by_host_words,
)
from tests.archives import make_df
from tests.comparing import assert_rows
from tests.llm.corpora import WORDS, with_conflicting_columns
from tests.plans import PYTHON_OPERATORS, get_query_plan, find_operators_in_plans

PAGES_SCHEMA = "page_id bigint, url string"
LABELLED_URLS_SCHEMA = "url string, blocked boolean"

URL_RULE_CASES = [
    (
        "https://WWW.Example.ORG/es/1?x#y",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        BLOCK,
    ),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", BLOCK),
    ("http://example.org/EN/12", "example.org", "/EN/12", "org/", ALLOW),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
    ("http://example.org?to=http://a.com/de/", "example.org", "", None, ALLOW),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, ALLOW),
    ("http://É.example.com/de/a\nb#/x", "É.example.com", "/de/a\nb", "com/de/", BLOCK),
    ("://com/fr/" + "語" * 50_000, "com", "/fr/" + "語" * 50_000, "com/fr/", ALLOW),
    ("example.org/es/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


@pytest.fixture(scope="module")
def untrained(spark):
    return UrlFilter.train(
        make_df(
            spark, LABELLED_URLS_SCHEMA, [(None, True), ("http://a.example/", None)]
        )
    )


def test_longest_matching_rule_takes_precedence(spark, untrained):
    cases = [
        *enumerate(URL_RULE_CASES),
        (0, URL_RULE_CASES[0]),
        (None, URL_RULE_CASES[1]),
    ]
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(page_id, url) for page_id, (url, *_) in cases]
    )
    conflicting_df = with_conflicting_columns(pages_df).withColumns(
        {name: lit(1) for name in ("host", "verdict")}
    )
    verdicts_df = untrained.judge(conflicting_df, URL_RULES).drop("block_score")
    assert_rows(
        verdicts_df, [(page_id, *expected) for page_id, (_, *expected) in cases]
    )


def test_block_rule_overrides_equally_specific_allow_rule(spark, untrained):
    pages_df = make_df(spark, PAGES_SCHEMA, [(1, "http://a.example/")])
    verdicts_df = untrained.judge(
        pages_df, [UrlRule(ALLOW, "a.example"), UrlRule(BLOCK, "a.example")]
    )
    assert verdicts_df.first().verdict == BLOCK


def test_empty_input_returns_no_verdicts(spark, untrained):
    assert untrained.judge(make_df(spark, PAGES_SCHEMA, [])).collect() == []


def test_extracts_lexical_features_from_url(spark):
    parsed_df = url_filter._parse_urls(
        make_df(spark, PAGES_SCHEMA, [(1, "x://a-1.aa.example/b/c?d=1&&e#f&g")])
    )
    enriched_df = parsed_df.withColumns(
        {"suffix_labelled": lit(3), "suffix_blocked": lit(1)}
    )
    actual = enriched_df.withColumns(url_filter._build_lexical_features()).first()
    char_probs = np.array([4, 1, 1, 2, 2, 1, 1, 1, 1]) / 14
    assert (
        actual.url_length,
        actual.host_depth,
        actual.path_depth,
        actual.parameters,
    ) == (33, 2, 2, 2)
    assert (actual.host_digit_ratio, actual.suffix_block_rate) == (1 / 14, 0.25)
    assert actual.host_entropy == pytest.approx(-char_probs @ np.log2(char_probs))


def test_boosted_trees_learn_feature_interaction(spark):
    points = np.random.default_rng(0).uniform(-1, 1, (2_500, 2))
    labels = points.prod(axis=1) > 0
    trees = BoostedTrees.fit(["x", "y"], points[500:], labels[500:].astype(float))
    held_out_df = make_df(spark, "x double, y double", points[:500].tolist())
    predicted = np.array(
        held_out_df.select(trees.probability() > 0.5).collect()
    ).ravel()
    assert np.mean(predicted == labels[:500]) > 0.93


def test_blocks_unseen_generated_hosts_without_python_udfs(spark, written_plans):
    rng = random.Random(0)

    def generate_url(blocked: bool) -> str:
        if not blocked:
            return f"https://www.{rng.choice(WORDS)}.example/{rng.choice(WORDS)}?page=2"
        query_string = "&".join(f"p{n}={n}" for n in range(rng.randint(0, 6)))
        return f"http://{rng.getrandbits(56):x}.{rng.choice(['test', 'example'])}/?{query_string}"

    rows = [(generate_url(i % 5 == 0), i % 5 == 0) for i in range(1_000)]
    model = UrlFilter.train(
        make_df(spark, LABELLED_URLS_SCHEMA, rows[200:]), max_examples=500
    )
    verdicts_df = model.judge(
        make_df(
            spark, PAGES_SCHEMA, [(n, url) for n, (url, _) in enumerate(rows[:200])]
        )
    )
    assert (
        sum(
            (row.verdict == BLOCK) == rows[row.page_id][1]
            for row in verdicts_df.collect()
        )
        >= 196
    )
    assert (
        find_operators_in_plans(
            PYTHON_OPERATORS, [*written_plans, get_query_plan(verdicts_df)]
        )
        == []
    )


def test_labelling_matches_only_whole_words_in_host(spark):
    urls = {
        "http://Casino-1.example/": True,
        "http://roads.example/casino": False,
        None: False,
    }
    labelled_df = label_by_host_words(
        make_df(spark, PAGES_SCHEMA, list(enumerate(urls)))
    )
    assert_rows(labelled_df, list(urls.items()))
