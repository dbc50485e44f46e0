"""Tests for the physical plan properties that jobs rely on at scale."""

from __future__ import annotations

import pytest

from quirework.functions.text import Tokenizer
from quirework.operators import catalogue, network, weighting, words
from quirework.operators.similarity.nearest import find_nearest_for_queries
from quirework.operators.similarity.vectors import normalize_vectors
from quirework.plans.vector_store import VectorStore
from quirework.queries.index import QUERIES
from quirework.settings import BROADCAST_BYTES
from quirework.sources.archive import SCHEMAS, Archive
from quirework.sources.keyed_table import KeyedTable
from quirework.sources.sinks import read_postings
from tests.plans import PYTHON_OPERATORS, get_query_plan, find_operators_in_plans


@pytest.fixture
def books(spark, odd_archive):
    return Archive(spark, odd_archive).table("ebooks")


@pytest.mark.parametrize(
    "name", ["word_count", "book_catalogue", "similar_books", "author_degrees"]
)
def test_core_queries_use_no_python_operators(spark, odd_archive, written_plans, name):
    result = QUERIES[name](spark, odd_archive)
    assert (
        find_operators_in_plans(
            PYTHON_OPERATORS, [*written_plans, get_query_plan(result)]
        )
        == []
    )


def test_per_book_transformations_do_not_shuffle(books):
    for result in (
        catalogue.book_catalogue(books),
        weighting.clean_text(books, Tokenizer()),
        weighting.term_counts(books, Tokenizer()),
        weighting.book_lengths(books, Tokenizer()),
    ):
        assert "Exchange" not in get_query_plan(result)


def test_header_field_filter_does_not_reevaluate_regex(books):
    valid_books = network.valid_books(network.extract_authorship(books))
    filters = [
        line for line in get_query_plan(valid_books).splitlines() if " Filter " in line
    ]
    assert filters and not any("regexp" in line for line in filters)


def test_word_count_uses_column_pruning_and_partial_aggregation(spark, odd_archive):
    plan = get_query_plan(
        words.word_count(Archive(spark, odd_archive).table("text_lines")), "formatted"
    )
    assert "ReadSchema: struct<line:string>" in plan
    assert "partial_count" in plan


def test_similarity_tokenizes_each_text_once(spark, odd_archive, written_plans):
    result = QUERIES["similar_books"](spark, odd_archive)
    assert (
        "".join([*written_plans, get_query_plan(result)]).count("regexp_extract_all")
        == 1
    )


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("name", ["term_collocations", "concordance", "phrase_search"])
def test_large_lookups_do_not_retokenize_texts(spark, odd_archive, written_plans, name):
    result = QUERIES[name](spark, odd_archive)
    assert (
        sum("text:string" in plan for plan in [*written_plans, get_query_plan(result)])
        == 1
    )


def test_small_batch_is_broadcast_to_stored_postings(spark, books, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    store = VectorStore(spark, str(tmp_path))
    store.start_from(books, Tokenizer())
    batch = normalize_vectors(store.newest().vectors.filter("file_name = '10.txt'"))
    plan = get_query_plan(find_nearest_for_queries(batch, store.newest().postings))
    aggregate_subplan = plan[plan.index("partial_sum") :]
    assert (
        "BroadcastHashJoin" in aggregate_subplan
        and "hashpartitioning" not in aggregate_subplan
    )
    assert find_operators_in_plans(PYTHON_OPERATORS, [plan]) == []


def test_vectorization_shuffles_once_with_one_row_per_book(books):
    plan = get_query_plan(weighting.TfIdf(books, Tokenizer()).vectors())
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Generate") < plan.index("Exchange hashpartitioning")


@pytest.mark.usefixtures("tight_limits")
def test_shuffled_vocabulary_applies_partial_top_n_before_grouping_by_book(books):
    plan = get_query_plan(weighting.TfIdf(books, Tokenizer()).vectors())
    assert plan.index("Exchange hashpartitioning(file_name") < plan.index(
        "200, Partial"
    )


def test_read_after_upsert_does_not_shuffle_texts(spark, books, configure, tmp_path):
    configure(
        {BROADCAST_BYTES.key: "3000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    table = KeyedTable(spark, str(tmp_path), SCHEMAS["ebooks"], ["file_name"])
    table.upsert(books)
    table.upsert(books.filter("file_name = '10.txt'"))
    assert "Exchange hashpartitioning" not in get_query_plan(table.read())


def test_book_lookup_pushes_down_file_name_filter(spark, odd_archive):
    plan = get_query_plan(
        QUERIES["book_vector_lookup"](spark, odd_archive), "formatted"
    )
    assert "EqualTo(file_name,10.txt)" in plan


def test_word_filter_is_pushed_down_to_index_scan(spark, odd_archive, tmp_path):
    path = str(tmp_path / "index")
    QUERIES["inverted_index"](spark, odd_archive, path)
    assert "EqualTo(word,bald)" in get_query_plan(
        read_postings(spark, path, "bald"), "formatted"
    )


@pytest.mark.parametrize(
    "name", ["degree_summary", "window_sweep", "year_to_year_flows"]
)
def test_edge_statistics_are_computed_without_joins(spark, odd_archive, name):
    assert "Join" not in get_query_plan(QUERIES[name](spark, odd_archive))
