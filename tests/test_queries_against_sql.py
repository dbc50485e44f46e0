"""Tests that each built-in query matches its reference SQL statement."""

from __future__ import annotations

import pytest

from quirework.queries.index import QUERIES, get_query_sql
from quirework.settings import BROADCAST_BYTES
from tests.archives import make_edge_case_tables, write_archive
from tests.comparing import assert_tables_equal, run_sql
from tests.plans import KEYLESS_JOIN_OPERATORS, get_query_plan, find_operators_in_plans

QUERIES_WITH_SQL = [name for name in QUERIES if get_query_sql(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_typical_archive(spark, small_archive, name):
    expected = run_sql(get_query_sql(name), small_archive)
    assert expected.num_rows > 0
    assert_tables_equal(QUERIES[name](spark, small_archive), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.usefixtures("tight_limits")
def test_matches_sql_on_edge_cases_and_hot_keys(
    spark, odd_archive, written_plans, name
):
    expected = run_sql(get_query_sql(name), odd_archive)
    assert expected.num_rows > 0
    result = QUERIES[name](spark, odd_archive)
    assert (
        find_operators_in_plans(
            KEYLESS_JOIN_OPERATORS, [*written_plans, get_query_plan(result)]
        )
        == []
    )
    assert_tables_equal(result, expected)


@pytest.mark.parametrize(
    "name", ["book_vectors", "author_signature_terms", "stream_similar_books"]
)
def test_matches_sql_with_partially_broadcast_vocabulary(
    spark, small_archive, configure, name
):
    configure({BROADCAST_BYTES.key: "100000"})
    expected = run_sql(get_query_sql(name), small_archive)
    assert_tables_equal(QUERIES[name](spark, small_archive), expected)


@pytest.mark.parametrize("name", ["degree_summary", "degree_leaders", "earliest_edges"])
def test_matches_sql_with_custom_window(spark, odd_archive, name):
    statement = get_query_sql(name).replace("BETWEEN 1 AND 5", "BETWEEN 1 AND 1")
    assert_tables_equal(
        QUERIES[name](spark, odd_archive, window=1), run_sql(statement, odd_archive)
    )


@pytest.mark.parametrize(
    "name",
    [
        "top_terms_per_book",
        "all_pairs_cosine",
        "top_similar_pairs",
        "vector_store_answers",
    ],
)
def test_matches_sql_with_fewer_terms_per_vector(spark, odd_archive, name):
    expected = run_sql(
        get_query_sql(name).replace("place <= 200", "place <= 7"), odd_archive
    )
    assert_tables_equal(QUERIES[name](spark, odd_archive, terms_per_vector=7), expected)


@pytest.mark.parametrize(
    "name", ["book_vector_lookup", "similar_books", "similar_books_for_lookups"]
)
def test_matches_sql_from_stored_vectors_without_source_texts(
    spark, odd_archive, tmp_path, name
):
    vectors_path = str(tmp_path / "vectors")
    QUERIES["book_vectors"](spark, odd_archive, vectors_path)
    archive_without_texts = write_archive(
        tmp_path, **make_edge_case_tables() | {"ebooks": []}
    )
    expected = run_sql(get_query_sql(name), odd_archive)
    assert_tables_equal(
        QUERIES[name](spark, archive_without_texts, vectors=vectors_path), expected
    )


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_archive(spark, empty_archive, name):
    result = QUERIES[name](spark, empty_archive)
    if name in QUERIES_WITH_SQL:
        assert_tables_equal(result, run_sql(get_query_sql(name), empty_archive))
    else:
        assert result.collect() == []
