"""Tests that stored tables and streams are consistent across batching, replays and restarts."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql.functions import lit, raise_error

from quirework import filesystem
from quirework.functions.text import Tokenizer
from quirework.plans import corpus_report, vector_store
from quirework.plans.maintenance import BookTable, CatalogueHistory, DocumentFrequencies
from quirework.queries import maintenance
from quirework.queries.index import QUERIES, get_query_sql
from quirework.scratch import scratch_path
from quirework.settings import BROADCAST_BYTES
from quirework.sources.archive import Archive
from quirework.streaming import books, lines
from quirework.streaming.job import ROCKSDB_PROVIDER, STATE_STORE_PROVIDER_KEY
from tests.archives import make_df, make_edge_case_tables, write_archive, write_rows
from tests.comparing import (
    assert_rows,
    assert_tables_equal,
    collect_sorted_rows,
    run_sql,
)

STREAMS = {
    "stream_word_count": lines.RunningWordCount,
    "stream_daily_top_words": lines.DailyTopWords,
    "stream_catalogue": books.LiveCatalogue,
    "stream_author_degrees": books.LiveAuthorDegrees,
    "stream_arrivals_by_language": books.ArrivalsByLanguage,
    "stream_similar_books": books.SimilarArrivals,
}


class Stopped(Exception):
    """Raised to simulate a killed job."""


def stop(*_: object) -> None:
    raise Stopped


def make_shuffled_batches(table_name: str, num_batches: int) -> list[list[tuple]]:
    rows = make_edge_case_tables()[table_name]
    random.Random(5).shuffle(rows)
    return [rows[batch_index::num_batches] for batch_index in range(num_batches)]


@pytest.fixture
def originals(spark, odd_archive):
    return Archive(spark, odd_archive).table("ebooks")


@pytest.fixture
def loads(spark):
    """Return batches of out-of-order deliveries, with the first batch replayed at the end."""
    first_batch, second_batch = make_shuffled_batches("book_deliveries", 2)
    return [
        make_df(spark, "book_deliveries", rows)
        for rows in (first_batch, second_batch, first_batch)
    ]


def test_corpus_merges_out_of_order_loads(
    spark, odd_archive, originals, loads, tmp_path
):
    for load_df in loads:
        corpus = BookTable(spark, str(tmp_path))
        corpus.start_from(originals)
        corpus.apply(load_df)
    expected = run_sql(maintenance.CORPUS_MERGE_DELIVERIES_SQL, odd_archive)
    assert_tables_equal(corpus.current().select(expected.column_names), expected)
    assert corpus.load(corpus.last_load()).isEmpty()


def test_failed_load_leaves_corpus_unchanged(spark, originals, loads, tmp_path):
    corpus = BookTable(spark, str(tmp_path))
    corpus.start_from(originals)
    with pytest.raises(PySparkException, match="stopped"):
        corpus.apply(
            loads[0].withColumn("text", raise_error(lit("stopped")).cast("string"))
        )
    assert_rows(
        corpus.current().select("file_name", "text"), collect_sorted_rows(originals)
    )


def test_history_orders_late_arriving_deliveries_correctly(
    spark, odd_archive, originals, loads, tmp_path
):
    for load_df in loads:
        history = CatalogueHistory(spark, str(tmp_path))
        history.start_from(originals)
        history.apply(load_df)
    assert_tables_equal(
        history.versions(), run_sql(maintenance.CATALOGUE_HISTORY_SQL, odd_archive)
    )


def test_document_frequencies_are_backfilled_after_interrupted_run(
    spark, odd_archive, originals, loads, tmp_path, monkeypatch
):
    interrupted = DocumentFrequencies(spark, str(tmp_path), Tokenizer())
    interrupted.start_from(originals)
    monkeypatch.setattr(interrupted, "_catch_up", stop)
    with pytest.raises(Stopped):
        interrupted.apply(loads[0])

    resumed = DocumentFrequencies(spark, str(tmp_path), Tokenizer())
    for load_df in loads[1:]:
        resumed.apply(load_df)
    expected = run_sql(maintenance.IDF_INCREMENTAL_SQL, odd_archive)
    assert_tables_equal(resumed.idf(), expected.drop_columns("previous_doc_freq"))


def test_vector_store_recovers_from_failures_and_ignores_duplicate_deliveries(
    spark, odd_archive, originals, tmp_path, monkeypatch
):
    store = vector_store.VectorStore(spark, str(tmp_path))
    load_dfs = [
        make_df(spark, "book_deliveries", rows)
        for rows in make_shuffled_batches("book_deliveries", 2)
    ]

    def run_with_injected_failure(operation, df) -> None:
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(vector_store, "entries_of", stop)
            operation(df, Tokenizer())

    run_with_injected_failure(store.start_from, originals)
    with pytest.raises(FileNotFoundError):
        store.newest()
    store.start_from(originals, Tokenizer())
    initial_vectors = collect_sorted_rows(store.newest().book_vectors())
    run_with_injected_failure(store.refresh, load_dfs[0])
    assert_rows(store.newest().book_vectors(), initial_vectors)

    for load_df in load_dfs:
        store.refresh(load_df, Tokenizer())
    paths_before = set(tmp_path.rglob("*"))
    changes_df = maintenance.vector_store_refresh(spark, odd_archive, str(tmp_path))
    assert_tables_equal(
        changes_df, run_sql(maintenance.VECTOR_STORE_REFRESH_SQL, odd_archive)
    )
    assert set(tmp_path.rglob("*")) == paths_before


@pytest.mark.parametrize("name", ["stream_similar_books", "vector_store_answers"])
def test_rerun_does_not_require_corpus_texts(spark, odd_archive, tmp_path, name):
    archive_dir = write_archive(tmp_path / "first", **make_edge_case_tables())
    output_dir = str(tmp_path / "job")
    if name in STREAMS:
        archive = Archive(spark, archive_dir)
        STREAMS[name](spark, output_dir, archive.books, archive.tokenizer)
    else:
        QUERIES[name](spark, archive_dir, output_dir)
    no_books_dir = write_archive(
        tmp_path / "second", **make_edge_case_tables() | {"ebooks": []}
    )
    expected = run_sql(get_query_sql(name), odd_archive)
    assert_tables_equal(QUERIES[name](spark, no_books_dir, output_dir), expected)


def test_streams_use_rocksdb_state_store(spark, odd_archive, tmp_path):
    QUERIES["stream_word_count"](spark, odd_archive, str(tmp_path))
    assert ROCKSDB_PROVIDER in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None


def test_resumed_report_does_not_rewrite_completed_tables(
    spark, odd_archive, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(corpus_report, "TfIdf", stop)
        maintenance.corpus_report_run(spark, odd_archive, str(tmp_path))
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "catalogue",
        "word_counts",
    ]
    mtimes_before = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("part-*")}

    summary_df = maintenance.corpus_report_run(spark, odd_archive, str(tmp_path))
    assert_tables_equal(
        summary_df, run_sql(maintenance.CORPUS_REPORT_RUN_SQL, odd_archive)
    )
    assert mtimes_before == {path: path.stat().st_mtime_ns for path in mtimes_before}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_failure_between_write_and_commit(
    spark, odd_archive, tmp_path: Path, monkeypatch, name
):
    job_class = STREAMS[name]
    first_batch, *later_batches = make_shuffled_batches(job_class.input_table, 3)
    landing_dir = tmp_path / "archive" / f"{job_class.input_table}.parquet"
    write_rows(landing_dir / "0.parquet", job_class.input_table, first_batch)
    archive_dir = write_archive(tmp_path / "archive", **make_edge_case_tables())
    output_dir = str(tmp_path / "job")
    QUERIES[name](spark, archive_dir, output_dir)

    original_store = job_class.store
    write_rows(landing_dir / "1.parquet", job_class.input_table, later_batches[0])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(job_class, "store", lambda *args: stop(original_store(*args)))
        QUERIES[name](spark, archive_dir, output_dir)

    write_rows(landing_dir / "2.parquet", job_class.input_table, later_batches[1])
    expected = run_sql(get_query_sql(name), odd_archive)
    assert_tables_equal(QUERIES[name](spark, archive_dir, output_dir), expected)


def test_micro_batches_clean_up_scratch_files(
    spark, odd_archive, originals, configure, tmp_path
):
    configure({BROADCAST_BYTES.key: "9000"})
    for batch_index, rows in enumerate(make_shuffled_batches("book_deliveries", 2)):
        write_rows(
            tmp_path / "landing" / f"{batch_index}.parquet", "book_deliveries", rows
        )
    job = books.SimilarArrivals(spark, str(tmp_path / "job"), originals, Tokenizer())
    scratch_dir = scratch_path(spark, "unused").rpartition("/")[0]
    entries_before = set(filesystem.list_child_names(spark, scratch_dir))

    matches_df = job.catch_up(str(tmp_path / "landing"), files_per_batch=1)
    assert set(filesystem.list_child_names(spark, scratch_dir)) == entries_before
    assert_tables_equal(
        matches_df, run_sql(get_query_sql("stream_similar_books"), odd_archive)
    )


def test_running_stream_processes_new_files(spark, odd_archive, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = lines.RunningWordCount(spark, str(tmp_path / "job"))
    query = job.start(str(landing_dir), every="100 milliseconds")
    try:
        for batch_index, rows in enumerate(make_shuffled_batches("text_lines", 2)):
            write_rows(tmp_path / "incoming.parquet", "text_lines", rows)
            (tmp_path / "incoming.parquet").rename(
                landing_dir / f"{batch_index}.parquet"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    expected = run_sql(get_query_sql("stream_word_count"), odd_archive)
    assert_tables_equal(job.catch_up(str(landing_dir)), expected)
