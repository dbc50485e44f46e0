"""Test the named queries and the pipeline on a sample corpus."""

from __future__ import annotations

import subprocess
import sys
import uuid
import zlib
from contextlib import nullcontext
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer

import corpus_pipeline
from quirework.llm import cli, queries
from quirework.scratch import materialize
from tests.archives import read_rows
from tests.comparing import assert_rows, assert_tables_equal, collect_sorted_rows
from tests.llm.corpora import reference_token_ids
from tests.llm.test_chat import reference_rendering
from tests.llm.test_decontamination import normalize_text
from tests.llm.test_jaccard_join import reference_duplicate_classes
from tests.llm.test_language_model import reference_ngram_scores
from tests.llm.test_packing import check_contiguous_sequences

TABLES = ("documents", "labels", "benchmark", "pages", "conversations", "embeddings")

UNPICKLE_WITHOUT_PACKAGE_SCRIPT = """
import pathlib, pickle, sys
sys.modules["quirework"] = None
for task in pathlib.Path().iterdir():
    pickle.loads(task.read_bytes())
"""


@pytest.fixture(scope="module", autouse=True)
def tasks_need_no_installed_package(tmp_path_factory):
    """Check that every submitted task can be unpickled on an executor without this package."""
    task_dir = tmp_path_factory.mktemp("tasks")
    original_dumps = CloudPickleSerializer.dumps

    def dumps_spy(serializer, task) -> bytes:
        pickled = original_dumps(serializer, task)
        if not isinstance(task, Broadcast):
            (task_dir / uuid.uuid4().hex).write_bytes(pickled)
        return pickled

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CloudPickleSerializer, "dumps", dumps_spy)
        yield
    subprocess.run(
        [sys.executable, "-c", UNPICKLE_WITHOUT_PACKAGE_SCRIPT],
        cwd=task_dir,
        check=True,
    )


@pytest.fixture(scope="module")
def texts(small_archive) -> dict[int, str]:
    return {
        doc_id: text
        for doc_id, text, *_ in sorted(read_rows(small_archive, "documents"))
    }


def run_reference_sql(statement: str, data_dir: str):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def find_contaminated_ids(texts: dict[int, str], data_dir: str) -> set[int]:
    benchmark_items = [
        normalize_text(text).strip() for _, text in read_rows(data_dir, "benchmark")
    ]
    normalized = {doc_id: normalize_text(text) for doc_id, text in texts.items()}
    return {
        doc_id
        for doc_id, text in normalized.items()
        if any(item in text for item in benchmark_items)
    }


def test_url_verdicts(spark, small_archive):
    rule_verdicts = collect_sorted_rows(
        run_reference_sql(queries.URL_RULINGS_SQL, small_archive)
    )
    # In the sample data, the hosts to block are those containing a hyphen.
    expected = [
        (*row[:4], row[4] or ("block" if "-" in row[1] else "allow"))
        for row in rule_verdicts
    ]
    assert_rows(
        queries.url_verdicts(spark, small_archive).drop("block_score"), expected
    )


def test_quality_predictions_match_unseen_labels(spark, small_archive):
    predictions = dict(
        queries.quality_scores(spark, small_archive).select("doc_id", "keep").collect()
    )
    matches = [
        predictions[doc_id] == label
        for doc_id, label, _ in read_rows(small_archive, "labels")
    ]
    assert np.mean(matches) >= 0.99


def test_toxicity_on_held_out_labels(spark, medium_archive, tmp_path):
    labels = pq.read_table(f"{medium_archive}/labels.parquet")
    pq.write_table(labels[1_000:], tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_archive}/documents.parquet")
    predictions = dict(
        queries.toxicity_scores(spark, str(tmp_path))
        .select("doc_id", "toxic")
        .collect()
    )
    flagged = np.array(
        [predictions[doc_id] for doc_id in labels["doc_id"][:1_000].to_pylist()]
    )
    is_toxic = labels["toxic"][:1_000].to_numpy() == 1
    assert flagged[is_toxic].mean() >= 0.93 and flagged[~is_toxic].mean() <= 0.01


def test_benchmark_matches(spark, small_archive, texts):
    rows = queries.benchmark_matches(spark, small_archive).collect()
    assert len(rows) == len(texts)
    assert {row.doc_id for row in rows if row.contaminated} == find_contaminated_ids(
        texts, small_archive
    )


def test_language_model_scores(spark, small_archive, texts):
    train_rows = [
        (doc_id, text)
        for doc_id, text in texts.items()
        if zlib.crc32(b"%d" % doc_id) % 10
    ]
    result = queries.language_model_scores(spark, small_archive).toArrow()
    ngram_scores = result.select(["doc_id", "n_tokens", "n_known", "base_score"])
    assert_rows(ngram_scores, reference_ngram_scores(train_rows, list(texts.items())))
    scores = result.to_pandas()
    held_out = scores[scores.held_out]
    assert set(scores.train_tokens) == {scores.n_tokens.sum() - held_out.n_tokens.sum()}
    assert np.mean(held_out.score > held_out.base_score) >= 0.9


def test_stored_tokens(spark, small_archive, texts):
    encoded = [reference_token_ids(text, 2) for text in texts.values()]
    starts = accumulate(map(len, encoded), initial=0)
    expected = list(zip(texts, starts, map(len, encoded), map(checksum, encoded)))
    assert_rows(queries.stored_tokens(spark, small_archive), expected)


def test_duplicate_classes(spark, small_archive, texts):
    expected = reference_duplicate_classes(list(texts.items()))
    assert_rows(queries.duplicate_classes(spark, small_archive), expected)


def test_packed_pieces(spark, small_archive, texts):
    encoded = {doc_id: reference_token_ids(text, 0) for doc_id, text in texts.items()}
    rows = queries.packed_pieces(spark, small_archive).collect()
    for row in rows:
        assert row.ids_crc32 == checksum(
            encoded[row.doc_id][row.start : row.start + row.length]
        )
    total_tokens = sum(map(len, encoded.values()))
    assert sum(row.length for row in rows) == total_tokens
    assert len(check_contiguous_sequences(rows, 2048)) <= total_tokens / 2048 + 2


def test_chat_perspectives(spark, small_archive):
    expected = reference_rendering(read_rows(small_archive, "conversations"), 128)
    assert_rows(queries.chat_perspectives(spark, small_archive), expected)


def test_nearest_vectors(spark, small_archive):
    expected = run_reference_sql(queries.NEAREST_VECTORS_SQL, small_archive)
    assert_tables_equal(queries.nearest_vectors(spark, small_archive), expected)


def test_each_pipeline_stage_retains_expected_documents(spark, small_archive, texts):
    docs_df = input_df = queries.read_documents(spark, small_archive)
    ids_by_stage = [set(texts)]
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, small_archive), name)
        ids_by_stage.append(
            {doc_id for (doc_id,) in docs_df.select("doc_id").collect()}
        )
    _, high_quality, non_toxic, deduplicated, decontaminated, packed = ids_by_stage

    labels = read_rows(small_archive, "labels")
    assert (
        np.mean([(doc_id in high_quality) == quality for doc_id, quality, _ in labels])
        >= 0.99
    )
    assert (
        np.mean(
            [
                (doc_id in non_toxic) != toxic
                for doc_id, _, toxic in labels
                if doc_id in high_quality
            ]
        )
        >= 0.97
    )
    classes = reference_duplicate_classes(
        [(doc_id, texts[doc_id]) for doc_id in non_toxic]
    )
    assert non_toxic > deduplicated == {class_id for _, class_id, _ in classes}
    assert (
        deduplicated
        > decontaminated
        == packed
        == deduplicated - find_contaminated_ids(texts, small_archive)
    )


def test_pipeline_handles_empty_tables(spark, small_archive, tmp_path):
    for table in TABLES:
        empty = pq.read_schema(f"{small_archive}/{table}.parquet").empty_table()
        pq.write_table(empty, tmp_path / f"{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_cli_writes_query_result(spark, small_archive, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: nullcontext(spark))
    cli.main([small_archive, str(tmp_path / "verdicts"), "url_verdicts"])
    assert pq.read_table(tmp_path / "verdicts").num_rows == len(
        read_rows(small_archive, "pages")
    )
