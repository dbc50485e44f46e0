"""Tests for reading directories of valid and corrupt files, and for publishing results."""

from __future__ import annotations

import bz2
import gzip
import random
import re
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from quirework import filesystem, scratch
from quirework.plans.ingest import IngestionStore
from quirework.plans.reports import count_words_by_format
from quirework.queries.maintenance import encoding_audit, ingest_book_files
from quirework.sources import archive, decoding, folders, sinks
from quirework.sources.keyed_table import KeyedTable
from tests.archives import BOM, timestamp_at, make_df, make_edge_case_files
from tests.comparing import assert_rows

REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
EXPECTED_TEXTS = {
    "plain.txt": "Encoding: ascii\none\n\ntwo\n",
    "a%20b.txt": "one\r\ntwo\rthree",
    "b:%20c.txt": "colon\n",
    "p+q%20100%25.txt": "\n",
    "marked.txt": f"{BOM}Charset: ASCII\n{BOM}again",
    "only-mark.txt": BOM,
    "latin.txt": f"Charset: utf-8\n{REPLACEMENT_CHAR * 2} {REPLACEMENT_CHAR * 3} {REPLACEMENT_CHAR}\nend{REPLACEMENT_CHAR}",
    "cover.img": bytes(range(128)).decode() + REPLACEMENT_CHAR * 128,
    "not-packed.bz2": "just text\n",
    "sound.txt.gz": "Charset: UTF-8\n" + "packed café\n" * 3_000,
    "two-members.txt.gz": f"{BOM}a\r\nb{REPLACEMENT_CHAR}",
}
NOT_LOADED_PATHS_BY_STATUS = {
    "repaired": ["latin.txt", "cover.img", "two-members.txt.gz"],
    "empty": ["empty.txt", "hollow.txt.gz"],
    "unreadable": [
        "cut.txt.gz",
        "bad-sum.txt.gz",
        "fake.txt.gz",
        "zero.txt.gz",
        "lost.txt",
    ],
    "hidden": [".hidden.txt", "_draft=1.txt"],
    "nested": ["old/plain.txt", "year=1/deep.txt"],
}
EXPECTED_STATUSES = {path: "loaded" for path, _, _ in make_edge_case_files()} | {
    path: status
    for status, paths in NOT_LOADED_PATHS_BY_STATUS.items()
    for path in paths
}


@pytest.fixture
def drop_folder(tmp_path: Path) -> Path:
    landing_dir = tmp_path / "drop folder"
    for path, _, content in make_edge_case_files():
        if content is not None:
            (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
            (landing_dir / path).write_bytes(content)
    return landing_dir


def split_lines(text: str) -> list[str]:
    return re.findall(r"(?!\Z)([^\r\n]*)(?:\r\n|\r|\n|\Z)", text.removeprefix(BOM))


def test_read_books_returns_only_readable_visible_files(spark, drop_folder):
    assert_rows(
        folders.read_books(spark, str(drop_folder)), list(EXPECTED_TEXTS.items())
    )


def test_read_lines_matches_books_when_files_span_partitions(
    spark, drop_folder, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "16"})
    expected = [
        (name, line)
        for name, text in EXPECTED_TEXTS.items()
        for line in split_lines(text)
    ]
    assert_rows(folders.read_lines(spark, str(drop_folder)), expected)


def test_invalid_utf8_replacement_follows_unicode_recommendation(spark):
    # Generate synthetic file contents from the boundary values of the UTF-8 byte ranges.
    boundary_bytes = bytes.fromhex(
        "41 7f 80 8f 90 9f a0 bf c0 c1 c2 df e0 e1 ed ef f0 f1 f4 f5 ff"
    )
    rng = random.Random(2)
    contents = [
        bytes(rng.choices(boundary_bytes, k=rng.randint(1, 7))) for _ in range(5_000)
    ]
    files = [
        (str(index), timestamp_at(0), content) for index, content in enumerate(contents)
    ]
    decoded_df = decoding.filter_accepted_files(make_df(spark, "raw_files", files))
    expected = [(name, content.decode(errors="replace")) for name, _, content in files]
    assert_rows(decoded_df.select("file_name", "text"), expected)


def test_read_lines_accepts_single_file_path(spark, drop_folder):
    lines_df = folders.read_lines(spark, str(drop_folder / "a b.txt"))
    assert_rows(lines_df.select("line"), [("one",), ("two",), ("three",)])


@pytest.mark.parametrize("read", [folders.read_books, folders.read_lines])
def test_read_fails_if_file_is_deleted_after_listing(spark, tmp_path, read):
    (tmp_path / "fleeting.txt").write_text("soon gone")
    df = read(spark, str(tmp_path))
    (tmp_path / "fleeting.txt").unlink()
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        df.collect()


def test_word_count_by_format_supports_additional_codecs(spark, tmp_path):
    compressors = {
        "txt": bytes,
        "gz": gzip.compress,
        "bz2": bz2.compress,
        "deflate": zlib.compress,
    }
    (tmp_path / "texts").mkdir()
    for num_lines, (extension, compress) in enumerate(compressors.items(), start=1):
        (tmp_path / "texts" / f"a.{extension}").write_bytes(
            compress(b"hello world hello\n" * num_lines)
        )
    counts_df = count_words_by_format(
        spark, str(tmp_path / "texts"), str(tmp_path / "counts")
    )
    assert_rows(counts_df, [("hello", 20, 2, 4, 6, 8), ("world", 10, 1, 2, 3, 4)])
    written_df = sinks.read_word_counts(spark, str(tmp_path / "counts"))
    assert_rows(written_df, [("hello", 20), ("world", 10)])


def test_empty_directory_returns_no_books_or_lines(spark, tmp_path):
    assert folders.read_books(spark, str(tmp_path)).isEmpty()
    assert folders.read_lines(spark, str(tmp_path)).isEmpty()


def test_ingestion_is_idempotent_and_records_every_file(spark, odd_archive, tmp_path):
    for _ in range(2):
        manifest_df = ingest_book_files(spark, odd_archive, str(tmp_path))
        assert_rows(
            manifest_df.select("file_path", "status"), list(EXPECTED_STATUSES.items())
        )
    sizes = {row.file_path: row.content_bytes for row in manifest_df.collect()}
    assert (sizes["two-members.txt.gz"], sizes["a b.txt"], sizes["empty.txt"]) == (
        8,
        14,
        None,
    )

    store = IngestionStore(spark, str(tmp_path))
    assert_rows(store.corpus(), list(EXPECTED_TEXTS.items()))
    quarantine_reasons = dict(store.quarantine().collect())
    assert sorted(quarantine_reasons) == sorted(
        NOT_LOADED_PATHS_BY_STATUS["unreadable"]
    )
    assert all(quarantine_reasons.values())


def test_directory_ingestion_picks_up_new_and_corrected_files(
    spark, drop_folder, tmp_path
):
    store = IngestionStore(spark, str(tmp_path / "intake"))
    store.ingest(folders.read_drop_folder(spark, str(drop_folder)))
    expected_statuses = [
        entry for entry in EXPECTED_STATUSES.items() if entry[0] != "lost.txt"
    ]
    assert_rows(store.manifest().select("file_path", "status"), expected_statuses)

    (drop_folder / "new.txt").write_text("fresh")
    (drop_folder / "cut.txt.gz").write_bytes(
        (drop_folder / "sound.txt.gz").read_bytes()
    )
    store.ingest(folders.read_drop_folder(spark, str(drop_folder)))
    updated_texts = EXPECTED_TEXTS | {
        "new.txt": "fresh",
        "cut.txt.gz": EXPECTED_TEXTS["sound.txt.gz"],
    }
    assert_rows(store.corpus(), list(updated_texts.items()))
    assert store.quarantine().count() == 3


def test_encoding_audit_compares_declared_and_detected_encodings(spark, odd_archive):
    assert_rows(
        encoding_audit(spark, odd_archive),
        [
            ("ASCII", "ascii", 1, 25),
            ("ASCII", "utf8", 1, 26),
            ("UTF-8", "other", 1, 30),
            ("UTF-8", "utf8", 1, 39_015),
            ("(none)", "ascii", 4, 31),
            ("(none)", "utf8", 1, 3),
            ("(none)", "other", 2, 264),
        ],
    )


@pytest.mark.usefixtures("tight_limits")
def test_word_counts_are_globally_sorted_and_round_trip(spark, tmp_path):
    rows = [(f"{prefix}{n}", n) for prefix in ("b", "B", "\v", "9") for n in range(50)]
    output_dir = tmp_path / "counts"
    sinks.write_word_counts(
        make_df(spark, "word string, count bigint", rows), str(output_dir)
    )

    part_files = sorted(output_dir.glob("part-*"))
    assert len(part_files) > 1
    written_text = "".join(part_file.read_text() for part_file in part_files)
    assert written_text == "".join(f"{word}\t{count}\n" for word, count in sorted(rows))
    assert_rows(sinks.read_word_counts(spark, str(output_dir)), rows)


def test_publish_rejects_existing_directory_without_modifying_it(spark, tmp_path):
    (tmp_path / "precious").write_text("keep")
    with pytest.raises(FileExistsError):
        sinks.publish_table(spark.range(3), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["precious"]


def test_publish_rejects_concurrently_created_directory(spark, tmp_path):
    output_dir = tmp_path / "table"
    with pytest.raises(FileExistsError), filesystem.publishing(
        spark, str(output_dir)
    ) as staging_dir:
        spark.range(3).write.parquet(staging_dir)
        output_dir.mkdir()
    assert list(tmp_path.rglob("*")) == [output_dir]


def test_failed_write_publishes_nothing(spark, tmp_path):
    failing_df = spark.range(1).select(
        raise_error(lit("stopped")).cast("int").alias("value")
    )
    with pytest.raises(PySparkException, match="stopped"):
        sinks.publish_table(failing_df, str(tmp_path / "table"))
    assert not (tmp_path / "table").exists()


def test_upsert_keeps_latest_row_per_key_across_snapshots(spark, tmp_path):
    schema = "key int, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], loads_per_snapshot=2)
    assert table.read().isEmpty()
    expected_states = [{}]
    for load_id in range(4):
        rows = [(key, load_id) for key in range(load_id, load_id + 3)]
        table.upsert(make_df(spark, schema, rows))
        expected_states.append(expected_states[-1] | dict(rows))
    assert [path.name for path in tmp_path.glob("snapshot=*")] == ["snapshot=2"]
    for load_id, state in enumerate(expected_states[1:]):
        assert_rows(table.read(as_of=load_id), list(state.items()))


def test_scratch_path_is_under_shared_checkpoint_directory(spark):
    path = scratch.scratch_path(spark, "table")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert path.startswith(f"{checkpoint_dir}/")


def test_cluster_without_checkpoint_directory_rejects_scratch_but_allows_cleanup(
    spark, monkeypatch
):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(spark, "table")

    monkeypatch.setattr(scratch, "_run_folders", set())
    scratch.remove_scratch(spark)


def test_remove_scratch_preserves_directories_of_other_runs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path))
    monkeypatch.setattr(scratch, "_run_folders", set())
    (tmp_path / "quirework-of-another-run").mkdir()
    assert scratch.materialize(spark.range(3), "table").count() == 3
    scratch.remove_scratch(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["quirework-of-another-run"]


def test_rejects_oversized_stop_word_list(spark):
    stop_words_df = spark.range(archive.MAX_STOP_WORDS + 1).select(
        col("id").cast("string")
    )
    with pytest.raises(ValueError, match="stop list"):
        archive.read_stop_words(stop_words_df)
