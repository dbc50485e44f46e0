"""End-to-end CLI tests, from a directory of text files to the output reports."""

from __future__ import annotations

import math
import subprocess
import sys
from pathlib import Path

import pytest

from quirework import cli
from quirework.queries.index import QUERIES
from tests.archives import timestamp_at, book, write_rows
from tests.comparing import assert_rows

BOOKS = {
    "1.txt": book(
        "apple apple banana", Title="Orchard", Author="Ann", Release_Date=2000
    ),
    "2.txt": book(
        "Apple, cherry!", Title="Pie", Author="Bob", Release_Date=2002, Language="Dutch"
    ),
    "10.txt": book("banana cherry cherry", Author="Cy", Release_Date=2010),
}


@pytest.fixture
def source(tmp_path: Path) -> Path:
    books_dir = tmp_path / "books"
    books_dir.mkdir()
    for name, text in BOOKS.items():
        (books_dir / name).write_text(text)
    return books_dir


@pytest.fixture
def reports_of(spark, tmp_path):
    def run_cli(*args: object) -> dict:
        output_dir = tmp_path / "reports"
        cli.run(
            spark, cli.parse_arguments([*map(str, args), "--output", str(output_dir)])
        )
        return {
            path.name: spark.read.parquet(str(path)) for path in output_dir.iterdir()
        }

    return run_cli


def test_word_count_runs_as_module_and_does_not_overwrite_output(tmp_path):
    input_path = tmp_path / "in.txt"
    input_path.write_text("b a\nB a!\n")
    command = [
        sys.executable,
        "-m",
        "quirework",
        "word-count",
        input_path,
        tmp_path / "out",
    ]
    for expected_code in (0, 1):
        result = subprocess.run(
            command, cwd=Path(cli.__file__).parents[1], check=False, timeout=300
        )
        assert result.returncode == expected_code
        output = "".join(
            part.read_text() for part in sorted(tmp_path.glob("out/part-*"))
        )
        assert output == "B\t1\na\t2\nb\t1\n"


def test_catalogue(reports_of, source):
    reports = reports_of("catalogue", source)
    assert_rows(reports["books_loaded"], [(3,)])
    assert_rows(reports["catalogue"].select("title"), [("Orchard",), ("Pie",), (None,)])
    assert_rows(
        reports["metadata_missing"].filter("field = 'title'"), [("title", 1, 3, 33.33)]
    )
    assert_rows(reports["books_per_year"], [(2000, 1, 1), (2002, 1, 2), (2010, 1, 3)])
    assert_rows(reports["language_distribution"], [("Dutch", 1, 1)])
    assert_rows(reports["avg_title_length"], [(2, 5.0)])


def test_similarity(reports_of, source, tmp_path):
    stop_words_path = tmp_path / "stop.txt"
    stop_words_path.write_text("banana\n")
    reports = reports_of(
        "similarity", source, "--book", "1.txt", "--stop-words", stop_words_path
    )
    assert_rows(reports["books_loaded"], [(3, 3)])
    assert_rows(reports["book_vector"].select("word"), [("apple",)])
    assert_rows(reports["similar_books"], [(1, "2.txt", math.sqrt(0.5))])
    assert reports["top_similar_pairs"].count() == 2
    assert reports["weight_leaders"].count() == 4 + 2 + 4


def test_stored_vectors_are_queryable_after_source_files_are_deleted(
    reports_of, source, tmp_path
):
    write_rows(
        tmp_path / "new",
        "book_deliveries",
        [(1, "3.txt", timestamp_at(0), timestamp_at(0), False, "apple")],
    )
    options = ["--terms", 1, "--deliveries", tmp_path / "new"]
    assert_rows(
        reports_of("store-vectors", source, tmp_path / "store", *options)["stored"],
        [(4,)],
    )
    for file in source.iterdir():
        file.unlink()
    answers_df = reports_of("ask-vectors", tmp_path / "store", "--book", "3.txt")[
        "answers"
    ]
    # The new book lowers the IDF of "apple", so the top term of 2.txt becomes "cherry".
    assert_rows(
        answers_df.filter("file_name = '3.txt'").select("question", "place", "answer"),
        [("vector", 1, "apple"), ("nearest", 1, "1.txt")],
    )


def test_network(reports_of, source):
    reports = reports_of("network", source, "--window", 8)
    assert_rows(reports["author_coverage"], [(3, 3, 0, 0, 0)])
    edges = [(1, "Ann", "Bob", 2000, 2002, 2), (2, "Bob", "Cy", 2002, 2010, 8)]
    assert_rows(reports["earliest_edges"], edges)
    assert_rows(reports["degree_summary"], [(3, 2, 2 / 3, 2 / 3, 1, 1)])
    assert_rows(reports["window_sweep"].select("edges"), [(0,), (1,), (1,), (3,), (3,)])
    assert (
        reports["degree_leaders"].count() == 3 * reports["author_degrees"].count() == 9
    )


def test_ingest(reports_of, source, tmp_path):
    assert_rows(
        reports_of("ingest", source, tmp_path / "corpus")["files"], [("loaded", 3)]
    )


def test_publish(reports_of, source, tmp_path):
    published_df = reports_of("publish", source, tmp_path / "tables")["published"]
    assert_rows(published_df.filter("table_name = 'top_terms'"), [("top_terms", 6, 3)])


def test_fill_gaps(reports_of, source):
    assert set(reports_of("fill-gaps", source, "year")) == {
        "predictions",
        "held_out_quality",
    }


def test_named_query_prints_result(spark, odd_archive, capsys):
    cli.run(spark, cli.parse_arguments(["query", odd_archive, "most_common_language"]))
    assert "English" in capsys.readouterr().out


def test_named_query_accepts_parameters(reports_of, odd_archive):
    reports = reports_of("query", odd_archive, "influence_edges", "--set", "window=1")
    assert_rows(reports["influence_edges"].select("year_gap").distinct(), [(1,)])


def test_stream_bootstraps_from_books_directory(reports_of, source, tmp_path):
    landing_dir = tmp_path / "landing"
    deliveries = [(1, "1.txt", timestamp_at(0), timestamp_at(1), True, None)]
    deliveries += [
        (2, "3.txt", timestamp_at(0), timestamp_at(1), False, book("", Title="New"))
    ]
    write_rows(landing_dir / "0.parquet", "book_deliveries", deliveries)
    reports = reports_of(
        "stream", landing_dir, "catalogue", tmp_path / "job", "--books", source
    )
    titles_df = reports["catalogue"].select("file_name", "title")
    assert_rows(titles_df, [("2.txt", "Pie"), ("3.txt", "New"), ("10.txt", None)])


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        cli.parse_arguments(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(f"\n{name}: " in help_text for name in QUERIES)


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("query tables corpus_size --target somewhere", "keeps no tables"),
        ("query tables author_degrees --set years=3", "takes window, not years"),
        ("query tables author_degrees --set window=wide", "'wide'"),
        ("stream landing catalogue job", "needs --books"),
    ],
)
def test_rejects_invalid_arguments_before_starting_spark(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.parse_arguments(arguments.split())
    assert complaint in capsys.readouterr().err
