"""Tests for the shuffle volume and intermediate storage of jobs. All books are synthetic."""

from __future__ import annotations

import random
import time
from collections.abc import Callable
from contextlib import suppress
from itertools import pairwise, product
from pathlib import Path

import pytest

from quirework import scratch, settings
from quirework.functions.text import Tokenizer
from quirework.operators import graphs
from quirework.operators.similarity import blocks, prefixes, threshold, tile
from quirework.operators.similarity.vectors import VectorSet, score_pairs
from quirework.operators.weighting import TfIdf
from quirework.plans.vector_store import VectorStore
from quirework.queries.index import QUERIES, get_query_sql
from tests.archives import VOCABULARY, book, make_df, write_archive
from tests.comparing import assert_rows, assert_tables_equal, run_sql

WORDS = ["".join(pair) for pair in product(VOCABULARY[:50], repeat=2)]


def make_books_df(spark, texts: list[list[str]]):
    return make_df(
        spark, "ebooks", [(f"{n:03}", " ".join(words)) for n, words in enumerate(texts)]
    )


@pytest.fixture(scope="module")
def wordy_archive(tmp_path_factory) -> str:
    """Write an archive where almost all book pairs share terms and term data far exceeds ID size."""
    rng = random.Random(4)
    ebooks = [(f"{n}.txt", " ".join(rng.choices(WORDS, k=300))) for n in range(240)]
    return write_archive(tmp_path_factory.mktemp("wordy"), ebooks=ebooks)


@pytest.fixture
def shuffled(spark) -> Callable[[Callable], tuple]:
    """Return a function that runs an action and returns its result and shuffle bytes written."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir) for local_dir in disk_manager.localDirsString()]

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    def measure_shuffle(action: Callable) -> tuple:
        existing_files = list_shuffle_files()
        result = action()
        shuffle_bytes = 0
        for file in list_shuffle_files() - existing_files:
            with suppress(FileNotFoundError):
                shuffle_bytes += file.stat().st_size
        return result, shuffle_bytes

    return measure_shuffle


@pytest.fixture
def held_tables(monkeypatch, tmp_path) -> Callable[[], list[str]]:
    """Return a function that lists the labels of the test's scratch tables still on disk."""
    scratch_dir = tmp_path / "scratch"
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(scratch_dir))
    return lambda: sorted(
        path.name.rpartition("-")[0] for path in scratch_dir.glob("*/*")
    )


@pytest.fixture
def held_at_each_store(monkeypatch, held_tables) -> list[list[str]]:
    """Record a snapshot of ``held_tables`` after each materialization during a test."""
    snapshots, original_store = [], scratch._store

    def store_spy(*args):
        stored = original_store(*args)
        snapshots.append(held_tables())
        return stored

    monkeypatch.setattr(scratch, "_store", store_spy)
    return snapshots


@pytest.fixture
def lasting_shuffles(spark) -> Callable[[], set[Path]]:
    """Return a function that waits for Spark's cleanup and lists the test's leaked shuffle files."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir) for local_dir in disk_manager.localDirsString()]

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    def find_leaked_files() -> set[Path]:
        deadline = time.monotonic() + 10
        while (
            remaining := list_shuffle_files() - existing_files
        ) and time.monotonic() < deadline:
            time.sleep(0.1)
        return remaining

    existing_files = list_shuffle_files()
    return find_leaked_files


@pytest.mark.parametrize("sparse_share", [0.0, 1000.0])
def test_author_vectors_are_not_replicated_per_window_year(
    spark, tmp_path, configure, monkeypatch, sparse_share
):
    configure({settings.ROWS_PER_KEY.key: "100", settings.VECTORS_PER_BLOCK.key: "25"})
    monkeypatch.setattr(tile, "SPARSE_SHARE", sparse_share)
    rng = random.Random(2)
    num_authors = 60
    num_terms = 20
    bodies = [" ".join(rng.sample(WORDS[:30], num_terms)) for _ in range(num_authors)]
    ebooks = [
        (f"{n}.txt", book(body, Author=f"Author {n}", Release_Date=1990 + n % 9))
        for n, body in enumerate(bodies)
    ]
    archive = write_archive(tmp_path, ebooks=ebooks)
    entry_counts = []
    original_init = blocks.EntryBlocks.__init__

    def init_spy(self, entries, *key) -> None:
        entry_counts.append(entries.count())
        original_init(self, entries, *key)

    monkeypatch.setattr(blocks.EntryBlocks, "__init__", init_spy)
    expected = run_sql(get_query_sql("closest_influencers"), archive)
    assert_tables_equal(QUERIES["closest_influencers"](spark, archive), expected)
    assert entry_counts == [num_authors * num_terms]


def test_prefix_only_matches_are_pruned_within_tile(spark, configure):
    configure({settings.ROWS_PER_KEY.key: "10", settings.VECTORS_PER_BLOCK.key: "25"})
    # Books in the same row, column or diagonal of an 8x8 grid share a third of their terms.
    cells = [(a, 8 + b, 16 + (a + b) % 8) for a, b in product(range(8), repeat=2)]
    texts = [[WORDS[3 * line + n] for line in cell for n in range(3)] for cell in cells]
    vectors = VectorSet.of(
        TfIdf(make_books_df(spark, [*texts, texts[0]]), Tokenizer()).vectors()
    )
    assert (
        prefixes.generate_candidate_pairs(
            vectors.table, threshold.get_cosine_floor(0.5)
        ).count()
        == 1
    )
    assert [
        set(edge) for edge in threshold.find_connecting_edges_above(vectors).collect()
    ] == [{"000", "064"}]


def test_scoring_one_pair_does_not_shuffle_other_vectors(spark, configure, shuffled):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(3)
    books = make_books_df(spark, [rng.choices(WORDS, k=200) for _ in range(200)])
    vectors = VectorSet.of(TfIdf(books, Tokenizer()).vectors()).table
    pair = vectors.filter("id = '007'").selectExpr("number", "number AS other_number")
    (scored,), shuffle_bytes = shuffled(lambda: score_pairs(pair, vectors).collect())
    assert scored.cosine_similarity == pytest.approx(1)
    assert 0 < shuffle_bytes < 50_000


def test_vector_store_does_not_copy_vectors_to_scratch(spark, tmp_path, monkeypatch):
    labels = []
    original_scratch_path = scratch.scratch_path

    def scratch_path_spy(session, label: str) -> str:
        labels.append(label)
        return original_scratch_path(session, label)

    monkeypatch.setattr(scratch, "scratch_path", scratch_path_spy)
    store = VectorStore(spark, str(tmp_path / "store"))
    store.start_from(make_books_df(spark, [WORDS[:3], WORDS[2:6]]), Tokenizer())
    assert "vectors" not in labels
    assert (store.newest().vectors.count(), store.newest().postings.count()) == (2, 7)


@pytest.mark.parametrize("name", ["all_pairs_cosine", "pair_dot_products"])
def test_all_pairs_queries_do_not_shuffle_vectors_per_tile(
    spark, wordy_archive, configure, shuffled, name
):
    configure({settings.VECTORS_PER_BLOCK.key: "40"})
    pairs = QUERIES[name](spark, wordy_archive)
    _, shuffle_bytes = shuffled(pairs.toArrow)
    assert shuffle_bytes == 0
    assert_tables_equal(pairs, run_sql(get_query_sql(name), wordy_archive))


def test_vector_intermediates_are_deleted_before_listing_pairs(
    spark, wordy_archive, held_tables
):
    pairs = QUERIES["pair_dot_products"](spark, wordy_archive)
    assert held_tables() == ["blocks", "vectors"]
    assert_tables_equal(
        pairs, run_sql(get_query_sql("pair_dot_products"), wordy_archive)
    )


def test_failed_step_deletes_only_its_provisional_tables(
    spark, held_tables, lasting_shuffles
):
    source_df = scratch.materialize(spark.range(9), "earlier")

    def build():
        return scratch.materialize(source_df.repartition(3), "lent")

    with pytest.raises(KeyError), scratch.provisional(spark, build) as provisional_df:
        retained_df = scratch.materialize(provisional_df.repartition(2), "kept")
        raise KeyError
    assert held_tables() == ["earlier", "kept"]
    assert not lasting_shuffles()
    assert spark.conf.get(scratch.SHUFFLE_CLEANUP) == "false"
    assert retained_df.count() == 9


def test_community_detection_stores_no_postings_and_deletes_blocks(
    spark, wordy_archive, configure, held_at_each_store
):
    configure(
        {settings.ROWS_PER_KEY.key: "1000", settings.VECTORS_PER_BLOCK.key: "200"}
    )
    assert QUERIES["book_communities"](spark, wordy_archive).count() == 240
    assert any("blocks" in labels for labels in held_at_each_store)
    assert not any("postings" in labels for labels in held_at_each_store)
    assert not any({"blocks", "routes"} <= set(labels) for labels in held_at_each_store)


def test_shortest_paths_cleans_up_old_checkpoints_and_shuffle_files(
    spark, held_at_each_store, lasting_shuffles
):
    chain = [f"{n:02}" for n in range(4 * graphs.CHECKPOINT_INTERVAL)]
    vertices = make_df(spark, "id string", [(name,) for name in chain])
    edges = make_df(spark, "id string, other string", list(pairwise(chain)))
    paths = graphs.shortest_paths(vertices, edges, chain[0])
    assert max(labels.count("graph-state") for labels in held_at_each_store) == 2
    assert not lasting_shuffles()
    assert_rows(paths, list(zip(chain, range(len(chain)), [None, *chain])))


@pytest.mark.parametrize(
    "name", ["book_centrality", "book_communities", "reading_paths"]
)
def test_term_tables_are_deleted_before_graph_iteration(
    spark, wordy_archive, configure, held_at_each_store, name
):
    configure({settings.ROWS_PER_KEY.key: "1000"})
    assert QUERIES[name](spark, wordy_archive).count() == 240
    first_step_labels = next(
        labels for labels in held_at_each_store if "graph-state" in labels
    )
    assert set(first_step_labels) <= {
        "vertices",
        "neighbours",
        "links",
        "routes",
        "graph-state",
    }
