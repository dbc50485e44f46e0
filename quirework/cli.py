"""Command-line interface: ``python -m quirework <job> ...``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quirework.functions.text import (
    END_MARKER,
    ENGLISH_STOP_WORDS,
    START_MARKER,
    Tokenizer,
)
from quirework.operators.network import DEFAULT_WINDOW
from quirework.operators.weighting import TERMS_PER_VECTOR
from quirework.plans import gap_filling, reports
from quirework.plans.corpus_report import publish_corpus_report
from quirework.plans.ingest import IngestionStore
from quirework.plans.reports import Reports
from quirework.plans.vector_store import VectorStore
from quirework.queries.index import QUERIES, get_query_summary
from quirework.scratch import remove_scratch
from quirework.session import build_session
from quirework.sources.archive import read_stop_words
from quirework.sources.folders import read_books, read_drop_folder
from quirework.sources.sinks import publish_table
from quirework.streaming.books import (
    ArrivalsByLanguage,
    LiveAuthorDegrees,
    LiveCatalogue,
    SimilarArrivals,
)
from quirework.streaming.job import StreamingJob
from quirework.streaming.lines import DailyTopWords, RunningWordCount

MAX_DISPLAY_ROWS = 60
MAX_COLUMN_WIDTH = 70

BOOK_STREAMS = ("catalogue", "author-degrees", "similar-books")
STREAMS = ("word-count", "daily-top-words", "arrivals", *BOOK_STREAMS)

Job = Callable[[SparkSession, argparse.Namespace], Reports]


def _tokenizer(spark: SparkSession, args: argparse.Namespace) -> Tokenizer:
    stop_words = ENGLISH_STOP_WORDS
    if args.stop_words:
        stop_words = read_stop_words(spark.read.text(args.stop_words))
    return Tokenizer(
        stop_words, start_marker=args.start_marker, end_marker=args.end_marker
    )


def _run_word_count(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Count the words in text files and write sorted, tab-separated output."""
    count_fn = (
        reports.count_words_by_format
        if args.all_formats
        else reports.count_words_in_folder
    )
    counts = count_fn(spark, args.source, args.target)
    return {
        "written": counts.selectExpr(
            "count(*) AS distinct_words", "sum(count) AS words"
        )
    }


def _run_catalogue(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Catalogue a folder of books and report missing values and distributions."""
    return reports.build_catalogue_reports(read_books(spark, args.source))


def _run_similarity(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Compute term weights for a folder of books and find the most similar books."""
    books = read_books(spark, args.source)
    return reports.build_similarity_reports(
        books, _tokenizer(spark, args), args.book, args.terms
    )


def _run_store_vectors(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Initialize a vector store from a folder of books and apply any incremental changes."""
    store = VectorStore(spark, args.target)
    tokenizer = _tokenizer(spark, args)
    store.start_from(read_books(spark, args.source), tokenizer, args.terms)
    if args.deliveries:
        store.refresh(spark.read.parquet(args.deliveries), tokenizer)
    return {"stored": store.newest().vectors.selectExpr("count(*) AS vectors")}


def _run_query_vectors(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Run similarity queries against stored vectors, without reading the source books."""
    query_books = spark.createDataFrame(
        [(name,) for name in args.also], "file_name string"
    )
    results = VectorStore(spark, args.source).newest().answers(args.book, query_books)
    return {"answers": results.orderBy("question", "file_name", "place")}


def _run_network(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Build an author network for a folder of books, based on first release years."""
    return reports.build_network_reports(read_books(spark, args.source), args.window)


def _publish(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Publish the main table of each of the four analyses, resuming any earlier run."""
    books = read_books(spark, args.source)
    return {
        "published": publish_corpus_report(books, _tokenizer(spark, args), args.target)
    }


def _run_imputation(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Impute a missing header field from the books' terms."""
    books = read_books(spark, args.source)
    return gap_filling.impute_missing_values(books, _tokenizer(spark, args), args.field)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Ingest new files from a drop folder into a stored corpus."""
    store = IngestionStore(spark, args.target)
    store.ingest(read_drop_folder(spark, args.source))
    return {
        "files": store.manifest().groupBy("status").count(),
        "quarantine": store.quarantine(),
    }


def _create_streaming_job(
    spark: SparkSession, args: argparse.Namespace
) -> StreamingJob:
    def load_books() -> DataFrame:
        return read_books(spark, args.books)

    match args.name:
        case "word-count":
            return RunningWordCount(spark, args.target)
        case "daily-top-words":
            return DailyTopWords(spark, args.target, _tokenizer(spark, args).stop_words)
        case "arrivals":
            return ArrivalsByLanguage(spark, args.target)
        case "catalogue":
            return LiveCatalogue(spark, args.target, load_books())
        case "author-degrees":
            return LiveAuthorDegrees(spark, args.target, load_books())
        case _:
            return SimilarArrivals(
                spark, args.target, load_books(), _tokenizer(spark, args)
            )


def _stream(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Incrementally update a stored result as Parquet files land in a folder."""
    job = _create_streaming_job(spark, args)
    job.start(args.source, every=args.every).awaitTermination()
    return {args.name: job.result()}


def _run_query(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Run a named query over a folder of Parquet tables."""
    return {args.name: QUERIES[args.name](spark, args.source, **args.parameters)}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quirework", description=sys.modules["quirework"].__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, job: Job, uses_tokenizer: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("source", help="the input folder")
        subparser.add_argument(
            "--output", help="write the reports below this folder, as Parquet"
        )
        if uses_tokenizer:
            subparser.add_argument(
                "--stop-words", help="a text file with one stop word per line"
            )
            subparser.add_argument("--start-marker", default=START_MARKER)
            subparser.add_argument("--end-marker", default=END_MARKER)
        return subparser

    word_count = add_command("word-count", _run_word_count)
    word_count.add_argument("target", help="a folder that does not exist")
    word_count.add_argument(
        "--all-formats", action="store_true", help="also decode bz2, deflate"
    )
    add_command("catalogue", _run_catalogue)

    similarity = add_command("similarity", _run_similarity, uses_tokenizer=True)
    similarity.add_argument(
        "--book", default=reports.DEFAULT_BOOK, help="the book to start from"
    )
    similarity.add_argument(
        "--terms", type=int, default=TERMS_PER_VECTOR, help="terms per vector"
    )

    store = add_command("store-vectors", _run_store_vectors, uses_tokenizer=True)
    store.add_argument("target", help="the store's folder")
    store.add_argument(
        "--terms", type=int, default=TERMS_PER_VECTOR, help="terms per vector"
    )
    store.add_argument("--deliveries", help="a Parquet table of changes to the books")

    search = add_command("ask-vectors", _run_query_vectors)
    search.add_argument(
        "--book", default=reports.DEFAULT_BOOK, help="the book to start from"
    )
    search.add_argument(
        "--also", nargs="*", default=[], help="more books to find the nearest of"
    )

    network = add_command("network", _run_network)
    network.add_argument(
        "--window", type=int, default=DEFAULT_WINDOW, help="years of influence"
    )

    add_command("publish", _publish, uses_tokenizer=True).add_argument(
        "target", help="the tables' folder"
    )
    add_command("fill-gaps", _run_imputation, uses_tokenizer=True).add_argument(
        "field", choices=gap_filling.MODELS
    )
    add_command("ingest", _run_ingest).add_argument("target", help="the stored corpus")

    stream = add_command("stream", _stream, uses_tokenizer=True)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("target", help="the job's checkpoint and tables")
    stream.add_argument(
        "--books", help="the folder of books that the deliveries change"
    )
    stream.add_argument(
        "--every", help='keep running and look this often, such as "5 minutes"'
    )

    query = add_command("query", _run_query)
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("--target", help="where a query that keeps tables keeps them")
    query.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="such as window=10",
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(f"{name}: {get_query_summary(name)}" for name in QUERIES)
    return parser


def _get_query_parameters(args: argparse.Namespace) -> dict[str, str | int]:
    """Build a query's keyword arguments from ``--target`` and ``--set``."""
    _, _, *optional_params = inspect.signature(QUERIES[args.name]).parameters.values()
    defaults = {parameter.name: parameter.default for parameter in optional_params}
    if args.target and "target" not in defaults:
        raise ValueError(
            f"{args.name} keeps no tables; use --output to save its result"
        )
    kwargs = {"target": args.target} if args.target else {}
    for name, _, value in (setting.partition("=") for setting in args.set):
        if name not in defaults:
            raise ValueError(
                f"{args.name} takes {', '.join(defaults) or 'nothing'}, not {name}"
            )
        kwargs[name] = int(value) if isinstance(defaults[name], int) else value
    return kwargs


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.job is _stream and args.name in BOOK_STREAMS and not args.books:
        parser.error(f"the {args.name} stream needs --books to start from")
    if args.job is _run_query:
        try:
            args.parameters = _get_query_parameters(args)
        except ValueError as error:
            parser.error(str(error))
    return args


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job, and either write its reports in full or show their first rows."""
    for name, report in args.job(spark, args).items():
        if args.output:
            publish_table(report, f"{args.output}/{name}")
        else:
            print(name)
            report.show(MAX_DISPLAY_ROWS, MAX_COLUMN_WIDTH)


def main(argv: Sequence[str] | None = None) -> int:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("quirework").setLevel(logging.INFO)
    with build_session() as spark:
        try:
            run(spark, args)
        except FileExistsError as error:
            print(f"quirework: {error}", file=sys.stderr)
            return 1
        finally:
            remove_scratch(spark)
    return 0
