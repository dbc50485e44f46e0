"""Command-line interface: ``python -m quirework.llm <tables> <output> <query>``."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quirework.llm import queries
from quirework.scratch import short_lived_scratch
from quirework.session import build_session
from quirework.sources.sinks import publish_table

QUERIES = {
    query.__name__: query
    for query in (
        queries.url_verdicts,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.duplicate_classes,
        queries.benchmark_matches,
        queries.language_model_scores,
        queries.stored_tokens,
        queries.packed_pieces,
        queries.chat_perspectives,
        queries.nearest_vectors,
    )
}


def build_job_parser(description: str) -> argparse.ArgumentParser:
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(description=description, formatter_class=formatter)
    parser.add_argument("tables", help="the folder of Parquet tables")
    parser.add_argument("output", help="a folder for the result, which must not exist")
    return parser


def run_job(
    job: Callable[[SparkSession, str], DataFrame], args: argparse.Namespace
) -> None:
    """Run a job, publish its result as Parquet and clean up its intermediate tables."""
    with build_session() as spark, short_lived_scratch(spark):
        publish_table(job(spark, args.tables), args.output)


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_job_parser(
        "\n".join(f"{name}: {query.__doc__}" for name, query in QUERIES.items())
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of those above"
    )
    args = parser.parse_args(argv)
    run_job(QUERIES[args.query], args)
