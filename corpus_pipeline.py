"""Preprocess raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory of corpus tables. The cheap filters run first, so that deduplication
does not waste time on low-quality documents or keep a toxic duplicate over a clean one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quirework.llm import packing, queries
from quirework.llm.cli import build_job_parser, run_job
from quirework.llm.decontamination import Benchmark
from quirework.llm.jaccard_join import JaccardJoin
from quirework.llm.quality import QualityClassifier
from quirework.llm.tokenizing import Vocabulary
from quirework.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return QualityClassifier.train(docs).keep_good(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return queries.train_toxicity_chain(spark, sf_dir).keep_harmless(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return JaccardJoin(docs).keep_one_per_class()


def drop_benchmark_quotations(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return Benchmark(queries.read_table(spark, sf_dir, "benchmark")).keep_clean(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ids and position, as input for ``packing.assemble_sequences``."""
    return packing.pack_chunks(
        packing.chunk_documents(docs, Vocabulary(), queries.PACKED_END_ID)
    )


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_quotations),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    run_job(run, build_job_parser(__doc__.splitlines()[0]).parse_args())
