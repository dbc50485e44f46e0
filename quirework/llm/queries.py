"""Queries that run each operator with production settings on a folder of Parquet tables.

The tables are ``documents``, ``labels``, ``benchmark``, ``pages``, ``conversations`` and
``embeddings``. Queries that are fully or partly expressible in SQL have a DuckDB reference query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from quirework.llm import chat, packing, toxicity
from quirework.llm.decontamination import Benchmark
from quirework.llm.jaccard_join import JaccardJoin
from quirework.llm.language_model import LanguageModel
from quirework.llm.neighbours import NeighbourIndex
from quirework.llm.quality import QualityClassifier
from quirework.llm.token_store import TokenStore
from quirework.llm.tokenizing import Vocabulary
from quirework.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    UrlFilter,
    label_by_host_words,
)
from quirework.scratch import scratch_path
from quirework.sources.archive import ensure_min_partitions

URL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
STORED_END_ID = 2
PACKED_END_ID = 0
HOLDOUT_MODULUS = 10
QUERY_SAMPLE_MODULUS = 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, folder, "documents"), "doc_id")


URL_RULINGS_SQL = """
WITH rules (verdict, host, path) AS (VALUES
    ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
    ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path,
       arg_max(r.host || r.path, length(r.host || r.path)) AS rule,
       arg_max(r.verdict, length(r.host || r.path)) AS verdict
FROM parts p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
GROUP BY ALL
"""


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using URL rules or a tree model trained on host keyword labels."""
    pages = read_table(spark, folder, "pages")
    return UrlFilter.train(label_by_host_words(pages)).judge(pages, URL_RULES)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a classifier weakly supervised by heuristics."""
    documents = read_documents(spark, folder)
    return QualityClassifier.train(documents).score(documents)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items quoted in each document and their positions."""
    return Benchmark(read_table(spark, folder, "benchmark")).find_in(
        read_documents(spark, folder)
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under a language model trained on a 90% split."""
    documents = read_documents(spark, folder)
    is_held_out = (crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS).eqNullSafe(0)
    model = LanguageModel.train(documents.filter(~is_held_out))
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to a token store, read it back, and return each document's checksum."""
    documents = read_table(spark, folder, "documents")
    path = scratch_path(spark, "tokens")
    stored = TokenStore.write(documents, path, Vocabulary(), STORED_END_ID).read()
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def train_toxicity_chain(spark: SparkSession, folder: str) -> toxicity.ToxicityChain:
    """Train a classifier chain on labelled documents: abuse categories, then overall toxicity."""
    documents, labels = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    examples = toxicity.with_categories(
        toxicity.sample_labelled_examples(documents, labels)
    )
    return toxicity.ToxicityChain.train(
        examples, [*toxicity.SEED_WORDS, "veiled", "toxic"]
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability per abuse category and whether it is toxic."""
    return train_toxicity_chain(spark, folder).score(read_documents(spark, folder))


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents linked to it."""
    return JaccardJoin(read_documents(spark, folder)).classes()


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position."""
    chunks = packing.chunk_documents(
        read_documents(spark, folder), Vocabulary(), PACKED_END_ID
    )
    return packing.pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation as training data from each speaker's perspective."""
    return chat.render_speaker_views(read_table(spark, folder, "conversations"))


NEAREST_VECTORS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x != 0 FOR x IN embedding])
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector) AS score
    FROM usable q JOIN usable c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of each vector whose id is a multiple of 20."""
    vectors = read_table(spark, folder, "embeddings")
    return NeighbourIndex.build(vectors).search(
        vectors.filter(col("vec_id") % QUERY_SAMPLE_MODULUS == 0)
    )
