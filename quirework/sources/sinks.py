"""Writers and readers for results. Writes are atomic and never modify an existing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, inline, substring_index

from quirework.filesystem import publishing


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and return a DataFrame that reads it back."""
    spark = df.sparkSession
    with publishing(spark, path) as staging_path:
        df.write.parquet(staging_path)
    return spark.read.schema(df.schema).parquet(path)


def write_word_counts(counts_df: DataFrame, path: str) -> None:
    """Write ``word<TAB>count`` lines, globally sorted by word in byte order across all files."""
    with publishing(counts_df.sparkSession, path) as staging_path:
        counts_df.orderBy("word").select(concat_ws("\t", "word", "count")).write.text(
            staging_path
        )


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word`` and ``count`` rows from the output of ``write_word_counts``."""
    return spark.read.text(path).select(
        substring_index("value", "\t", 1).alias("word"),
        substring_index("value", "\t", -1).cast("bigint").alias("count"),
    )


def read_postings(spark: SparkSession, path: str, *words: str) -> DataFrame:
    """Read ``word``, ``file_name`` and ``word_freq`` for ``words`` from a stored inverted index."""
    blocks_df = spark.read.parquet(path).filter(col("word").isin(*words))
    return blocks_df.select("word", inline("postings"))
