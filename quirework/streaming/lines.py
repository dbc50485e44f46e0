"""Streaming jobs that process lines of text."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from quirework.functions.dates import to_utc_date
from quirework.operators.ranking import top_n_per_group
from quirework.operators.words import content_words, tokenize_words
from quirework.sources.keyed_table import KeyedTable
from quirework.streaming.job import StreamingJob


class RunningWordCount(StreamingJob):
    """Maintain a running count and the first and last load timestamps for each word."""

    input_table = "text_lines"
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "word string, count bigint, first_loaded_at timestamp, last_loaded_at timestamp"
        self._totals = KeyedTable(spark, f"{folder}/word_counts", schema, ["word"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            tokenize_words(stream_df, "loaded_at")
            .groupBy("word")
            .agg(
                count("*").alias("count"),
                F.min("loaded_at").alias("first_loaded_at"),
                F.max("loaded_at").alias("last_loaded_at"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.upsert(batch_df)

    def result(self) -> DataFrame:
        return self._totals.read()


class DailyTopWords(StreamingJob):
    """Maintain the ``n`` most frequent content words per UTC day, including late data.

    Counts only increase, so a day's new top words must come from its previous top words or those
    updated in the micro-batch. All other counts stay in the state store and need no re-ranking.
    """

    input_table = "text_lines"
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, stop_words: Collection[str], n: int = 10
    ) -> None:
        super().__init__(spark, folder)
        self._stop_words = stop_words
        self._n = n
        schema = "load_day date, place int, word string, count bigint"
        self._leaders = KeyedTable(
            spark, f"{folder}/top_words", schema, ["load_day", "place"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        dated_df = stream_df.withColumn("load_day", to_utc_date(col("loaded_at")))
        words_df = content_words(dated_df, self._stop_words, "load_day")
        return words_df.groupBy("load_day", "word").count()

    def _leading(self, counts_df: DataFrame) -> DataFrame:
        return top_n_per_group(
            counts_df, ["load_day"], self._n, [desc("count"), "word"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = self._leading(batch_df).unionByName(self._leaders.read())
        latest_counts_df = candidates_df.groupBy("load_day", "word").agg(
            F.max("count").alias("count")
        )
        self._leaders.upsert(self._leading(latest_counts_df))

    def result(self) -> DataFrame:
        return self._leaders.read()
