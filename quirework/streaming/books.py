"""Streaming jobs that process deliveries of new, corrected and withdrawn books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    explode,
    lit,
    unix_micros,
)

from quirework import filesystem
from quirework.functions import headers
from quirework.functions.dates import SECONDS_PER_DAY, to_utc_date
from quirework.functions.text import Tokenizer
from quirework.operators import network
from quirework.operators.catalogue import (
    CATALOGUE_FIELDS,
    book_catalogue,
    fill_missing_label,
)
from quirework.operators.similarity.nearest import (
    DEFAULT_NUM_NEIGHBOURS,
    find_nearest_for_queries,
)
from quirework.operators.similarity.vectors import normalize_vectors
from quirework.plans.maintenance import CATALOGUE_SCHEMA, BookTable
from quirework.plans.vector_store import VectorStore
from quirework.sources.keyed_table import KeyedTable
from quirework.sources.sinks import publish_table
from quirework.streaming.job import StreamingJob

WINDOW_DAYS = 7
MATCH_SCHEMA = (
    "delivery_id bigint, place int, other_book string, cosine_similarity double"
)


class LiveCatalogue(StreamingJob):
    """Maintains a catalogue that is initialized from ``books`` and updated from deliveries."""

    input_table = "book_deliveries"

    def __init__(self, spark: SparkSession, folder: str, books: DataFrame) -> None:
        super().__init__(spark, folder)
        payload_schema = f"{CATALOGUE_SCHEMA}, release_year int"
        self._entries = BookTable(spark, f"{folder}/catalogue", payload_schema)
        self._entries.start_from(book_catalogue(books))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return book_catalogue(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._entries.apply(batch_df)

    def result(self) -> DataFrame:
        columns = ["file_name", *CATALOGUE_FIELDS, "release_year", "delivery_id"]
        return self._entries.current().select(columns)


class LiveAuthorDegrees(StreamingJob):
    """Maintains each author's first release year and graph degrees as deliveries arrive.

    A new author changes the degrees of every author within the window, so each batch publishes a
    full degree table. It is computed from the stored authors and years, without rereading texts.
    """

    input_table = "book_deliveries"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        books: DataFrame,
        window: int = network.DEFAULT_WINDOW,
    ) -> None:
        super().__init__(spark, folder)
        self._window = window
        self._credits = BookTable(
            spark, f"{folder}/credits", "author string, release_year int"
        )
        self._credits.start_from(network.extract_authorship(books))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return network.extract_authorship(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._credits.apply(batch_df)
        self._publish_degrees()

    def _publish_degrees(self) -> str:
        load_id = self._credits.last_load()
        path = f"{self.folder}/degrees/as_of={load_id}"
        if not filesystem.exists(self.spark, path):
            authors_df = network.build_author_vertices(
                self._credits.current(as_of=load_id)
            )
            publish_table(
                network.compute_author_degrees(authors_df, self._window).drop(
                    "total_degree"
                ),
                path,
            )
        return path

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self._publish_degrees())


class ArrivalsByLanguage(StreamingJob):
    """Counts delivered books per language in 7-day sliding windows starting at each UTC midnight.

    Also counts the deliveries that arrived more than a day late.
    """

    input_table = "book_deliveries"
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "window_start date, language string, deliveries bigint, late_deliveries bigint"
        self._weeks = KeyedTable(
            spark, f"{folder}/arrivals", schema, ["window_start", "language"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        delay_micros = unix_micros("received_at") - unix_micros("changed_at")
        window_starts = F.transform(
            lit(list(range(WINDOW_DAYS))),
            lambda day_offset: date_sub("day", day_offset),
        )
        return (
            stream_df.filter(~col("withdrawn"))
            .select(
                "delivery_id",
                to_utc_date(col("changed_at")).alias("day"),
                fill_missing_label(headers.language(col("text"))).alias("language"),
                (delay_micros > SECONDS_PER_DAY * 1_000_000).alias("late"),
            )
            .dropDuplicates(["delivery_id"])
            .withColumn("window_start", explode(window_starts))
            .groupBy("window_start", "language")
            .agg(
                count("*").alias("deliveries"),
                count_if("late").alias("late_deliveries"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._weeks.upsert(batch_df)

    def result(self) -> DataFrame:
        return self._weeks.read()


class SimilarArrivals(StreamingJob):
    """Finds each incoming book's ``k`` nearest neighbours in the static ``books`` corpus.

    Matches with the same file name are excluded. Incoming books are weighted using the static
    corpus's vocabulary, so their matches do not depend on other deliveries. The corpus is indexed
    once in the job's folder, so a restart does not reread its texts. Each batch idempotently
    appends one folder to the ``matches`` table.
    """

    input_table = "book_deliveries"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        books: DataFrame,
        tokenizer: Tokenizer,
        k: int = DEFAULT_NUM_NEIGHBOURS,
    ) -> None:
        super().__init__(spark, folder)
        self._k = k
        vector_store = VectorStore(spark, f"{folder}/corpus")
        vector_store.start_from(books, tokenizer)
        self._model = vector_store.model(tokenizer)
        self._postings = vector_store.newest().postings
        self._matches = f"{folder}/matches"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        deliveries_df = stream_df.filter(~col("withdrawn")).select(
            "delivery_id", "file_name", "text"
        )
        return deliveries_df.dropDuplicates(["delivery_id"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        path = f"{self._matches}/batch={batch_id}"
        if filesystem.exists(self.spark, path):
            # A replayed batch must still be consumed to record its IDs in the deduplication state.
            batch_df.count()
            return
        vectors_df = self._model.vectors_of(batch_df, ["delivery_id", "file_name"])
        matches_df = find_nearest_for_queries(
            normalize_vectors(vectors_df), self._postings, self._k, key="delivery_id"
        )
        publish_table(matches_df.withColumnRenamed("other", "other_book"), path)

    def result(self) -> DataFrame:
        if not filesystem.exists(self.spark, self._matches):
            return self.spark.createDataFrame([], MATCH_SCHEMA)
        return self.spark.read.schema(MATCH_SCHEMA).parquet(self._matches).drop("batch")
