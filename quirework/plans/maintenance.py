"""Tables maintained incrementally from the change feed of deliveries.

Each table is initialized once from the original corpus and then accepts deliveries in batches of
any size and order. Loads are idempotent, so an interrupted load can simply be rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, explode, lit, zeroifnull

from quirework import filesystem
from quirework.functions.text import Tokenizer
from quirework.operators.catalogue import CATALOGUE_FIELDS, extract_header_fields
from quirework.operators.deliveries import (
    EVENT_SCHEMA,
    to_initial_deliveries,
    filter_newer_deliveries,
    build_version_history,
)
from quirework.operators.joins import broadcast_if_small
from quirework.operators.weighting import smoothed_idf
from quirework.sources.keyed_table import KeyedTable

CATALOGUE_SCHEMA = ", ".join(f"{field} string" for field in CATALOGUE_FIELDS)


class BookTable(KeyedTable):
    """The latest version of each book, with the data columns defined by ``payload_schema``.

    A withdrawn book is kept as a tombstone, so a late-arriving older delivery cannot restore it.
    """

    def __init__(
        self, spark: SparkSession, path: str, payload_schema: str = "text string"
    ) -> None:
        super().__init__(
            spark, path, f"{EVENT_SCHEMA}, {payload_schema}", ["file_name"]
        )

    def start_from(self, books: DataFrame) -> None:
        """Load the original corpus, unless the table is already initialized."""
        if self.last_load() < 0:
            self.upsert(to_initial_deliveries(books))

    def apply(self, deliveries: DataFrame) -> None:
        """Insert, update and soft-delete books, reading only the version columns of stored rows."""
        self.upsert(filter_newer_deliveries(deliveries, self.read()))

    def current(self, as_of: int | None = None) -> DataFrame:
        """Return the books that are not withdrawn."""
        return self.read(as_of).filter(~col("withdrawn")).drop("withdrawn")


class CatalogueHistory:
    """SCD Type 2 history of each book's catalogue entry, with a validity period per version."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        version_schema = "event_no bigint, version_no int, valid_to timestamp"
        schema = f"{EVENT_SCHEMA}, {CATALOGUE_SCHEMA}, {version_schema}"
        self._events = KeyedTable(spark, path, schema, ["file_name", "event_no"])

    @staticmethod
    def _entries(deliveries: DataFrame) -> DataFrame:
        event_cols = ["file_name", "delivery_id", "changed_at", "withdrawn"]
        return extract_header_fields(deliveries, *CATALOGUE_FIELDS, keep=event_cols)

    def start_from(self, books: DataFrame) -> None:
        """Load the original corpus as version 1, unless the history is already initialized."""
        if self._events.last_load() < 0:
            null_timestamp = lit(None).cast("timestamp")
            initial_cols = {
                "event_no": lit(1),
                "version_no": lit(1),
                "valid_to": null_timestamp,
            }
            self._events.upsert(
                self._entries(to_initial_deliveries(books)).withColumns(initial_cols)
            )

    def apply(self, deliveries: DataFrame) -> None:
        """Merge deliveries into the history, renumbering versions only for the affected books."""
        incoming_events = self._entries(deliveries)
        affected_events = self._events.read().join(
            deliveries.select("file_name").distinct(), "file_name", "semi"
        )
        events = incoming_events.unionByName(
            affected_events.select(incoming_events.columns)
        ).distinct()
        self._events.upsert(build_version_history(events))

    def versions(self) -> DataFrame:
        """Return one row per version.

        ``valid_to`` is null for the current version and ``valid_from`` is null for the original.
        """
        version_events = self._events.read().filter(~col("withdrawn"))
        return version_events.withColumnRenamed("changed_at", "valid_from").select(
            "file_name",
            "version_no",
            "delivery_id",
            "valid_from",
            "valid_to",
            *CATALOGUE_FIELDS,
        )


class DocumentFrequencies:
    """Document frequencies and corpus size, updated incrementally from the changed books.

    Each book's distinct terms are stored, so a replaced or withdrawn book can be subtracted
    without its old text. Totals are published per load; any that are missing after an
    interrupted run are backfilled by the next run.
    """

    def __init__(self, spark: SparkSession, path: str, tokenizer: Tokenizer) -> None:
        self._spark = spark
        self._path = path
        self._tokenizer = tokenizer
        self._books = BookTable(spark, f"{path}/books", "terms array<string>")

    def start_from(self, books: DataFrame) -> None:
        self._books.start_from(self._with_terms(books))
        self._catch_up()

    def apply(self, deliveries: DataFrame) -> None:
        self._books.apply(self._with_terms(deliveries))
        self._catch_up()

    def frequencies(self, load_id: int) -> DataFrame:
        """Return ``word`` and ``doc_freq`` as of a load; load 0 is the original corpus."""
        return self._totals(load_id, "frequencies", "word string, doc_freq bigint")

    def idf(self) -> DataFrame:
        """Return the ``doc_freq`` and ``idf`` of every current term."""
        load_id = self._totalled_loads() - 1
        idf = smoothed_idf(self._size(load_id).scalar(), col("doc_freq"))
        return self.frequencies(load_id).withColumn("idf", idf)

    def _with_terms(self, books: DataFrame) -> DataFrame:
        terms = array_distinct(self._tokenizer.terms(col("text")))
        return books.withColumn("terms", terms).drop("text")

    def _totals(self, load_id: int, table: str, schema: str) -> DataFrame:
        if load_id < 0:
            return self._spark.createDataFrame([], schema).limit(0)
        return self._spark.read.schema(schema).parquet(
            f"{self._path}/totals/load={load_id}/{table}"
        )

    def _size(self, load_id: int) -> DataFrame:
        return self._totals(load_id, "size", "total_books bigint")

    def _totalled_loads(self) -> int:
        folders = filesystem.list_child_names(self._spark, f"{self._path}/totals")
        return sum(name.startswith("load=") for name in folders)

    def _signed_terms(self, load_id: int) -> DataFrame:
        """Return a load's ``terms`` deltas: ``sign`` is 1 for new versions, -1 for superseded."""
        changed = self._books.load(load_id)
        added = changed.filter(~col("withdrawn")).select("terms", lit(1).alias("sign"))
        if load_id == 0:
            return added
        changed_keys = broadcast_if_small(changed.select("file_name"))
        replaced = self._books.current(as_of=load_id - 1).join(
            changed_keys, "file_name", "semi"
        )
        return added.union(replaced.select("terms", lit(-1)))

    def _catch_up(self) -> None:
        for load_id in range(self._totalled_loads(), self._books.last_load() + 1):
            deltas = self._signed_terms(load_id)
            frequencies = (
                self.frequencies(load_id - 1)
                .union(deltas.select(explode("terms"), "sign"))
                .groupBy("word")
                .agg(F.sum("doc_freq").alias("doc_freq"))
                .filter(col("doc_freq") > 0)
            )
            book_counts = self._size(load_id - 1).union(deltas.select("sign"))
            corpus_size = book_counts.agg(
                zeroifnull(F.sum("total_books")).alias("total_books")
            )
            with filesystem.publishing(
                self._spark, f"{self._path}/totals/load={load_id}"
            ) as staging:
                frequencies.write.parquet(f"{staging}/frequencies")
                corpus_size.write.parquet(f"{staging}/size")
