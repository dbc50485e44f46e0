"""A persistent store of book vectors, reused across queries and refreshed from deliveries.

The store keeps each book's term counts. After every load that changes a book, it publishes a
snapshot of the vocabulary, vectors and postings, computed from those counts without rereading old
texts. Snapshots are published atomically, and readers use the latest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    arrays_zip,
    col,
    isnull,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    posexplode,
    size,
    when,
    zeroifnull,
)

from quirework import filesystem
from quirework.functions.text import Tokenizer
from quirework.operators import weighting
from quirework.operators.deliveries import filter_newer_deliveries
from quirework.operators.similarity.nearest import (
    DEFAULT_NUM_NEIGHBOURS,
    find_nearest_for_queries,
)
from quirework.operators.similarity.postings import entries_of
from quirework.operators.similarity.threshold import find_closest_pairs
from quirework.operators.similarity.vectors import VectorSet, normalize_vectors
from quirework.operators.weighting import TERMS_PER_VECTOR, TfIdf, build_term_bags
from quirework.plans.maintenance import BookTable
from quirework.scratch import materialize

BAG_SCHEMA = "length int, words array<string>, counts array<int>"
DELIVERY_KEY = ("file_name", "delivery_id", "changed_at", "withdrawn")


class VectorSnapshot:
    """A published snapshot of a vector store. Queries against it never read book text."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.vectors, self.postings, self.vocabulary, self.settings = (
            spark.read.parquet(f"{path}/{table}")
            for table in ("vectors", "postings", "vocabulary", "settings")
        )

    def book_vectors(self) -> DataFrame:
        return weighting.book_vectors(self.vectors)

    def answers(
        self, book: str, query_books: DataFrame, k: int = DEFAULT_NUM_NEIGHBOURS
    ) -> DataFrame:
        """Return the ``vector`` of ``book``, the most similar ``pairs`` and ``nearest`` neighbours.

        Neighbours are computed for ``book`` and for each ``file_name`` in ``query_books``.
        """
        book_vector = self.vectors.filter(col("file_name") == book)
        terms = book_vector.select(
            "file_name", posexplode(arrays_zip("terms", "weights"))
        )
        query_keys = (
            query_books.select("file_name")
            .union(book_vector.select("file_name"))
            .distinct()
        )
        query_vectors = normalize_vectors(
            self.vectors.join(query_keys, "file_name", "semi")
        )
        results = {
            "vector": terms.selectExpr(
                "file_name", "pos + 1", "col.terms", "col.weights"
            ),
            "pairs": find_closest_pairs(VectorSet.of(self.vectors)).select(
                "id", "place", "other", "cosine_similarity"
            ),
            "nearest": find_nearest_for_queries(query_vectors, self.postings, k),
        }
        vector, pairs, nearest = (
            df.select(lit(name), "*") for name, df in results.items()
        )
        combined = vector.union(pairs).union(nearest)
        return combined.toDF("question", "file_name", "place", "answer", "score")


class VectorStore:
    """The vector store at ``path``. Requires a single writer and the same tokenizer on every run."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._published = f"{path}/published"
        self._bags = BookTable(spark, f"{path}/bags", BAG_SCHEMA)

    def start_from(
        self,
        books: DataFrame,
        tokenizer: Tokenizer,
        terms_per_vector: int = TERMS_PER_VECTOR,
    ) -> None:
        """Build the store from the original corpus, unless it is already initialized."""
        self._bags.start_from(build_term_bags(books, tokenizer))
        if not self._loads():
            self._publish(tokenizer, terms_per_vector)
        elif (stored_limit := self._terms_per_vector()) != terms_per_vector:
            raise ValueError(
                f"The store keeps {stored_limit} terms per vector, not {terms_per_vector}"
            )

    def refresh(self, deliveries: DataFrame, tokenizer: Tokenizer) -> None:
        """Apply deliveries to the store, ignoring duplicate and stale ones."""
        terms_per_vector = self._terms_per_vector()
        incoming_bags = build_term_bags(deliveries, tokenizer, DELIVERY_KEY)
        updates = materialize(
            filter_newer_deliveries(incoming_bags, self._bags.read()), "delivered-bags"
        )
        if not updates.isEmpty():
            self._bags.upsert(updates)
        if self._bags.last_load() not in self._loads():
            self._publish(tokenizer, terms_per_vector)

    def newest(self) -> VectorSnapshot:
        if not self._loads():
            raise FileNotFoundError(f"{self._published} holds no complete vectors")
        return self.as_of(max(self._loads()))

    def as_of(self, load_id: int) -> VectorSnapshot:
        """Return the snapshot as of a load; load 0 is the original corpus."""
        return VectorSnapshot(self._spark, f"{self._published}/load={load_id}")

    def model(self, tokenizer: Tokenizer) -> TfIdf:
        """Return the latest snapshot's TF-IDF model, for weighting texts outside the corpus."""
        vocabulary = self.newest().vocabulary
        return TfIdf.from_bags(
            self._bags.current(max(self._loads())), tokenizer, vocabulary
        )

    def _loads(self) -> list[int]:
        names = filesystem.list_child_names(self._spark, self._published)
        return [
            int(name.removeprefix("load="))
            for name in names
            if name.startswith("load=")
        ]

    def _terms_per_vector(self) -> int:
        return self.newest().settings.first()["terms_per_vector"]

    def _publish(self, tokenizer: Tokenizer, terms_per_vector: int) -> None:
        model = TfIdf.from_bags(self._bags.current(), tokenizer)
        target = f"{self._published}/load={self._bags.last_load()}"
        with filesystem.publishing(self._spark, target) as staging:
            model.vocabulary.write.parquet(f"{staging}/vocabulary")
            model.vectors(terms_per_vector).write.parquet(f"{staging}/vectors")
            vectors = self._spark.read.parquet(f"{staging}/vectors")
            entries_of(normalize_vectors(vectors)).drop("doc_freq").write.parquet(
                f"{staging}/postings"
            )
            settings = self._spark.range(1, numPartitions=1).select(
                lit(terms_per_vector)
            )
            settings.toDF("terms_per_vector").write.parquet(f"{staging}/settings")


def compute_vector_drift(old_vectors: DataFrame, new_vectors: DataFrame) -> DataFrame:
    """Compute each book's vector drift between two outputs of ``build_sparse_vectors``."""

    def to_weight_maps(vectors: DataFrame, name: str) -> DataFrame:
        weights = map_from_arrays("terms", "weights").alias(name)
        return vectors.select("file_name", weights, col("norm").alias(f"{name}_norm"))

    products = array_compact(
        map_values(map_zip_with("old", "new", lambda _, a, b: a * b))
    )
    joined = to_weight_maps(old_vectors, "old").join(
        to_weight_maps(new_vectors, "new"), "file_name", "full"
    )
    dot_product = aggregate("products", lit(0.0), lambda acc, product: acc + product)
    num_old, num_new, num_shared = (
        zeroifnull(size(name)) for name in ("old", "new", "products")
    )
    status = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("kept")
    )
    return joined.withColumn("products", products).select(
        "file_name",
        status.alias("status"),
        (num_new - num_shared).alias("terms_entered"),
        (num_old - num_shared).alias("terms_left"),
        col("new_norm").alias("norm"),
        (dot_product / (col("old_norm") * col("new_norm"))).alias("cosine_to_previous"),
    )
