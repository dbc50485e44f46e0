"""Materialized unit vectors and their deduplication for similarity search."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    monotonically_increasing_id,
    transform,
    xxhash64,
)

from quirework.functions.numbers import quantize_score
from quirework.operators.joins import LookupTable, broadcast_if_small, skew_aware_join
from quirework.operators.projection import select_without_inlining
from quirework.operators.ranking import top_n_per_group
from quirework.scratch import materialize

COSINE_DECIMALS = 6

# Groups of identical vectors up to this size are cheaper to process than to deduplicate.
MAX_COPIES_WITHOUT_DEDUP = 32

# Maps VectorSet rows to pairs with the output schema of score_pairs.
PairSearch = Callable[[DataFrame], DataFrame]


def normalize_vectors(sparse_vectors: DataFrame, key: str = "file_name") -> DataFrame:
    """Scale vectors to unit length and rename the ``key`` column to ``id``."""
    scaled = transform("weights", lambda weight: weight / col("norm"))
    return sparse_vectors.withColumnRenamed(key, "id").withColumn("weights", scaled)


def similarity_sort_order(*tiebreakers: str) -> list[Column | str]:
    """Return the shared ranking order: descending cosine to six decimals, then ``tiebreakers``."""
    return [quantize_score("cosine_similarity", COSINE_DECIMALS).desc(), *tiebreakers]


def meets_threshold(threshold: float) -> Column:
    """Check whether ``cosine_similarity``, rounded to six decimals, is at least ``threshold``."""
    return quantize_score("cosine_similarity", COSINE_DECIMALS) >= round(
        threshold * 10**COSINE_DECIMALS
    )


def canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Swap ``id`` and ``other`` where needed, so that ``id`` is the smaller."""
    return pairs.withColumns(
        {"id": least("id", "other"), "other": greatest("id", "other")}
    )


class VectorSet:
    """A materialized table of unit vectors in which duplicates share a ``fingerprint``."""

    def __init__(self, vectors: DataFrame) -> None:
        hashes = [
            F.hex(xxhash64("terms", "weights")),
            F.hex(xxhash64("weights", "terms")),
        ]
        self.table = materialize(
            vectors.withColumns(
                {
                    "fingerprint": concat_ws(":", *hashes),
                    "number": monotonically_increasing_id(),
                }
            ),
            "vectors",
        )

    @classmethod
    def of(cls, sparse_vectors: DataFrame, key: str = "file_name") -> VectorSet:
        return cls(normalize_vectors(sparse_vectors, key))

    @cached_property
    def _census(self) -> Row:
        groups = self.table.groupBy("fingerprint").count()
        return groups.agg(
            F.sum("count").alias("size"), F.max("count").alias("copies")
        ).first()

    @property
    def size(self) -> int:
        return self._census["size"] or 0

    @property
    def has_crowds(self) -> bool:
        """Whether any vector has enough duplicates to skew a search."""
        return (self._census["copies"] or 0) > MAX_COPIES_WITHOUT_DEDUP

    @cached_property
    def with_leaders(self) -> DataFrame:
        """The table with each duplicate group's size (``copies``) and minimum id (``leader``)."""
        duplicate_groups = (
            self.table.groupBy("fingerprint")
            .agg(F.min("id").alias("leader"), count("*").alias("copies"))
            .filter(col("copies") > 1)
        )
        joined = LookupTable(duplicate_groups, ["fingerprint"], uses="copies").attach(
            self.table, "left"
        )
        return joined.withColumn("leader", coalesce("leader", "id")).fillna(
            {"copies": 1}
        )

    @property
    def leaders(self) -> DataFrame:
        """One representative row per distinct vector."""
        return self.with_leaders.filter(col("id") == col("leader")).drop("leader")

    def for_all_copies(self, leader_rows: DataFrame) -> DataFrame:
        """Expand rows keyed by a leader's ``id`` to every member of its duplicate group."""
        members = self.with_leaders.select("id", "leader")
        lookup = LookupTable(leader_rows.withColumnRenamed("id", "leader"), ["leader"])
        return lookup.attach(members).drop("leader")

    def links_by(self, search: PairSearch) -> DataFrame:
        """Return edges that form the same connected components as the pairs from ``search``.

        When deduplication applies, each duplicate is linked only to its group's leader.
        """
        if not self.has_crowds:
            return search(self.table).select("id", "other")
        duplicate_edges = self.with_leaders.filter(col("id") != col("leader")).select(
            "id", "leader"
        )
        return search(self.leaders).select("id", "other").union(duplicate_edges)

    def pairs_by(self, search: PairSearch) -> DataFrame:
        """Return the pairs from ``search``, with ``id`` less than ``other``.

        Heavily duplicated vectors are searched once and the results expanded to all duplicates.
        """
        if not self.has_crowds:
            return canonicalize_pairs(search(self.table))
        self_pairs = self.leaders.filter(col("copies") > 1).select(
            "id",
            col("id").alias("other"),
            lit(1.0).alias("cosine_similarity"),
            F.size("terms").alias("shared_terms"),
        )
        pairs = search(self.leaders).unionByName(self_pairs)
        pairs = pairs.withColumn("mirrored", col("id") == col("other"))
        for id_col in ("id", "other"):
            members = self.with_leaders.select("leader", col("id").alias(id_col))
            leader_pairs = materialize(
                pairs.withColumnRenamed(id_col, "leader"), "pairs"
            )
            pairs = skew_aware_join(leader_pairs, members, ["leader"]).drop("leader")
        unique_pairs = pairs.filter(~col("mirrored") | (col("id") < col("other")))
        return canonicalize_pairs(unique_pairs).select(self_pairs.columns)

    def first_copies(self, n: int) -> VectorSet:
        """Return a set with at most ``n`` copies of each vector, keeping the smallest ids."""
        return VectorSet(top_n_per_group(self.table, ["fingerprint"], n, ["id"]))

    def neighbours_by(
        self, search: Callable[[VectorSet], DataFrame], k: int
    ) -> DataFrame:
        """Find every vector's ``k`` nearest neighbours without searching redundant duplicates.

        Ties are broken by ascending id, so a duplicate beyond the first ``k + 1`` in its group
        is never a neighbour, and has the same neighbours as the duplicate ranked ``k + 1``.
        """
        if not self.has_crowds:
            return search(self)
        capped = self.first_copies(k + 1)
        neighbours = materialize(search(capped), "neighbours")
        proxies = capped.table.filter(col("place") == k + 1).select("id", "fingerprint")
        proxy_neighbours = proxies.join(neighbours, "id").withColumnRenamed(
            "id", "lender"
        )
        expanded = LookupTable(proxy_neighbours, ["fingerprint"]).attach(
            self.table.select("id", "fingerprint")
        )
        duplicate_neighbours = expanded.filter(col("id") > col("lender"))
        return neighbours.unionByName(duplicate_neighbours.select(neighbours.columns))


def score_pairs(candidates: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute the exact cosine and ``shared_terms`` for each ``(number, other_number)`` pair.

    Only vectors that appear in a candidate pair are shuffled.
    """
    candidates = materialize(candidates, "candidates")
    numbers = candidates.select(
        explode(array("number", "other_number")).alias("number")
    )
    candidate_vectors = vectors.join(
        broadcast_if_small(numbers.distinct()), "number", "semi"
    )

    def select_side(prefix: str, id_alias: str) -> DataFrame:
        return candidate_vectors.select(
            col("id").alias(id_alias),
            *[
                col(column).alias(prefix + column)
                for column in ("number", "terms", "weights")
            ],
        )

    # Candidates are small but expensive to score, so AQE would otherwise coalesce them to one task.
    repartitioned = candidates.repartition(
        vectors.sparkSession.sparkContext.defaultParallelism, "number"
    )
    paired = repartitioned.join(select_side("", "id"), "number").join(
        select_side("other_", "other"), "other_number"
    )
    products_by_term = map_zip_with(
        map_from_arrays("terms", "weights"),
        map_from_arrays("other_terms", "other_weights"),
        lambda _, weight, other_weight: weight * other_weight,
    )
    cosine = aggregate("products", lit(0.0), lambda acc, x: acc + x)
    return select_without_inlining(
        paired.withColumn("products", array_compact(map_values(products_by_term))),
        "id",
        "other",
        cosine_similarity=least(cosine, lit(1.0)),
        shared_terms=F.size("products"),
    )
