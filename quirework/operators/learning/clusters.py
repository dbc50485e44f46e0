"""Topic clustering with spherical k-means over the full vocabulary."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    expr,
    least,
    lit,
    pmod,
    sqrt,
    when,
    xxhash64,
    zip_with,
)

from quirework.operators.learning.cosine_matrix import CosineMatrix
from quirework.operators.similarity.vectors import VectorSet
from quirework.scratch import materialize

LOG = logging.getLogger(__name__)


def cluster_vectors(
    vectors: VectorSet, k: int = 20, tolerance: float = 0.08
) -> DataFrame:
    """Return each ``id``'s ``cluster_no`` and its cosine similarity to the cluster centroid.

    Vectors are reassigned to their nearest centroid until the fraction that would change cluster
    is at most ``tolerance``. Each reassignment increases the total similarity, which guarantees
    termination. Centroids are vocabulary-sized and exist only inside the distributed matrix
    product; only their ``k`` norms are collected to the driver.
    """
    matrix = CosineMatrix(vectors)
    seed_rows = matrix.rows.orderBy(xxhash64("id"), "id").limit(k).collect()
    seed_ids = lit([row["id"] for row in seed_rows]).cast("array<string>")
    seed_index = array_position(seed_ids, col("id")) - 1
    membership = expr(
        f"transform(sequence(0, {k - 1}), i -> double(i = cluster_no)) AS factor"
    )

    def with_centroid_products(assignments: DataFrame) -> DataFrame:
        members = assignments.select(*matrix.rows.columns, "cluster_no", membership)
        return materialize(matrix.times(members).drop("factor"), "clusters")

    seeded = with_centroid_products(matrix.rows.withColumn("cluster_no", seed_index))
    nearest_seed = array_position("product", array_max("product")) - 1
    fallback_cluster = pmod(xxhash64("id"), lit(k))
    assignments = seeded.withColumn(
        "cluster_no",
        when(array_max("product") > 0, nearest_seed).otherwise(fallback_cluster),
    )

    cluster_no = col("cluster_no").cast("int")
    while True:
        state = with_centroid_products(assignments)
        squared_norm = F.sum(col("copies") * col("product")[cluster_no])
        norms = dict(state.groupBy(cluster_no).agg(sqrt(squared_norm)).collect())
        scales = lit([1 / norms.get(cluster, math.inf) for cluster in range(k)])
        state = state.withColumn(
            "cosines", zip_with("product", scales, lambda a, b: a * b)
        )

        best_cosine = array_max("cosines")
        current_cosine = col("cosines")[cluster_no]
        reassign = best_cosine > current_cosine + 1e-12
        reassign_rate = state.agg(
            F.sum(reassign.cast("int") * col("copies")) / F.sum("copies")
        ).first()[0]
        LOG.info(
            "%.1f%% of the vectors have a nearer centre", 100 * (reassign_rate or 0)
        )
        if (reassign_rate or 0) <= tolerance:
            cosine = least(current_cosine, lit(1.0)).alias("cosine_to_centre")
            return vectors.for_all_copies(
                state.select("id", cluster_no.alias("cluster_no"), cosine)
            )
        nearest = array_position("cosines", best_cosine) - 1
        assignments = state.withColumn(
            "cluster_no", when(reassign, nearest).otherwise(cluster_no)
        )
