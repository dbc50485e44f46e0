"""Sparse graph algorithms implemented as joins and aggregations.

``vertices`` has an ``id`` column and ``edges`` are directed from ``id`` to ``other``. Iteration
state is checkpointed every few steps, so losing an executor only recomputes the steps since the
last checkpoint. Older checkpoints and their shuffle files are released, so disk usage does not
grow with the number of iterations.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from quirework.operators.joins import HotKeys, LookupTable
from quirework.scratch import IterationCheckpointer, materialize, short_lived_shuffles

CHECKPOINT_INTERVAL = 5

# PageRank's slowest error components decay by about this value times the damping factor per step.
# See Haveliwala et al., "Computing PageRank using Power Extrapolation" (2003).
SLOW_DECAY = 0.94

# Maps the current state of all vertices to their next state.
Step = Callable[[DataFrame], DataFrame]


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, deduplicated."""
    forward = struct("id", "other")
    reverse = struct(col("other").alias("id"), col("id").alias("other"))
    return edges.select(inline(array(forward, reverse))).distinct()


class _MessagePasser:
    """Sends each vertex's state along its edges and along a self-loop flagged as ``own``.

    The self-loop lets a step read the previous state only once, so steps chain into a single
    query plan. Edges of high-degree vertices are salted across multiple tasks.
    """

    def __init__(self, vertices: DataFrame, edges: DataFrame) -> None:
        loops = vertices.select("id", col("id").alias("other"), lit(True).alias("own"))
        routes = edges.withColumn("own", lit(False)).unionByName(
            loops, allowMissingColumns=True
        )
        with short_lived_shuffles(routes.sparkSession):
            self._routes = materialize(routes.repartition("id"), "routes")
            self._hubs = HotKeys.of(self._routes, ["id"])
        self._latest = IterationCheckpointer("graph-state")
        self.vertices = self._routes.filter("own").select("id")
        self.receiver = col("other").alias("id")

    def deliver(self, state: DataFrame) -> DataFrame:
        """Return one row per edge with the sender's ``id`` and state, to group by ``receiver``."""
        # Both sides are already partitioned by id, so a sort-merge join needs no extra shuffle.
        return self._hubs.join(self._routes, state.hint("merge"))

    def advance(self, state: DataFrame, step: Step, num_steps: int) -> DataFrame:
        """Run ``num_steps`` steps and checkpoint the result, replacing the previous checkpoint."""
        for _ in range(num_steps):
            state = step(state)
        return self._latest.store(state)


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.01,
) -> DataFrame:
    """Compute each vertex's PageRank ``score`` within a relative ``tolerance``. Scores sum to 1.

    An edge's ``share`` is the fraction of the source vertex's score that it carries. Dangling
    vertices distribute their score uniformly, like teleportation, which only rescales the solution.
    If a step changes every score by at most some fraction of the teleport probability, that
    fraction bounds the relative error.
    """
    passer = _MessagePasser(vertices, edges.select("id", "other", "share"))
    teleport_prob = 1 - damping
    score, is_self_loop = col("score"), col("own")
    agg_exprs = [
        (teleport_prob + damping * zeroifnull(F.sum(col("share") * score))).alias(
            "score"
        ),
        F.max(when(is_self_loop, score)).alias("one_back"),
        F.max(when(is_self_loop, col("one_back"))).alias("two_back"),
    ]
    delta = (score - col("one_back")) / teleport_prob
    error = greatest(F.max(delta), lit(0.0)) - least(F.min(delta), lit(0.0))
    decay = (SLOW_DECAY * damping) ** 2
    extrapolated = (score - decay * col("two_back")) / (1 - decay)

    def step(state: DataFrame) -> DataFrame:
        return passer.deliver(state).groupBy(passer.receiver).agg(*agg_exprs)

    scores = passer.vertices.withColumns({"score": lit(1.0), "one_back": lit(1.0)})
    best_error = math.inf
    while True:
        scores = passer.advance(scores, step, 2 * CHECKPOINT_INTERVAL)
        current_error, total = scores.agg(error, F.sum("score")).first()
        if current_error <= tolerance * (1 - tolerance):
            return scores.select("id", (score / (total or 1.0)).alias("score"))
        # Extrapolation can hurt on graphs with long cycles, so apply it only if the error halved.
        if current_error < best_error / 2:
            scores = scores.withColumn("score", extrapolated)
            best_error = current_error


def shortest_paths(vertices: DataFrame, edges: DataFrame, source: str) -> DataFrame:
    """Return the ``hops`` from ``source`` and the ``previous`` vertex for each reachable vertex.

    Ties between predecessors go to the smallest id.
    """
    passer = _MessagePasser(vertices, edges)
    extended = struct((col("hops") + 1).alias("hops"), col("id").alias("previous"))
    shortest = F.min(when(col("own"), struct("hops", "previous")).otherwise(extended))

    def step(state: DataFrame) -> DataFrame:
        return (
            passer.deliver(state)
            .filter("own OR is_new")
            .groupBy(passer.receiver)
            .agg(shortest.alias("path"), (~F.max("own")).alias("is_new"))
            .select("id", "path.*", "is_new")
        )

    visited = passer.vertices.filter(col("id") == source).select(
        "id",
        lit(0).alias("hops"),
        lit(None).cast("string").alias("previous"),
        lit(True).alias("is_new"),
    )
    while True:
        visited = passer.advance(visited, step, CHECKPOINT_INTERVAL)
        if visited.filter("is_new").isEmpty():
            return visited.drop("is_new")


def propagate_labels(
    vertices: DataFrame, edges: DataFrame, steps: int = 10
) -> DataFrame:
    """Return each vertex's ``label`` after ``steps`` rounds of synchronous label propagation.

    Each vertex starts with its own id and adopts the most frequent label among itself and its
    neighbours. Ties go to the smaller label.
    """
    passer = _MessagePasser(vertices, edges)
    top_label = F.min(struct((-col("count")).alias("rarity"), "label"))["label"].alias(
        "label"
    )

    def step(state: DataFrame) -> DataFrame:
        votes = passer.deliver(state).groupBy(passer.receiver, "label").count()
        return votes.groupBy("id").agg(top_label)

    labels = passer.vertices.withColumn("label", col("id"))
    for completed in range(0, steps, CHECKPOINT_INTERVAL):
        labels = passer.advance(
            labels, step, min(CHECKPOINT_INTERVAL, steps - completed)
        )
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each vertex in ``edges`` a ``label`` that identifies its connected component.

    Each round contracts every vertex into the minimum of itself and its neighbours under a
    pseudo-random ordering, which shrinks any graph, including long chains, by a constant factor.
    See Bögeholz, Brand and Todor, "In-database Connected Component Analysis" (2020). The first
    round orders by id, which immediately resolves any component whose vertices are all adjacent
    to its smallest vertex.
    """
    not_self_loop = col("id") != col("other")
    active_edges = materialize(symmetrize_edges(edges), "links")
    labels = None
    for seed in count():
        root = _min_vertex_by_hash(seed) if seed else F.min(least("id", "other"))
        mapping = LookupTable(
            active_edges.groupBy(col("id").alias("old")).agg(root.alias("new")), ["old"]
        )
        if labels is None:
            labels = mapping.table.toDF("id", "label")
        else:
            labels = materialize(_relabel_vertices(labels, "label", mapping), "labels")
        contracted = _relabel_vertices(
            _relabel_vertices(active_edges, "id", mapping), "other", mapping
        )
        active_edges = materialize(contracted.filter(not_self_loop).distinct(), "links")
        if active_edges.isEmpty():
            return labels


def _min_vertex_by_hash(seed: int) -> Column:
    """Aggregate a group of edges to the endpoint with the smallest hash for ``seed``."""
    hashed_endpoints = [
        struct(
            xxhash64(lit(seed), endpoint).alias("lot"), col(endpoint).alias("vertex")
        )
        for endpoint in ("id", "other")
    ]
    return F.min(least(*hashed_endpoints))["vertex"]


def _relabel_vertices(df: DataFrame, column: str, mapping: LookupTable) -> DataFrame:
    joined = mapping.attach(df.withColumnRenamed(column, "old"), "left")
    return joined.withColumn(column, coalesce("new", "old")).select(df.columns)


def with_group_sizes(labels: DataFrame) -> DataFrame:
    """Add the ``size`` and minimum id (``first_id``) of each row's ``label`` group."""
    groups = labels.groupBy("label").agg(
        F.count("*").alias("size"), F.min("id").alias("first_id")
    )
    return LookupTable(groups, ["label"], uses="size").attach(labels)
