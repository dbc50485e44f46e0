"""Candidate generation for the chosen-path similarity join.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each bucket of
sets is split on sampled shingles in several independent ways, recursively, until the buckets are
small enough for pairwise signature comparison. Only ids and signatures are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sequence,
    struct,
    xxhash64,
)

from quirework.llm.arrays import (
    slice_by_size,
    find_component_roots,
    mix64,
    concat_ranges,
)
from quirework.llm.batches import flatten_binary_array
from quirework.llm.shingle_sets import SIGNATURE_PLACES, SIGNATURE_TYPE
from quirework.operators.joins import HotKeys
from quirework.scratch import materialize
from quirework.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_SHINGLES_PER_SPLIT = 8
COMPARISONS_PER_STEP = 1 << 15


@dataclass(frozen=True)
class ChosenPathSearch:
    """Finds each pair with similarity >= ``threshold`` with probability at least ``recall``.

    Buckets with more than ``bucket_limit`` sets are split up to ``max_depth`` times. A bucket that
    is still oversized contains highly similar sets and is emitted as a single candidate group.
    """

    threshold: float = 0.8
    recall: float = 0.995
    bucket_limit: int = 200
    max_depth: int = 3

    def __post_init__(self) -> None:
        if not (0.1 <= self.threshold <= 1 and 0 < self.recall <= 0.99999):
            raise ValueError(
                "Needs a threshold from 0.1 to 1, and a recall of at most 0.99999"
            )

    @cached_property
    def shingles_per_split(self) -> int:
        """Largest sample size on which a pair at the threshold collides with probability >= 0.5."""
        sample_sizes = range(1, MAX_SHINGLES_PER_SPLIT + 1)
        return max((n for n in sample_sizes if self.threshold**n >= 0.5), default=1)

    @cached_property
    def ways(self) -> int:
        """Number of splits per bucket for one expected collision of a pair at the threshold."""
        return math.ceil(self.threshold**-self.shingles_per_split)

    @cached_property
    def min_agreement(self) -> int:
        """Minimum matching signature positions, using a tenth of the false-negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_chances), (1 - self.recall) / 10)
        )

    @cached_property
    def runs(self) -> int:
        """Number of independent runs needed to reach the target recall, even at ``max_depth``."""
        agreement = np.arange(SIGNATURE_PLACES + 1)
        p_collision = (agreement / SIGNATURE_PLACES) ** self.shingles_per_split
        p_found = 1.0 * (agreement >= self.min_agreement)
        for _ in range(self.max_depth):
            p_found = 1 - (1 - p_collision * p_found) ** self.ways
        pmf = self._agreement_chances
        return next(
            runs
            for runs in count(1)
            if pmf @ (1 - (1 - p_found) ** runs) >= self.recall
        )

    @cached_property
    def _agreement_chances(self) -> np.ndarray:
        """Binomial PMF of the number of matching positions for a pair at the threshold."""
        n, p = SIGNATURE_PLACES, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    def cells(self, signatures: DataFrame) -> DataFrame:
        """Return candidate groups as ``cell``, ``id`` and ``first`` (the cell's minimum id).

        ``signatures`` is a materialized table with one ``signature`` per ``id``.
        """
        run_ids = sequence(lit(1).cast("long"), lit(self.runs))
        to_split = signatures.select("id", "signature", run_ids.alias("buckets"))
        small_buckets = []
        for _ in range(self.max_depth):
            paths = to_split.withColumn("bucket", explode("buckets"))
            collisions = _drop_singleton_buckets(
                paths.select("id", explode(self._children()).alias("bucket"))
            )
            small_buckets.append(collisions.filter(col("size") <= self.bucket_limit))
            oversized = collisions.filter(col("size") > self.bucket_limit)
            if oversized.isEmpty():
                break
            to_split = _with_signatures(oversized, signatures)

        to_compare = _with_signatures(
            reduce(lambda a, b: a.union(b), small_buckets), signatures
        )
        members = to_compare.withColumn("bucket", explode("buckets")).groupBy("bucket")
        members = members.agg(collect_list(struct("id", "signature")).alias("members"))
        compare = partial(_compare_signatures, self.min_agreement)
        candidates = members.mapInArrow(
            compare, "cell long, id long, first long"
        ).distinct()
        return materialize(
            candidates.union(oversized.select("bucket", "id", "first")), "cells"
        )

    def _children(self) -> Column:
        """Return a set's child bucket for each split. The parent bucket seeds the sampling."""
        item_size = SIGNATURE_TYPE.itemsize

        def sample_shingle_sql(split: int, sample: int) -> str:
            position = f"pmod(hash(bucket, {split}, {sample}), {SIGNATURE_PLACES})"
            return f"substring(signature, 1 + {item_size} * {position}, {item_size})"

        def hash_child_bucket(split: int) -> Column:
            shingles = [
                sample_shingle_sql(split, i) for i in range(self.shingles_per_split)
            ]
            return xxhash64("bucket", lit(split), *map(expr, shingles))

        return array(*map(hash_child_bucket, range(self.ways)))


def _drop_singleton_buckets(paths: DataFrame) -> DataFrame:
    """Drop single-row buckets, and add each bucket's ``size`` and minimum id (``first``)."""
    sizes = paths.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("id").alias("first")
    )
    sizes = materialize(sizes.filter("size > 1"), "buckets")
    return materialize(
        HotKeys.from_counts(sizes, ["bucket"], "size").join(paths, sizes), "paths"
    )


def _with_signatures(paths: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return one row per set with its signature and at most ``runs * ways ** max_depth`` buckets."""
    buckets = paths.groupBy("id").agg(collect_list("bucket").alias("buckets"))
    return buckets.join(signatures.select("id", "signature"), "id")


def _compare_signatures(
    min_agreement: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all signature pairs in each small bucket and yield the connected components.

    A component's id is a hash of its members, so it is the same in every bucket that finds it.
    """
    for batch in batches:
        sizes = pc.list_value_length(batch["members"]).to_numpy().astype(np.int64)
        for chunk in slice_by_size(sizes * sizes // 2, COMPARISONS_PER_STEP):
            ids, signatures = batch["members"][chunk].flatten().flatten()
            ids = ids.to_numpy()
            signatures = (
                flatten_binary_array(signatures)[0]
                .view(SIGNATURE_TYPE)
                .reshape(len(ids), -1)
            )
            index_in_bucket = concat_ranges(0, sizes[chunk])
            left = np.repeat(np.arange(len(ids)), index_in_bucket)
            right = concat_ranges(
                np.arange(len(ids)) - index_in_bucket, index_in_bucket
            )
            is_equal = signatures.take(left, axis=0) == signatures.take(right, axis=0)
            is_similar = (
                np.bitwise_count(is_equal.view(np.uint64)).sum(axis=1) >= min_agreement
            )

            roots = find_component_roots(len(ids), left[is_similar], right[is_similar])
            cell_ids = np.zeros(len(ids), np.int64)
            min_ids = ids.copy()
            np.add.at(cell_ids, roots, mix64(ids).view(np.int64))
            np.minimum.at(min_ids, roots, ids)
            cells = pa.record_batch(
                [cell_ids[roots], ids, min_ids[roots]], ["cell", "id", "first"]
            )
            yield cells.filter(np.bincount(roots)[roots] > 1)
