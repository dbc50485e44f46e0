"""Equi-joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    percentile_approx,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from quirework.scratch import materialize, materialize_measured
from quirework.settings import BROADCAST_BYTES, PAIR_ROWS_PER_KEY, ROWS_PER_KEY

# Hot keys are hashed into this many slots to bound the size of the hot-key table. Every key in a
# slot gets the number of salt buckets that the slot's most frequent key needs.
HOT_SLOTS = 1 << 18
JOINED_ROWS_PER_TASK = 8_000_000

# A partial broadcast targets this fraction of the limit, as its rows may be wider than average.
BROADCAST_FILL = 0.7


def _slot(on: Sequence[str]) -> Column:
    return pmod(xxhash64(*on), lit(HOT_SLOTS))


class HotKeys:
    """Join keys with too many rows for one task, and the number of salt buckets for each.

    ``split`` salts the skewed side of a join, and ``replicate`` copies the other side to every
    salt bucket. Both are no-ops when there are no hot keys.
    """

    def __init__(
        self, on: Sequence[str], buckets: DataFrame | None = None, name: str = ""
    ) -> None:
        self._on = list(on)
        self._pieces = buckets
        self.salts = [] if buckets is None else [f"_salt_{name}"]

    @classmethod
    def from_counts(
        cls,
        counts: DataFrame,
        on: Sequence[str],
        count_col: str,
        limit: int | None = None,
    ) -> HotKeys:
        """Find the keys in ``counts`` whose ``count_col`` exceeds ``limit``."""
        spark = counts.sparkSession
        limit = limit or ROWS_PER_KEY.of(spark)
        hot_slots = (
            counts.filter(col(count_col) > limit)
            .groupBy(_slot(on).alias("_slot"))
            .agg(ceil(F.max(count_col) / limit).alias("_pieces"))
            .toArrow()
        )
        return cls(
            on,
            spark.createDataFrame(hot_slots) if hot_slots.num_rows else None,
            count_col,
        )

    @classmethod
    def of(
        cls,
        df: DataFrame,
        on: Sequence[str],
        at_most: float = math.inf,
        limit: int | None = None,
    ) -> HotKeys:
        """Find hot keys by counting rows, unless the upper bound ``at_most`` rules them out."""
        if at_most <= (limit or ROWS_PER_KEY.of(df.sparkSession)):
            return cls(on)
        return cls.from_counts(df.groupBy(*on).count(), on, "count", limit)

    def split(self, df: DataFrame) -> DataFrame:
        # The salt must be deterministic across task retries, so skip doubles, whose sums may vary.
        hash_cols = [
            f.name
            for f in df.schema
            if isinstance(f.dataType, StringType | IntegralType)
        ]
        return self._salted(df, pmod(xxhash64(*hash_cols), "_pieces"))

    def replicate(self, df: DataFrame) -> DataFrame:
        return self._salted(df, explode(sequence(lit(0), col("_pieces") - 1)))

    def join(self, df: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
        """Inner or left join the skewed ``df`` to ``other``, which has few rows per key."""
        joined = self.split(df).join(
            self.replicate(other), [*self._on, *self.salts], how
        )
        return joined.drop(*self.salts)

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        if self._pieces is None:
            return df
        return (
            df.withColumn("_slot", _slot(self._on))
            .join(broadcast(self._pieces), "_slot", "left")
            .fillna({"_pieces": 1})
            .select(*df.columns, salt.alias(*self.salts))
        )


class LookupTable:
    """A table with few rows per key, materialized once and sized before joining to large inputs.

    The table is broadcast if its measured size is within the limit. Otherwise it uses a shuffle
    join with hot keys salted. ``uses`` optionally names a column holding the number of input rows
    each key will match, which avoids counting them.
    """

    def __init__(
        self, table: DataFrame, on: Sequence[str], uses: str | None = None
    ) -> None:
        self.table, size_bytes = materialize_measured(table, "lookup")
        self._share_that_fits = BROADCAST_BYTES.of(table.sparkSession) / size_bytes
        self.fits_broadcast = self._share_that_fits >= 1
        self._on = list(on)
        self._uses = uses

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Inner or left join ``df`` to the lookup table."""
        if self.fits_broadcast:
            return df.join(broadcast(self.table), self._on, how)
        hot_keys = HotKeys.of(df, self._on) if self._uses is None else self._hot_by_uses
        return hot_keys.join(df, self.table, how)

    def attach_to_costly(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Like ``attach``, but materialize ``df`` first if counting its keys would recompute it."""
        read_twice = not self.fits_broadcast and self._uses is None
        return self.attach(materialize(df, "rows") if read_twice else df, how)

    def attach_to_stored(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Like ``attach``, but avoid most of the shuffle for a ``df`` that is cheap to scan twice.

        If the table is too large to broadcast, its most frequent keys are still broadcast. For a
        vocabulary these cover nearly all rows, so only rows with rare words are shuffled.
        """
        if self.fits_broadcast or self._most_used is None:
            return self.attach(df, how)
        unmatched = df.join(broadcast(self._most_used.table), self._on, "anti")
        return self._most_used.attach(df).unionByName(self.attach(unmatched, how))

    def prepared(self) -> LookupTable:
        """Eagerly materialize the partial broadcast table so it shares this table's lifetime."""
        if not self.fits_broadcast:
            _ = self._most_used
        return self

    @cached_property
    def _hot_by_uses(self) -> HotKeys:
        return HotKeys.from_counts(self.table, self._on, self._uses)

    @cached_property
    def _most_used(self) -> LookupTable | None:
        """The rows with the highest ``uses``, provided they fit within the broadcast limit."""
        if self._uses is None or not self._share_that_fits:
            return None
        threshold = percentile_approx(
            self._uses, 1 - BROADCAST_FILL * self._share_that_fits
        )
        frequent_rows = self.table.filter(
            col(self._uses) > self.table.agg(threshold).scalar()
        )
        lookup = LookupTable(frequent_rows, self._on)
        return lookup if lookup.fits_broadcast else None


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Materialize the keys of a semi or anti join and broadcast them if they fit the limit.

    Spark estimates the size of keys selected from a text table by the size of its files, and
    would otherwise shuffle both sides.
    """
    lookup = LookupTable(keys, keys.columns)
    return broadcast(lookup.table) if lookup.fits_broadcast else lookup.table


def skew_aware_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join with partitions sized by output row count.

    A key that is skewed on either side is salted into a grid of bounded-size cells. Adaptive query
    execution only sees input bytes, so the partition count is derived from the expected output.
    Both inputs are scanned twice and should be materialized or cheap to recompute.
    """
    spark = left.sparkSession
    counts = (
        left.select(*on, lit(True).alias("is_left"))
        .unionByName(right.select(*on, lit(False).alias("is_left")))
        .groupBy(*on)
        .agg(
            count_if("is_left").alias("left"), count_if(~col("is_left")).alias("right")
        )
    )
    key_cost = (col("left") + 1.0) * (col("right") + 1.0)
    total_cost, max_count = counts.agg(
        F.sum(key_cost), F.max(greatest("left", "right"))
    ).first()

    salts = []
    limit = PAIR_ROWS_PER_KEY.of(spark)
    if (max_count or 0) > limit:
        hot_counts = materialize(
            counts.filter(greatest("left", "right") > limit), "hot-keys"
        )
        left_hot, right_hot = (
            HotKeys.from_counts(hot_counts, on, side, limit)
            for side in ("left", "right")
        )
        left = right_hot.replicate(left_hot.split(left))
        right = left_hot.replicate(right_hot.split(right))
        salts = left_hot.salts + right_hot.salts

    keys = [*on, *salts]
    parallelism = spark.sparkContext.defaultParallelism
    tasks = max(parallelism, math.ceil((total_cost or 0) / JOINED_ROWS_PER_TASK))
    return (
        left.repartition(tasks, *keys)
        .join(right.repartition(tasks, *keys), keys)
        .drop(*salts)
    )
