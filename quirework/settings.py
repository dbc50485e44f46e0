"""Size thresholds that control how work is partitioned into tasks.

Each threshold is read from the Spark session config and can be tuned with ``--conf``. None of them
changes the result of an exact operator.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark session setting with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a table that is broadcast instead of shuffled.
BROADCAST_BYTES = IntSetting("spark.quirework.broadcastBytes", 64 * 1024 * 1024)

# Maximum rows per join key that a task may receive in a many-to-one join.
ROWS_PER_KEY = IntSetting("spark.quirework.rowsPerKey", 1_000_000)

# Maximum rows per join key that a task may receive from each side of a many-to-many join.
PAIR_ROWS_PER_KEY = IntSetting("spark.quirework.pairRowsPerKey", 1_000)

# Number of sparse vectors on each side of a block in a block matrix multiplication.
VECTORS_PER_BLOCK = IntSetting("spark.quirework.vectorsPerBlock", 16_000)
