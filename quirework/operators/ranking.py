"""Rankings and running totals that do not require a group to fit in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from quirework.scratch import materialize

SortOrder = Sequence[Column | str]


def top_n(df: DataFrame, n: int, order_by: SortOrder) -> DataFrame:
    """Return the top ``n`` rows, ranked in ``place``. Each task emits only its local top ``n``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn("place", row_number().over(Window.orderBy(*order_by)))


def row_number_within(group_cols: Sequence[str], order_by: SortOrder) -> Column:
    """Return the 1-based row number within each group."""
    return row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], n: int, order_by: SortOrder
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked in ``place``.

    Spark also applies a literal limit before the shuffle, so each upstream task shuffles at most
    ``n`` rows per group, regardless of group size.
    """
    return df.withColumn("place", row_number_within(group_cols, order_by)).filter(
        col("place") <= n
    )


def with_running_totals(
    df: DataFrame,
    order_by: SortOrder,
    group_cols: Sequence[str] = (),
    **measures: Column,
) -> DataFrame:
    """Add a per-group running total of each measure, named after its keyword argument.

    ``order_by`` must define a total order within each group. Rows are range-partitioned and summed
    within each partition, then offset by the group's total from earlier partitions. At most one
    group crosses each partition boundary, so there is at most one offset row per partition.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_run", spark_partition_id()
    )
    rows = materialize(partitioned, "runs")

    running_window = Window.partitionBy(*group_cols, "_run").orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {
        name: F.sum(measure).over(running_window) for name, measure in measures.items()
    }
    if len(rows.inputFiles()) > 1:
        rows = rows.join(
            broadcast(_compute_partition_offsets(rows, group_cols, measures)),
            [*group_cols, "_run"],
            "left",
        )
        totals = {
            name: total + zeroifnull(f"_{name}") for name, total in totals.items()
        }
    return rows.select(
        *df.columns, *[total.alias(name) for name, total in totals.items()]
    )


def _compute_partition_offsets(
    df: DataFrame, group_cols: Sequence[str], measures: dict[str, Column]
) -> DataFrame:
    """Sum each measure over preceding partitions (``_run``) for groups that span several."""
    preceding_window = Window.partitionBy(*group_cols).orderBy("_run")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    partition_totals = df.groupBy(*group_cols, "_run").agg(
        *[F.sum(measure).alias(name) for name, measure in measures.items()]
    )
    offsets = {f"_{name}": F.sum(name).over(preceding_window) for name in measures}
    return (
        partition_totals.withColumns(offsets)
        .drop(*measures)
        .dropna(how="all", subset=list(offsets))
    )
