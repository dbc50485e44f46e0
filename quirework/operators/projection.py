"""Projection of columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def select_without_inlining(
    df: DataFrame, *keep: str, **computed_cols: Column
) -> DataFrame:
    """Select ``keep`` and ``computed_cols``, evaluating each expression once per row.

    After a plain ``select``, predicate pushdown from a later filter or join copies the expression
    into the scan, so a regex runs over each full text twice. A generator blocks that pushdown.
    """
    computed_struct = struct(
        *[column.alias(name) for name, column in computed_cols.items()]
    )
    return df.select(*keep, inline(array(computed_struct)))
