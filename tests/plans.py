"""Helpers for inspecting the physical plans of query results and intermediate tables."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame

KEYLESS_JOIN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON_OPERATORS = ("EvalPython", "InPandas", "InArrow")


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def find_operators_in_plans(operators: tuple[str, ...], plans: list[str]) -> list[str]:
    """Return the ``operators`` that appear in at least one plan."""
    return [
        operator for operator in operators if any(operator in plan for plan in plans)
    ]
