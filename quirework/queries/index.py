"""Registry of predefined queries and their reference SQL, keyed by query name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from quirework.queries import (
    catalogue,
    learning,
    maintenance,
    network,
    similarity,
    streams,
    vocabulary,
    weighting,
    words,
)

MODULES = (
    words,
    catalogue,
    weighting,
    vocabulary,
    similarity,
    network,
    learning,
    maintenance,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_query_summary(name: str) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]


def get_query_sql(name: str) -> str | None:
    """Return the query's DuckDB reference SQL, or ``None`` if it has no SQL equivalent."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
