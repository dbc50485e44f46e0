"""Helpers for comparing query results, ignoring row order and floating-point rounding error."""

from __future__ import annotations

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from quirework.sources.archive import SCHEMAS


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a SQL statement in DuckDB against an archive's tables."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return conn.sql(statement).to_arrow_table()


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value


def _sort_key(value: object) -> tuple:
    if isinstance(value, tuple):
        return (1, sorted(map(_sort_key, value), key=lambda part: part[0] == 2))
    if isinstance(value, float):
        return (2, round(value, 6))
    return (0, 0) if value is None else (1, value)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result into a sorted list of plain tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(map(_normalize_value, table.to_pylist()), key=_sort_key)


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-13)
    return actual == expected


def assert_rows(result: DataFrame | pa.Table, expected: list[tuple]) -> None:
    actual_rows = collect_sorted_rows(result)
    expected_rows = sorted(map(_normalize_value, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _normalize_type(column_type: pa.DataType) -> str:
    if pa.types.is_timestamp(column_type) or pa.types.is_nested(column_type):
        return type(column_type).__name__
    return str(column_type)


def assert_tables_equal(result_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, column types and rows match."""
    actual = result_df.toArrow()
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert_rows(actual, collect_sorted_rows(expected))
