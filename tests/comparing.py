"""Helpers for comparing results, ignoring row order and floating-point rounding error."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from voxelmill.sources.schemas import SCHEMAS


def connect(folder) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `folder`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def values_match(a, b, tolerance: float = 1e-9) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(
            values_match(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, (int, float)):
        return (
            math.isnan(a)
            and math.isnan(b)
            or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance * 1e-4)
        )
    return a == b


def _order(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if not (value is None or isinstance(value, (float, list)))
    ]
    return exact_values, repr(row)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs contain the same rows in any order. Each may be a DataFrame or a list of tuples."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_order,
        )
        for rows in (actual, expected)
    )
    mismatches = [
        pair for pair in zip(actual, expected) if not values_match(*pair, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} rows differ, first {mismatches[0]}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, statement: str, folder) -> None:
    with connect(folder) as connection:
        expected = connection.sql(statement)
        assert df.columns == expected.columns
        assert_same_rows(df, expected.fetchall())
