"""Assertions that compare DataFrames with expected rows or DuckDB results, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the input tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def _row_sort_key(row: Sequence) -> tuple:
    non_numeric = [repr(value) for value in row if not isinstance(value, int | float)]
    return (
        non_numeric,
        [value for value in row if isinstance(value, int)],
        [v for v in row if isinstance(v, float)],
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=2e-9)
    return type(actual) is type(expected) and actual == expected


def assert_rows_equal(result: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the result has exactly the expected rows, with a float tolerance for summation order."""
    actual = sorted(map(tuple, result.collect()), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the result has the same columns and rows as a DuckDB query."""
    columns, rows = run_sql(query, data_dir)
    assert result.columns == columns
    assert_rows_equal(result, rows)
