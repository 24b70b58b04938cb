"""Helpers for running SQL on the input tables and comparing results regardless of row order."""

import math
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from gridflow.plans.sql import with_shared_ctes
from gridflow.schemas import INPUT_SCHEMAS


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB, with the input tables as views."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))


def query(data_dir: str, select_sql: str) -> list[dict]:
    """Run a query with the shared CTEs available and return its rows."""
    return run_sql(data_dir, with_shared_ctes(select_sql)).to_pylist()


def physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as text. After a collect, this is the final executed plan."""
    return rows._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within ``tolerance``."""
    assert actual.column_names == expected.column_names, actual.column_names
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert _close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[list]:
    columns = (column.to_pylist() for column in table.columns)
    rows = (
        [_normalize_value(value) for value in row] for row in zip(*columns, strict=True)
    )
    return sorted(rows, key=_sort_key)


def _normalize_value(value):
    return round(value.timestamp() * 1e6) if isinstance(value, datetime) else value


def _sort_key(row: list) -> tuple:
    """Build a sort key with exact values first, so floating-point error cannot reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _close(left, right, tolerance)
            for left, right in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return type(actual) is type(expected) and actual == expected
