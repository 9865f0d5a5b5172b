"""Helpers for comparing a DataFrame with DuckDB's result on the same tables."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from lensmood.plans.specs import with_shared_ctes
from lensmood.sources.tables import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        table_path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(table_path / "*.parquet" if table_path.is_dir() else table_path)
        ).create_view(name)
    return connection


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a query, which may reference the shared CTEs, and return its rows."""
    return connect_duckdb(data_dir).sql(with_shared_ctes(query)).fetchall()


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that `result` has the same column names, types and rows as `query`, ignoring row order."""
    actual = result.toArrow()
    expected = connect_duckdb(data_dir).sql(query).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    for actual_item, expected_item in zip(actual.schema, expected.schema):
        assert (
            actual_item.type.id == expected_item.type.id
        ), f"{actual_item} should be {expected_item}"
    actual_rows, expected_rows = (
        sorted(table.to_pylist(), key=_sort_key) for table in (actual, expected)
    )
    for actual_item, expected_item in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_item, expected_item
        ), f"{actual_item} should be {expected_item}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row: dict) -> tuple:
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        value for value in row.values() if isinstance(value, float)
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(found, dict) and isinstance(wanted, dict):
        return found.keys() == wanted.keys() and all(
            _values_match(found[name], wanted[name]) for name in found
        )
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    return found == wanted
