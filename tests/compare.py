"""Helpers for comparing query results row by row."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from wardlens.crosscheck import sql_files, build_sql


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as plain tuples."""
    arrow = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*[column.to_pylist() for column in arrow.columns]))


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    ordered: bool = False,
) -> None:
    """Assert that the rows match, comparing floats with a tolerance and other values exactly."""
    actual_rows = (
        collect_rows(actual)
        if isinstance(actual, DataFrame)
        else [tuple(row) for row in actual]
    )
    expected_rows = [tuple(row) for row in expected]
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for row, other in zip(actual_rows, expected_rows):
        matches = len(row) == len(other) and all(map(_values_match, row, other))
        assert (
            matches
        ), f"got {row}, expected {other} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL file in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(build_sql(name)).to_arrow_table()


def assert_matches_sql(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the named SQL query, in order if it is sorted."""
    actual = result.toArrow()
    expected = run_sql(name, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    ordered = "\nORDER BY" in sql_files()[name].read_text()
    assert_rows(collect_rows(actual), collect_rows(expected), ordered)


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, (int, float)):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def _sort_key(row: tuple) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float)]
    rounded = [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]
    return exact, rounded
