"""Helpers for comparing tables as multisets of rows, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from brewtally import sql_specs
from brewtally.sources.schemas import FEED_SCHEMAS


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with one view per raw feed in `folder`."""
    connection = duckdb.connect()
    for feed in FEED_SCHEMAS:
        path = Path(folder, f"{feed}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        if path.exists():
            connection.execute(
                f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def run_reference_sql(job_name: str, folder: str) -> pa.Table:
    """Run a job's reference SQL against the feeds in `folder`."""
    with connect(folder) as connection:
        return connection.sql(sql_specs.build_statement(job_name)).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def to_sorted_tuples(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as deterministically sorted tuples, optionally selecting only `columns`."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    selected = table.select(columns) if columns else table
    return sorted(
        zip(*(column.to_pylist() for column in selected.columns)), key=_sort_key
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_rows(
    table: DataFrame | pa.Table, columns: str, expected: list[tuple]
) -> None:
    """Assert that the named columns contain exactly the expected rows, in any order."""
    actual = to_sorted_tuples(table, *columns.split())
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    assert actual.schema.names == expected.schema.names, (
        actual.schema.names,
        expected.schema.names,
    )
    assert_rows(actual, "", to_sorted_tuples(expected))
