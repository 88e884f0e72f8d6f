"""Helpers for comparing a job's output with its reference SQL query or with another result."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from coverlift.definitions import build_sql_definition


def run_sql(query: str, source_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `source_dir`."""
    with duckdb.connect() as conn:
        for path in Path(source_dir).glob("*.parquet"):
            location = path / "*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{location}')")
        return pa.table(conn.sql(query).arrow())


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        # Compare float columns last so rounding errors cannot reorder rows that differ in other columns.
        column_order = sorted(range(len(row)), key=is_float.__getitem__)
        return tuple((row[i] is None, row[i]) for i in column_order)

    is_float = [pa.types.is_floating(column.type) for column in table.schema]
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows (including duplicates) match, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    actual_columns = [(column.name, column.type) for column in actual.schema]
    expected_columns = [(column.name, column.type) for column in expected.schema]
    assert actual_columns == expected_columns, f"{actual_columns} != {expected_columns}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_reference(
    actual: DataFrame | pa.Table, name: str, source_dir: str
) -> None:
    """Assert that `actual` equals the output of the named reference query on the same source tables."""
    assert_tables_equal(actual, run_sql(build_sql_definition(name), source_dir))
