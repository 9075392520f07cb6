"""Helpers for comparing job output with a reference SQL query or a list of expected rows."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from basketry.sqltext import inline_definitions


def to_multiset(rows: DataFrame | list[tuple]) -> Counter:
    """Count rows for an order-insensitive comparison that preserves duplicates."""
    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_to_comparable, row)) for row in collected_rows)


def run_sql(sql: str, snapshot_dir: str) -> pa.Table:
    """Run a query in DuckDB against the Parquet tables in a snapshot directory."""
    with duckdb.connect() as conn:
        for table_path in Path(snapshot_dir).glob("*.parquet"):
            files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        return pa.table(conn.sql(sql))


def fetch_sql_rows(sql: str, snapshot_dir: str) -> list[tuple]:
    """Run a query that may reference the library's shared CTEs and return its rows."""
    return _to_rows(run_sql(inline_definitions(sql), snapshot_dir))


def assert_matches_sql(actual_df: DataFrame, sql: str, snapshot_dir: str) -> None:
    """Assert that the schema and rows match the SQL result, within floating-point tolerance."""
    expected = run_sql(sql, snapshot_dir)
    assert (
        actual_df.schema.simpleString()
        == from_arrow_schema(expected.schema, True).simpleString()
    )
    actual_rows = sorted(_to_rows(actual_df.toArrow()), key=_sort_key)
    expected_rows = sorted(_to_rows(expected), key=_sort_key)
    assert len(actual_rows) == len(expected_rows)
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if not all(map(_values_match, *pair))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:3]}"


def _to_comparable(value: object) -> object:
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return tuple(value) if isinstance(value, list) else value


def _to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> str:
    return repr(
        [f"{value + 0.0:.6g}" if isinstance(value, float) else value for value in row]
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
