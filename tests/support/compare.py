"""Helpers for comparing DataFrames with expected rows as multisets."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {
    "varchar": "string",
    "timestamp": "timestamp_ntz",
    "varchar[]": "array<string>",
}


def _normalize_value(value):
    if isinstance(value, float):
        return f"{value + 0.0:.10g}"
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = actual - expected
    missing = expected - actual
    assert not unexpected and not missing, (
        f"{unexpected.total()} unexpected rows, such as {list(unexpected)[:3]}; "
        f"{missing.total()} missing rows, such as {list(missing)[:3]}"
    )


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each exported table."""
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(actual: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that `actual` has the same column names, types and rows as the DuckDB query result."""
    with connect_duckdb(tables_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _DUCKDB_TYPES.get(dtype, dtype)
            for dtype in map(str.lower, map(str, expected.types))
        ]
        assert actual.dtypes == list(zip(expected.columns, expected_types, strict=True))
        assert_same_rows(actual, expected.fetchall())


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
