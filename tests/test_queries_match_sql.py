"""Compare each query that has a SQL equivalent against that SQL, checking both values and types."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache

import pytest
from nightgate.evidence import queries as evidence
from tests.support.compare import assert_matches_sql

PACKAGES = [
    "ingest",
    "controls",
    "curation",
    "marts",
    "evidence",
    "monitoring",
    "plans",
]


def get_queries_with_sql(package: str) -> dict[str, tuple[Callable, str]]:
    statements = vars(importlib.import_module(f"nightgate.{package}.duckdb_sql"))
    queries = importlib.import_module(f"nightgate.{package}.queries")
    return {
        name: (query, statements[name.upper()])
        for name, query in inspect.getmembers(queries, inspect.isfunction)
        if query.__module__ == queries.__name__ and name.upper() in statements
    }


@cache
def comparisons(spark, tables_dir: str, package: str) -> dict[str, Future]:
    """Run a package's comparisons concurrently, since a single comparison leaves most cores idle."""

    def compare(query: Callable, sql: str) -> None:
        assert_matches_sql(query(spark, tables_dir), sql, tables_dir)

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(compare, *query_and_sql)
            for name, query_and_sql in get_queries_with_sql(package).items()
        }


@pytest.mark.parametrize(
    ("package", "name"),
    [(pkg, name) for pkg in PACKAGES for name in get_queries_with_sql(pkg)],
)
def test_query_matches_reference_sql(spark, tables_dir, package, name):
    comparisons(spark, tables_dir, package)[name].result()
