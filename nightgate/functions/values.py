"""Column expression helpers for literals, arrays and aggregates."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    expr,
    greatest,
    lit,
    when,
)
from pyspark.sql.types import DecimalType

from nightgate.schemas import MONEY_TOTAL


def timestamp_literal(value: datetime) -> Column:
    """Build a `timestamp_ntz` literal. `lit` would convert the value using the system time zone."""
    return expr(sql_literal(value))


def date_literal(value: date) -> Column:
    return expr(sql_literal(value))


def is_one_of(column: str, values: Collection[date | str | None]) -> Column:
    """Build an IN predicate on `column` that also matches null if `values` contains None.

    Supports predicate pushdown. Built as SQL because `isin` makes one JVM call per value.
    """
    in_list = ", ".join(
        sorted(sql_literal(value) for value in values if value is not None)
    )
    conditions = [f"{column} IN ({in_list})"] if in_list else []
    if None in values:
        conditions.append(f"{column} IS NULL")
    return expr(" OR ".join(conditions) or "false")


def map_values_by_key(
    key_expr: str, mapping: Mapping[str, datetime | str | int]
) -> Column:
    """Look up the SQL expression `key_expr` in `mapping`, returning null if there is no match."""
    cases = " ".join(
        f"WHEN {sql_literal(key)} THEN {sql_literal(value)}"
        for key, value in mapping.items()
    )
    return expr(f"CASE {key_expr} {cases} END" if mapping else "NULL")


def sql_literal(value: datetime | date | str | int) -> str:
    """Format a SQL literal. Strings that need escaping are hex-encoded so parser settings cannot affect them."""
    if isinstance(value, int):
        return f"{value}L"
    if isinstance(value, date):
        return f"{'TIMESTAMP_NTZ' if isinstance(value, datetime) else 'DATE'} '{value}'"
    return (
        f"'{value}'"
        if re.fullmatch(r"[\w .:-]*", value)
        else f"string(X'{value.encode().hex()}')"
    )


def build_conditional_array(items: Iterable[tuple[Column, Column | str]]) -> Column:
    """Given (condition, value) pairs, build an array of the values whose condition is true, preserving order.

    Most rows match no condition, so the array is only constructed for rows with at least one match.
    """
    conditions, values = zip(*items, strict=True)
    matched_values = array_compact(array(*map(when, conditions, values)))
    return when(greatest(lit(False), *conditions), matched_values).otherwise(array())


def coalesce_to_zero(column: Column | str) -> Column:
    """Replace nulls in `column` with 0."""
    return coalesce(column, lit(0))


def sum_money(amount: Column | str, data_type: DecimalType = MONEY_TOTAL) -> Column:
    """Sum `amount`, returning 0 if there are no non-null values."""
    return coalesce_to_zero(F.sum(amount)).cast(data_type)


def pass_or_fail(passed: Column) -> Column:
    """Return PASS where `passed` is true and FAIL where it is false or null."""
    return when(passed, "PASS").otherwise("FAIL")


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an `array<string>` literal."""
    return expr(f"CAST(array({', '.join(map(sql_literal, values))}) AS array<string>)")
