"""Conform RAW tables with named or positional columns to a common typed schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from nightgate.functions.parsing import read_as
from nightgate.functions.values import timestamp_literal
from nightgate.operators.keyed import latest_per_key
from nightgate.schemas import (
    CURATED_EVENTS,
    EVENT_FIELDS,
    EVENT_KEY,
    FILE_LINEAGE,
    LOAD_ORDER,
    SNAPSHOT_FIELDS,
    TEXT,
    positional,
)
from nightgate.session import utc_now

# An event with a null in any of these columns cannot be merged.
EVENT_IDENTITY = ["batch_date", *EVENT_KEY]
LOAD_TIME_COLUMNS = ("loaded_at", "load_ts")


def detect_raw_layout(raw_df: DataFrame) -> str:
    """Return `named` if the columns use field names, or `positional` if they are `col_1` and so on."""
    return "named" if "batch_date" in map(str.lower, raw_df.columns) else "positional"


def load_time_column(raw_df: DataFrame) -> str | None:
    """Return the name of the load timestamp column, or None if there isn't one."""
    return next(
        (name for name in LOAD_TIME_COLUMNS if name in map(str.lower, raw_df.columns)),
        None,
    )


def conform_to_schema(
    raw_df: DataFrame, schema: StructType, *extra_columns: Column
) -> DataFrame:
    """Conform `raw_df` to `schema`, plus file lineage, `loaded_at` and `extra_columns`. Unparseable values become null.

    `loaded_at` defaults to the current time only if the table has no load timestamp column.
    """
    source_types = {column.name.lower(): column.dataType for column in raw_df.schema}
    source_names = (
        schema.names
        if detect_raw_layout(raw_df) == "named"
        else positional(len(schema)).names
    )
    projection = {}
    for field, source_name in zip(
        [*schema, *FILE_LINEAGE], [*source_names, *FILE_LINEAGE.names], strict=True
    ):
        if source_name not in source_types:
            projection[field.name] = lit(None).cast(field.dataType)
        elif source_types[source_name] == TEXT != field.dataType:
            projection[field.name] = read_as(col(source_name), field.dataType)
        else:
            projection[field.name] = source_name
    projection["loaded_at"] = load_time_column(raw_df) or timestamp_literal(utc_now())
    typed_df = raw_df.select(*projection.values(), *extra_columns)
    return typed_df.toDF(*projection, *typed_df.columns[len(projection) :])


def to_typed_snapshot(raw_df: DataFrame) -> DataFrame:
    return conform_to_schema(raw_df, SNAPSHOT_FIELDS)


def to_typed_events(raw_df: DataFrame, *extra_columns: Column) -> DataFrame:
    return conform_to_schema(raw_df, EVENT_FIELDS, *extra_columns)


def claim_states(snapshot: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `columns` from the last loaded row for each claim and batch date."""
    return _get_last_loaded_rows(
        _drop_null_keys(snapshot), ["claim_id", "batch_date"], [], columns
    )


def get_current_claims(snapshot: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `batch_date` and `columns` from each claim's last loaded row in its latest batch."""
    return _get_last_loaded_rows(
        _drop_null_keys(snapshot),
        ["claim_id"],
        ["batch_date"],
        ["batch_date", *columns],
    )


def get_current_events(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate typed `events` by claim, time and type, keeping `batch_date` and `columns` from the latest delivery.

    Rows with a null key or batch date are dropped afterwards, as filtering first would parse the strings twice.
    """
    return _get_last_loaded_rows(
        events, EVENT_KEY, ["batch_date"], ["batch_date", *columns]
    ).dropna(subset=EVENT_IDENTITY)


def latest_deliveries(events: DataFrame) -> DataFrame:
    """Return `get_current_events` with all curated event columns."""
    return get_current_events(events, CURATED_EVENTS.names)


def _drop_null_keys(snapshot: DataFrame) -> DataFrame:
    return snapshot.filter("claim_id IS NOT NULL AND batch_date IS NOT NULL")


def _get_last_loaded_rows(
    df: DataFrame,
    keys: Sequence[str],
    leading_sort_columns: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    sort_columns = [*leading_sort_columns, *LOAD_ORDER]
    projected_df = df.select(*dict.fromkeys([*keys, *sort_columns, *columns]))
    return latest_per_key(projected_df, keys, sort_columns).select(
        *dict.fromkeys([*keys, *columns])
    )
