"""Promote claim events into the curated table, deduplicated by claim, time and type.

The table stores each event's lineage, so the latest delivery is kept regardless of merge order.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    concat,
    concat_ws,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    when,
)

from nightgate.curation.conform import (
    EVENT_IDENTITY,
    latest_deliveries,
    to_typed_events,
)
from nightgate.functions.values import is_one_of
from nightgate.operators.keyed import broadcast_if_small
from nightgate.schemas import EVENT_KEY
from nightgate.session import run_concurrently, materialize
from nightgate.sources.merged_table import MergedTable
from nightgate.sources.warehouse import Warehouse


def merge_events(warehouse: Warehouse, raw: DataFrame) -> None:
    """Upsert RAW event rows and quarantine those with invalid keys. Both writes are idempotent."""
    upsert = partial(
        warehouse["curated_events"].merge, latest_deliveries(to_typed_events(raw))
    )
    quarantine_invalid = partial(
        warehouse["quarantined_events"].append_new,
        find_rows_with_invalid_keys(raw),
        ["row_hash"],
    )
    run_concurrently(warehouse.spark, [upsert, quarantine_invalid])


def roll_back_events(
    table: MergedTable, dates: Collection[date], remaining_raw_df: DataFrame
) -> None:
    """Revert events last delivered on `dates` to their latest version in `remaining_raw_df`, or drop them if absent."""
    is_rollback_date = is_one_of("batch_date", dates)
    affected_keys_df = materialize(
        table.read().filter(is_rollback_date).select(*EVENT_KEY), "withdrawn_events"
    )
    if key_count := affected_keys_df.count():
        previous_df = to_typed_events(remaining_raw_df).join(
            broadcast_if_small(affected_keys_df, key_count),
            list(EVENT_KEY),
            "left_semi",
        )
        table.overwrite(
            table.read()
            .filter(~is_rollback_date)
            .unionByName(latest_deliveries(previous_df))
        )


def find_rows_with_invalid_keys(raw: DataFrame) -> DataFrame:
    """Return the original RAW rows with a missing or unparseable batch date or key, adding `reason` and `row_hash`."""
    typed_df = to_typed_events(raw, struct(*raw.columns).alias("_raw"))
    null_column_names = concat_ws(
        ", ", *[when(isnull(name), name) for name in EVENT_IDENTITY]
    )
    return typed_df.filter(
        " OR ".join(f"{name} IS NULL" for name in EVENT_IDENTITY)
    ).select(
        "_raw.*",
        concat(lit("Missing or unreadable: "), null_column_names).alias("reason"),
        sha2(to_json("_raw"), 256).alias("row_hash"),
    )
