"""Maintain the tables derived from promoted batches, separately from the nightly job."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from nightgate.curation.claims import get_promoted_dates
from nightgate.curation.dimensions import DIMENSIONS, add_new_keys, roll_back_keys
from nightgate.curation.events import merge_events, roll_back_events
from nightgate.curation.quarantine import read_unquarantined_rows
from nightgate.curation.status_history import (
    get_covered_dates,
    extend_status_history,
    roll_back_status_history,
)
from nightgate.functions.values import is_one_of
from nightgate.marts.breakdowns import refresh_policy_mart
from nightgate.monitoring.profiles import store_distinct_sketches
from nightgate.session import run_concurrently
from nightgate.sources.warehouse import Warehouse


def extend_derived_tables(warehouse: Warehouse, batch_date: date) -> bool:
    """Add a batch to the curated events, dimensions, status history and sketches, and refresh the policy mart.

    To enforce the promotion gate, this returns False for a date that has not been promoted and excludes
    quarantined rows. The operation is idempotent.
    """
    if batch_date not in get_promoted_dates(warehouse["curated_claims"]):
        return False
    snapshot_df = read_unquarantined_rows(warehouse, [batch_date])
    all_batches_df = read_unquarantined_rows(
        warehouse, {batch_date, *get_covered_dates(warehouse["claim_status_history"])}
    )
    steps = [
        partial(
            merge_events,
            warehouse,
            warehouse["raw_events"].read(batch_date=[batch_date]),
        ),
        *[
            partial(add_new_keys, warehouse, dimension, snapshot_df)
            for dimension in DIMENSIONS
        ],
        partial(
            extend_status_history,
            warehouse["claim_status_history"],
            all_batches_df,
            [batch_date],
        ),
        partial(store_distinct_sketches, warehouse["batch_sketches"], snapshot_df),
        partial(refresh_policy_mart, warehouse),
    ]
    run_concurrently(warehouse.spark, steps)
    return True


def roll_back_derived_tables(warehouse: Warehouse, dates: Collection[date]) -> None:
    """Roll back the batches for `dates` from the curated events, dimensions, status history and sketches.

    Affected records are rebuilt from the remaining processed batches. Quarantined events are kept as audit evidence.
    The operation is idempotent, so an interrupted call can be retried.
    """
    history = warehouse["claim_status_history"]
    sketches = warehouse["batch_sketches"]
    remaining_dates = get_covered_dates(history) - set(dates)

    def roll_back_curated_events() -> None:
        roll_back_events(
            warehouse["curated_events"],
            dates,
            warehouse["raw_events"].read(batch_date=remaining_dates),
        )

    def roll_back_dimension(dimension: str) -> None:
        roll_back_keys(
            warehouse,
            dimension,
            read_unquarantined_rows(warehouse, dates),
            read_unquarantined_rows(warehouse, remaining_dates),
        )

    def roll_back_history() -> None:
        roll_back_status_history(
            history,
            read_unquarantined_rows(warehouse, get_covered_dates(history)),
            dates,
        )

    steps = {
        "curated_events": roll_back_curated_events,
        **{
            f"dim_{dimension}": partial(roll_back_dimension, dimension)
            for dimension in DIMENSIONS
        },
        "claim_status_history": roll_back_history,
        "batch_sketches": lambda: sketches.overwrite(
            sketches.read().filter(~is_one_of("batch_date", dates))
        ),
    }
    run_concurrently(
        warehouse.spark,
        [step for name, step in steps.items() if warehouse[name].exists()],
    )
