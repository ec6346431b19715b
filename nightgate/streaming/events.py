"""Three streaming jobs over RAW event rows. Each has its own tables and checkpoint, and can run independently.

The cost of a micro-batch scales with its own size, not with the history. The two aggregation jobs append every
event version to a ledger partitioned by event date. They look up only the micro-batch's events in the ledger,
retract the superseded versions, and apply the delta to the totals.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from nightgate.curation.conform import (
    EVENT_IDENTITY,
    get_current_events,
    latest_deliveries,
    to_typed_events,
)
from nightgate.curation.events import find_rows_with_invalid_keys
from nightgate.marts.event_totals import aggregate_claim_deltas, apply_payment_changes
from nightgate.operators.keyed import broadcast_if_small, union_all
from nightgate.schemas import EVENT_KEY
from nightgate.session import run_concurrently, materialize
from nightgate.sources.stored_table import Receipts, StoredTable
from nightgate.sources.warehouse import Warehouse
from nightgate.streaming.increments import follow, has_applied, receipt_of

# Callback that writes a micro-batch's results, given its changes, its incoming events and the receipt to commit.
type Update = Callable[[DataFrame, DataFrame, Receipts], object]


def follow_events(
    warehouse: Warehouse, stream: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that upserts `curated_events` and routes rows with invalid keys to `quarantined_events`."""
    quarantine_table = warehouse["quarantined_events"]

    def process_micro_batch(raw_df: DataFrame, increment: int) -> None:
        writes = [
            partial(
                warehouse["curated_events"].merge,
                latest_deliveries(to_typed_events(raw_df)),
            )
        ]
        if not has_applied(quarantine_table, increment):
            writes.append(
                partial(
                    quarantine_table.append,
                    find_rows_with_invalid_keys(raw_df),
                    receipt_of(increment),
                )
            )
        run_concurrently(warehouse.spark, writes)

    return follow(stream, warehouse, "events", process_micro_batch, every)


def follow_claim_states(
    warehouse: Warehouse, stream: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that maintains `claim_event_state`: each claim's status and payments, derived from events.

    The full ledger is scanned for a claim's other events only when a correction removes a status.
    """
    ledger = warehouse["claim_ledger"]
    state_table = warehouse["claim_event_state"]

    def update_claim_states(
        changes_df: DataFrame, incoming_df: DataFrame, receipt: Receipts
    ) -> None:
        changes_df = materialize(changes_df, "changes")
        status_removed_df = changes_df.filter(
            "new_status IS NOT NULL AND new.new_status IS NULL"
        ).select("claim_id")
        if row_count := status_removed_df.count():
            history_df = (
                ledger.read()
                .union(incoming_df)
                .join(
                    broadcast_if_small(status_removed_df, row_count),
                    "claim_id",
                    "left_semi",
                )
            )
            changes_df = union_all(
                [
                    changes_df,
                    get_current_events(history_df, ledger.schema.names).withColumn(
                        "sign", lit(0)
                    ),
                ]
            )
        state_table.merge(aggregate_claim_deltas(changes_df), receipt)

    process_micro_batch = partial(
        _apply_to_ledger, ledger, state_table, update_claim_states
    )
    return follow(
        to_typed_events(stream).select(*ledger.schema.names),
        warehouse,
        "claim_states",
        process_micro_batch,
        every,
    )


def follow_payment_days(
    warehouse: Warehouse, stream: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that maintains `payment_days`: payment totals by payment date."""
    ledger = warehouse["payment_ledger"]
    daily_totals_table = warehouse["payment_days"]

    def update_daily_totals(
        changes_df: DataFrame, _: DataFrame, receipt: Receipts
    ) -> None:
        daily_totals_table.overwrite(
            apply_payment_changes(daily_totals_table.read(), changes_df), receipt
        )

    payments_df = (
        to_typed_events(stream)
        .filter(col("event_type") == "PAYMENT")
        .select(*ledger.schema.names)
    )
    return follow(
        payments_df,
        warehouse,
        "payment_days",
        partial(_apply_to_ledger, ledger, daily_totals_table, update_daily_totals),
        every,
    )


def _apply_to_ledger(
    ledger: StoredTable,
    totals: StoredTable,
    update: Update,
    rows: DataFrame,
    increment: int,
) -> None:
    """Update the totals before committing to the ledger, so a restart in between computes the same changes."""
    if has_applied(ledger, increment):
        return
    staged = ledger.stage(rows, rebalance=True)
    if not has_applied(totals, increment):
        incoming_df = staged.read().dropna(subset=EVENT_IDENTITY)
        ledger_df = ledger.read(event_day=staged.values("event_day") - {None})
        update(
            _compute_ledger_changes(
                ledger_df.dropna(subset=EVENT_IDENTITY), incoming_df
            ),
            incoming_df,
            receipt_of(increment),
        )
    ledger.publish([staged], receipt_of(increment))


def _compute_ledger_changes(ledger_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return each new or updated event's latest version with `sign` 1, and its previous version, if any, with -1.

    Both rows include the latest version as `new`. Versions are compared as structs, so the order of the
    ledger's non-key columns determines which is the latest.
    """
    existing_df = ledger_df.join(
        broadcast_if_small(incoming_df.select(*EVENT_KEY)), list(EVENT_KEY), "left_semi"
    )
    event_version = struct(*incoming_df.drop(*EVENT_KEY).columns)
    grouped_events = union_all(
        [existing_df.withColumn("is_booked", lit(True)), incoming_df]
    ).groupBy(*EVENT_KEY)
    latest_df = grouped_events.agg(
        F.max(event_version).alias("new"),
        F.max(when(col("is_booked"), event_version)).alias("old"),
    )
    changes_df = latest_df.filter("NOT new <=> old").selectExpr(
        "*", "stack(2, 1, new, -1, old) AS (sign, event)"
    )
    return changes_df.filter("event IS NOT NULL").select(
        *EVENT_KEY, "event.*", "sign", "new"
    )
