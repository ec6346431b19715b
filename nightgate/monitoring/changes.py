"""Change detection between consecutive snapshot batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    size,
    struct,
    when,
)

from nightgate.curation.conform import claim_states
from nightgate.functions.values import (
    coalesce_to_zero,
    string_array_literal,
    build_conditional_array,
)
from nightgate.schemas import AMOUNTS, MONEY_TOTAL

COMPARED_COLUMNS = (
    "policy_id",
    "customer_id",
    *AMOUNTS,
    "loss_date",
    "report_date",
    "claim_status",
    "pii_class",
)


def day_changes(snapshot: DataFrame) -> DataFrame:
    """Return one row per batch date and claim that was ADDED, REMOVED or CHANGED since the previous batch.

    Uses lag and lead over each claim's states to avoid a self-join. A state emits ADDED or CHANGED
    if it is new or differs from the previous batch, and REMOVED if the claim is missing from the next.
    """
    date_window = Window.orderBy("batch_date")
    calendar = (
        snapshot.dropna(subset=["claim_id", "batch_date"])
        .select("batch_date")
        .distinct()
    )
    # One row per calendar day, so an unpartitioned window and a broadcast are safe.
    calendar = calendar.withColumns(
        {
            "prev_date": lag("batch_date").over(date_window),
            "next_date": lead("batch_date").over(date_window),
        }
    )

    claim_window = date_window.partitionBy("claim_id")
    lag_lead_columns = {
        "before": lag(struct("batch_date", *COMPARED_COLUMNS)).over(claim_window),
        "next_seen": lead("batch_date").over(claim_window),
    }
    changed_columns = build_conditional_array(
        (~col(name).eqNullSafe(col(f"before.{name}")), name)
        for name in COMPARED_COLUMNS
    )
    in_prev_batch = col("before.batch_date") == col("prev_date")
    states = (
        claim_states(snapshot, COMPARED_COLUMNS)
        .withColumns(lag_lead_columns)
        .join(broadcast(calendar), "batch_date")
        .withColumn("differing", when(in_prev_batch, changed_columns))
    )

    incurred = coalesce_to_zero("claim_amount_incurred")
    incurred_change = incurred - coalesce_to_zero("before.claim_amount_incurred")
    upsert = when(
        isnull("differing"),
        _change_struct(
            "ADDED", "batch_date", "prev_date", string_array_literal([]), incurred
        ),
    ).when(
        size("differing") > 0,
        _change_struct(
            "CHANGED", "batch_date", "prev_date", col("differing"), incurred_change
        ),
    )
    is_removed = ~col("next_date").eqNullSafe(col("next_seen"))
    removal = when(
        is_removed,
        _change_struct(
            "REMOVED", "next_date", "batch_date", string_array_literal([]), -incurred
        ),
    )
    changes = states.select("claim_id", inline(array(upsert, removal))).filter(
        isnotnull("prev_batch_date")
    )
    return changes.select(
        "batch_date",
        "claim_id",
        "prev_batch_date",
        "change_type",
        "changed_columns",
        "incurred_change",
    )


def _change_struct(
    change_type: str,
    date_column: str,
    prev_date_column: str,
    changed_columns: Column,
    incurred_change: Column,
) -> Column:
    return struct(
        col(date_column).alias("batch_date"),
        col(prev_date_column).alias("prev_batch_date"),
        lit(change_type).alias("change_type"),
        changed_columns.alias("changed_columns"),
        incurred_change.cast(MONEY_TOTAL).alias("incurred_change"),
    )
