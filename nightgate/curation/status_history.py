"""Claim status history (SCD Type 2), preserving the statuses that the curated table overwrites."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lag, lead, lit, when

from nightgate.curation.claims import filter_by_batch_dates
from nightgate.curation.conform import claim_states
from nightgate.operators.keyed import broadcast_if_small
from nightgate.session import materialize
from nightgate.sources.merged_table import MergedTable


def build_status_periods(
    snapshot: DataFrame, history_df: DataFrame | None = None
) -> DataFrame:
    """Build status periods from `snapshot`, extending the earlier periods in `history_df` if given.

    A period starts when a claim first appears or changes status; absence from a batch doesn't end it.
    Rows are first deduplicated by claim and date, so each window partition has at most one row per day.
    """
    intervals_df = claim_states(snapshot, ["claim_status"]).select(
        "claim_id",
        lit(1).cast("bigint").alias("period_no"),
        "claim_status",
        col("batch_date").alias("valid_from"),
        col("batch_date").alias("last_seen"),
        lit(1).cast("bigint").alias("nights"),
    )
    if history_df is not None:
        intervals_df = intervals_df.unionByName(
            history_df.select(*intervals_df.columns)
        )

    claim_window = Window.partitionBy("claim_id").orderBy("valid_from")
    is_first = lag("valid_from").over(claim_window).isNull()
    status_changed = ~col("claim_status").eqNullSafe(
        lag("claim_status").over(claim_window)
    )
    return (
        intervals_df.withColumn(
            "step",
            when(is_first, col("period_no")).otherwise(status_changed.cast("bigint")),
        )
        .withColumn("period_no", F.sum("step").over(claim_window))
        .groupBy("claim_id", "period_no", "claim_status")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("last_seen").alias("last_seen"),
            F.sum("nights").alias("nights"),
        )
        .withColumn("valid_to", lead("valid_from").over(claim_window))
        .select(
            "claim_id",
            "period_no",
            "claim_status",
            "valid_from",
            "valid_to",
            "last_seen",
            "nights",
        )
        .withColumn("is_current", isnull("valid_to"))
    )


def extend_status_history(
    table: MergedTable, snapshot: DataFrame, dates: Collection[date]
) -> None:
    """Merge the batches for `dates` into the history. `snapshot` must also contain all batches already covered.

    Only claims in the added batches are updated. Dates after all covered dates extend the stored periods incrementally.
    A late-arriving or replayed date recomputes those claims' periods from all covered batches.
    """
    covered_dates = get_covered_dates(table)
    incoming_df = filter_by_batch_dates(snapshot, dates)
    claim_ids_df = incoming_df.select("claim_id").distinct()
    if not covered_dates:
        periods_df = build_status_periods(incoming_df)
    elif min(dates, default=date.max) > max(covered_dates):
        periods_df = build_status_periods(
            incoming_df, table.read().join(claim_ids_df, "claim_id", "left_semi")
        )
    else:
        periods_df = build_status_periods(
            filter_by_batch_dates(snapshot, {*covered_dates, *dates}).join(
                claim_ids_df, "claim_id", "left_semi"
            )
        )
    table.merge(periods_df, {"dates": sorted(map(str, {*covered_dates, *dates}))})


def roll_back_status_history(
    table: MergedTable, snapshot: DataFrame, dates: Collection[date]
) -> None:
    """Roll back `dates` by recomputing the affected claims' periods from the remaining covered batches in `snapshot`."""
    rollback_dates = get_covered_dates(table) & set(dates)
    remaining_dates = get_covered_dates(table) - set(dates)
    if rollback_dates:
        claim_ids_df = broadcast_if_small(
            materialize(
                filter_by_batch_dates(snapshot, rollback_dates)
                .select("claim_id")
                .distinct(),
                "claims",
            )
        )
        recomputed_df = build_status_periods(
            filter_by_batch_dates(snapshot, remaining_dates).join(
                claim_ids_df, "claim_id", "left_semi"
            )
        )
        unchanged_df = table.read().join(claim_ids_df, "claim_id", "left_anti")
        table.overwrite(
            unchanged_df.unionByName(recomputed_df),
            {"dates": sorted(map(str, remaining_dates))},
        )


def get_covered_dates(table: MergedTable) -> set[date]:
    """Return the batch dates included in the stored history."""
    return set(map(date.fromisoformat, table.receipts.get("dates", ())))
