"""Replay RAW data through the promotion gate: rebuilds, retries, legacy schemas and recovery of blocked batches."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from nightgate.controls.batches import Batches
from nightgate.controls.gate import open_gates, with_gate
from nightgate.controls.register import (
    PROMOTION_GATE,
    SNAPSHOT_CONTROLS,
    TABLE_CONTROLS,
)
from nightgate.controls.results import cleared_runs, store_results
from nightgate.controls.suite import run_suite
from nightgate.controls.table_checks import check_batches
from nightgate.curation.claims import collect_batch_dates, merge_dates, promote_runs
from nightgate.curation.conform import to_typed_events, to_typed_snapshot
from nightgate.curation.quarantine import quarantine_and_promote
from nightgate.evidence.audit import open_runs, scheduled_run_id
from nightgate.evidence.results import append_results
from nightgate.plans.governed import finish_runs, runs_to_do, runs_with_free_ids
from nightgate.session import materialize, utc_now
from nightgate.sources.warehouse import Warehouse


def gate_and_promote(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Validate each batch date in a RAW snapshot table, store the results and merge the dates that pass.

    Returns the rows merged into the curated table.
    """
    snapshot_df = to_typed_snapshot(raw_df)
    results_df = with_gate(
        materialize(check_batches(snapshot_df, SNAPSHOT_CONTROLS), "results")
    )
    stored_df = append_results(
        warehouse["control_result"], results_df.withColumn("run_id", scheduled_run_id())
    )
    return merge_dates(
        warehouse["curated_claims"],
        snapshot_df,
        collect_batch_dates(open_gates(stored_df)),
    )


def replay_batches(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Run `gate_and_promote` on historical batches and report the `effect` on each claim.

    The merge can overwrite newer records, so claims that were ROLLED_BACK to an older state need review.
    """
    before_df = (
        warehouse["curated_claims"]
        .read()
        .select(
            "claim_id",
            col("batch_date").alias("old_batch_date"),
            col("claim_status").alias("old_claim_status"),
            col("claim_amount_incurred").alias("old_amount_incurred"),
        )
    )
    merged_df = gate_and_promote(warehouse, raw_df).filter(isnotnull("claim_id"))
    effect = (
        when(isnull("old_batch_date"), "INSERTED")
        .when(col("old_batch_date") > col("batch_date"), "ROLLED_BACK")
        .otherwise("UPDATED")
    )
    return merged_df.join(before_df, "claim_id", "left").select(
        "claim_id",
        effect.alias("effect"),
        "batch_date",
        "claim_status",
        "claim_amount_incurred",
        *before_df.columns[1:],
    )


def retry_batches(warehouse: Warehouse, started_at: datetime) -> None:
    """Revalidate each batch date in RAW in a new audited run, starting at `started_at`, and promote those that pass.

    Each audit record is written as STARTED before validation and set to PASSED only after the merge. Earlier runs
    are left unchanged, whether or not they finished.
    """
    snapshot_df = to_typed_snapshot(warehouse["raw_snapshot"].read())
    events_df = to_typed_events(warehouse["raw_events"].read())
    batch_dates = collect_batch_dates(
        snapshot_df.select("batch_date").union(events_df.select("batch_date"))
    )
    runs = runs_with_free_ids(warehouse, dict.fromkeys(batch_dates, started_at))
    open_runs(warehouse, runs)
    batches = Batches(warehouse, runs)
    results = run_suite(batches, [*TABLE_CONTROLS, PROMOTION_GATE])
    store_results(batches, results)
    finish_runs(
        warehouse,
        runs,
        promote_runs(
            warehouse["curated_claims"], snapshot_df, cleared_runs(runs, results)
        ),
    )


def salvage_date(warehouse: Warehouse, batch_date: date) -> DataFrame:
    """Run `quarantine_and_promote` on a blocked batch in its own audited run and mark the date as promoted."""
    runs = runs_to_do(
        warehouse, [batch_date], lambda _: utc_now(), rerun=["FAILED", "PASSED", None]
    )
    open_runs(warehouse, runs)
    snapshot_df = Batches(warehouse, runs).rows("snapshot")
    report_df = quarantine_and_promote(warehouse, snapshot_df, runs)
    finish_runs(
        warehouse, runs, promote_runs(warehouse["curated_claims"], snapshot_df, runs)
    )
    return report_df
