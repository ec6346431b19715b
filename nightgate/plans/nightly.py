"""The nightly job for a single batch date and the backfill job for a date range."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    sort_array,
    when,
)

from nightgate.controls.register import DEFAULT_CONTROLS, Control
from nightgate.curation.claims import is_promoted
from nightgate.evidence.audit import latest_runs, truncate_to_months
from nightgate.evidence.results import conform_results
from nightgate.functions.claims import has_failed
from nightgate.functions.file_names import extract_file_date
from nightgate.functions.values import is_one_of, coalesce_to_zero, string_array_literal
from nightgate.ingest.loading import are_loaded
from nightgate.plans.governed import (
    DAYS_PER_STEP,
    Clock,
    audited_runs,
    finish_runs,
    govern,
    govern_backlog,
    new_runs,
    runs_to_do,
)
from nightgate.schemas import TEXT, layout
from nightgate.session import utc_now
from nightgate.sources.drop_folder import DropFolder
from nightgate.sources.stored_table import StoredTable
from nightgate.sources.warehouse import Warehouse


def run_nightly(
    warehouse: Warehouse,
    drop_folder: DropFolder,
    batch_date: date,
    controls: Sequence[Control] = DEFAULT_CONTROLS,
    started_at: datetime | None = None,
    prev_batch_date: date | None = None,
) -> bool:
    """Load and validate one batch, then promote it and refresh the mart, or block it. Return True if promoted.

    Safe to rerun: if the date's latest run was interrupted, it is resumed instead of starting a new one,
    and a promoted date is skipped if its files are unchanged. Controls compare the batch against
    `prev_batch_date`, which defaults to the previous day.
    """
    audit_by_date = audited_runs(warehouse, [batch_date])
    latest_run, status = audit_by_date.get(batch_date, (None, None))
    was_promoted = status == "PASSED" and is_promoted(
        warehouse["curated_claims"], latest_run
    )
    if was_promoted and are_loaded(warehouse, drop_folder.nightly(dates=[batch_date])):
        return True

    if status != "STARTED":
        (latest_run,) = new_runs(
            warehouse, [batch_date], lambda _: started_at or utc_now(), audit_by_date
        )
    run = replace(latest_run, prev_batch_date=prev_batch_date)
    promoted = govern(warehouse, drop_folder, [run], controls)
    finish_runs(warehouse, [run], promoted)
    return bool(promoted)


def run_backfill(
    warehouse: Warehouse,
    drop_folder: DropFolder,
    start_date: date | None = None,
    end_date: date | None = None,
    controls: Sequence[Control] = DEFAULT_CONTROLS,
    clock: Clock = lambda _: utc_now(),
    rerun: Collection[str] = (),
    days_per_step: int = DAYS_PER_STEP,
) -> DataFrame:
    """Process every date from `start_date` to `end_date` inclusive and return the outcome of each.

    The range defaults to the dates spanned by `drop_folder`. A failed date does not block later ones.
    Completed dates are skipped, so a restart resumes where the job stopped. Dates whose audit status is
    in `rerun` get a new run: use FAILED after fixing their files, or PASSED after a reset.
    """
    delivered_dates = drop_folder.nightly().dates
    start_date, end_date = start_date or min(
        delivered_dates, default=None
    ), end_date or max(delivered_dates, default=None)
    dates = (
        [
            start_date + timedelta(days=offset)
            for offset in range((end_date - start_date).days + 1)
        ]
        if start_date and end_date
        else []
    )
    govern_backlog(
        warehouse,
        drop_folder,
        runs_to_do(warehouse, dates, clock, rerun),
        controls,
        days_per_step,
    )
    return get_run_outcomes(warehouse, dates, controls)


def with_load_outcomes(raw_table: StoredTable, outcomes_df: DataFrame) -> DataFrame:
    """Left join a RAW table's rows to the `outcome` and `record_count` for their source file's date."""
    raw_df = raw_table.read_as(layout(raw_table.schema, delivery=TEXT)).withColumn(
        "night", extract_file_date(col("delivery"))
    )
    lookup_df = outcomes_df.select(
        col("batch_date").alias("night"), "outcome", "record_count"
    )
    return raw_df.join(broadcast(lookup_df), "night", "left").drop("night", "delivery")


def get_run_outcomes(
    warehouse: Warehouse,
    dates: Sequence[date],
    controls: Sequence[Control] = DEFAULT_CONTROLS,
) -> DataFrame:
    """Return the outcome of the latest run for each of `dates`, based on the stored audit evidence."""
    runs_df = latest_runs(
        warehouse["run_audit"]
        .read(batch_month=truncate_to_months(dates))
        .filter(is_one_of("batch_date", dates))
    )
    months = {f"{day:%Y-%m}" for day in dates}

    def sum_loaded_rows(dataset: str) -> Column:
        return F.sum(
            when(
                (col("dataset") == dataset) & (col("status") == "LOADED"),
                col("row_count"),
            )
        )

    loads_by_run = (
        warehouse["load_log"]
        .read(run_month=months)
        .filter(is_one_of("file_date", dates))
        .groupBy("run_id")
    )
    loads_by_run = loads_by_run.agg(
        bool_or(col("status") == "MISSING").alias("any_missing"),
        bool_or(col("status") == "REFUSED").alias("any_refused"),
        sum_loaded_rows("snapshot").alias("snapshot_rows"),
        sum_loaded_rows("events").alias("event_rows"),
    )
    gate_ids = [
        control.control_id for control in controls if control.control_type == "gate"
    ]
    failures_df = (
        conform_results(warehouse["control_result"].read(run_month=months))
        .filter(has_failed() & ~col("control_id").isin(gate_ids))
        .groupBy("run_id")
        .agg(sort_array(collect_set("control_id")).alias("failed"))
    )
    outcome = (
        when(col("status") == "PASSED", "PROMOTED")
        .when(col("any_missing"), "MISSING_FILES")
        .when(col("any_refused"), "LOAD_FAILED")
        .otherwise("BLOCKED")
    )
    failed_controls = coalesce(
        when(outcome.isin("PROMOTED", "BLOCKED"), col("failed")),
        string_array_literal([]),
    )
    return (
        runs_df.join(loads_by_run, "run_id", "left")
        .join(failures_df, "run_id", "left")
        .select(
            "batch_date",
            outcome.alias("outcome"),
            coalesce_to_zero("snapshot_rows").alias("snapshot_rows"),
            coalesce_to_zero("event_rows").alias("event_rows"),
            failed_controls.alias("failed_controls"),
            "record_count",
        )
    )
