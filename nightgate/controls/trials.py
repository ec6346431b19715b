"""Run controls on historical batches or pending files, outside the nightly job. Nothing is loaded or promoted."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime, time
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from nightgate.controls.batches import Batches
from nightgate.controls.register import Control
from nightgate.controls.results import SUITE_RESULT, Result, store_results
from nightgate.controls.suite import run_precheck, run_suite
from nightgate.curation.claims import collect_batch_dates
from nightgate.curation.conform import to_typed_snapshot
from nightgate.evidence.audit import Run
from nightgate.evidence.exceptions import append_exceptions, batch_exception
from nightgate.operators.keyed import union_all
from nightgate.schemas import BIGINT, CONTROL_EXCEPTIONS, DATE, TEXT, layout
from nightgate.session import run_concurrently, create_local_df
from nightgate.sources.drop_folder import DropFolder
from nightgate.sources.stored_table import align_to_schema
from nightgate.sources.warehouse import Warehouse

_TRIAL_SCHEMA = layout(
    batch_date=DATE,
    trial=TEXT,
    status=TEXT,
    total_count=BIGINT,
    fail_count=BIGINT,
    violation_count=BIGINT,
)
_RECHECK_SCHEMA = layout(
    SUITE_RESULT, prev_batch_date=DATE, claim_id=TEXT, error_message=TEXT
)


def dry_run_prechecks(
    warehouse: Warehouse, drop_folder: DropFolder, trials: Mapping[str, Control]
) -> DataFrame:
    """Dry-run each named precheck, with its own `params`, against the scheduled run of every delivered date."""
    batches = Batches(
        warehouse,
        [Run.scheduled(batch_date) for batch_date in drop_folder.nightly().dates],
        drop_folder,
    )

    def run_trial(name: str, control: Control) -> DataFrame:
        return align_to_schema(
            run_precheck(batches, control).withColumn("trial", lit(name)), _TRIAL_SCHEMA
        )

    trial_dfs = run_concurrently(
        warehouse.spark, [partial(run_trial, *trial) for trial in trials.items()]
    )
    return union_all([create_local_df(warehouse.spark, [], _TRIAL_SCHEMA), *trial_dfs])


def size_and_predecessor(result: Result) -> dict[str, Any]:
    """Return the default batch exception payload: the row count and previous batch date."""
    return {"rows": result.total_count, "previous": result.run.previous_date}


def recheck_history(
    warehouse: Warehouse,
    controls: Sequence[Control],
    run_time: time,
    build_payload: Callable[[Result], Mapping[str, Any]] = size_and_predecessor,
) -> DataFrame:
    """Evaluate `controls` on every batch in RAW, comparing each with the previous batch actually present.

    Each date gets a run whose ID includes `run_time`. All results are appended to the evidence, and each FAIL
    records a batch exception with a payload from `build_payload`. Returns one row per date and control.
    """
    dates = collect_batch_dates(to_typed_snapshot(warehouse["raw_snapshot"].read()))
    runs = [
        replace(
            Run.starting(batch_date, datetime.combine(batch_date, run_time)),
            prev_batch_date=previous_date,
        )
        for previous_date, batch_date in zip([None, *dates], dates)
    ]
    batches = Batches(warehouse, runs)
    results = run_suite(batches, controls)
    exceptions_by_result = {
        result: batch_exception(
            result.run.run_id,
            result.control.control_id,
            result.fail_count,
            build_payload(result),
        )
        for result in results
        if result.status == "FAIL"
    }
    exceptions_df = create_local_df(
        warehouse.spark, exceptions_by_result.values(), CONTROL_EXCEPTIONS
    ).coalesce(1)
    append_exceptions(warehouse["control_exceptions"], exceptions_df)
    store_results(batches, results)

    rows = [
        {
            **result.as_row(),
            **exceptions_by_result.get(result, {}),
            "prev_batch_date": result.run.previous_date,
        }
        for result in results
    ]
    return create_local_df(warehouse.spark, rows, _RECHECK_SCHEMA).select(
        *[
            "batch_date",
            "entry_no",
            "control_id",
            "prev_batch_date",
            "status",
            "total_count",
            "fail_count",
            "variance",
        ],
        col("claim_id").alias("exception_id"),
        "error_message",
    )
