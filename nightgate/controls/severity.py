"""Standalone negative amount check that passes or fails a run based on the severity of its stored results.

Unlike the promotion gate, it uses `severity` rather than the blocking flag, and ignores ERROR results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if

from nightgate.controls.register import NON_NEGATIVE
from nightgate.controls.table_checks import check_batches
from nightgate.curation.conform import to_typed_snapshot
from nightgate.evidence.audit import Run, build_run_filter, build_runs_df, with_run_ids
from nightgate.evidence.exceptions import append_exceptions, row_exceptions
from nightgate.evidence.results import append_results
from nightgate.functions.values import coalesce_to_zero, pass_or_fail
from nightgate.session import run_concurrently
from nightgate.sources.warehouse import Warehouse

# Drop `require_rows` so that an empty batch passes the standalone check.
SIGN_CHECK = replace(NON_NEGATIVE, params=None)


def run_sign_procedure(warehouse: Warehouse, runs: Sequence[Run]) -> DataFrame:
    """Check each run's batch for negative amounts, store the results and exceptions, and return each run's outcome."""
    snapshot = to_typed_snapshot(
        warehouse["raw_snapshot"].read(batch_date=[run.batch_date for run in runs])
    )
    results = with_run_ids(
        check_batches(snapshot, [SIGN_CHECK], build_runs_df(warehouse.spark, runs)),
        runs,
    )
    exceptions = row_exceptions(with_run_ids(snapshot, runs), [SIGN_CHECK])

    store_results = partial(append_results, warehouse["control_result"], results)
    store_exceptions = partial(
        append_exceptions, warehouse["control_exceptions"], exceptions
    )
    appended_results, _ = run_concurrently(
        warehouse.spark, [store_results, store_exceptions]
    )

    is_block_failure = (col("severity") == "BLOCK") & (col("status") == "FAIL")
    failure_counts = (
        warehouse["control_result"]
        .read()
        .filter(build_run_filter(runs) & is_block_failure)
        .groupBy("run_id")
        .count()
    )
    # A run id can be reused across batch dates, so exclude the failures just appended for other dates.
    other_date_failures = count_if(is_block_failure).over(
        Window.partitionBy("run_id")
    ) - is_block_failure.cast("bigint")
    block_failures = coalesce_to_zero("count") - other_date_failures
    return appended_results.join(failure_counts, "run_id", "left").select(
        "batch_date",
        "run_id",
        "fail_count",
        col("status").alias("sign_status"),
        block_failures.alias("block_failures"),
        pass_or_fail(block_failures == 0).alias("verdict"),
    )
