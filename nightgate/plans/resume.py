"""Resume runs that were interrupted after loading, when the source files may no longer exist."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, collect_set, size, upper

from nightgate.controls import register
from nightgate.controls.batches import Batches
from nightgate.controls.register import Control
from nightgate.controls.results import cleared_runs, store_results
from nightgate.controls.suite import load_failure, run_suite
from nightgate.curation.claims import is_promoted, promote_runs, count_rows_per_date
from nightgate.evidence.audit import Run, read_run_evidence, collect_latest_statuses
from nightgate.plans.governed import blocked_before, finish_runs
from nightgate.schemas import BIGINT, BOOLEAN, DATE, TEXT, layout
from nightgate.session import create_local_df
from nightgate.sources.warehouse import Warehouse

_FILE_CONTROL_IDS = [register.FILE_SCHEMA.control_id, register.ROW_COUNT.control_id]
_REPORT_SCHEMA = layout(
    batch_date=DATE,
    run_id=TEXT,
    raw_rows=BIGINT,
    file_checks_passed=BOOLEAN,
    status=TEXT,
    record_count=BIGINT,
)


def finish_stopped_runs(
    warehouse: Warehouse,
    controls: Sequence[Control] = register.DEFAULT_CONTROLS,
    verdicts_stand: bool = True,
) -> DataFrame:
    """Validate, promote and finalize each date whose latest run is still STARTED, and return a row per run.

    Files are neither reloaded nor revalidated. A run passes only if it stored a PASS for both file checks before
    the interruption and its RAW rows now pass the remaining `controls`. A run with a stored blocking failure
    fails unless `verdicts_stand` is False. Only missing control results are appended.
    """
    runs = [
        run
        for run, status in collect_latest_statuses(
            warehouse["run_audit"].read()
        ).items()
        if status == "STARTED"
    ]
    if not runs:
        return create_local_df(warehouse.spark, [], _REPORT_SCHEMA)

    verified_runs = _get_runs_passing_file_checks(warehouse, runs)
    load_failures = [
        load_failure(run, "The file checks had not passed before the stop")
        for run in runs
        if run not in verified_runs
    ]
    batches = Batches(warehouse, runs)
    results = run_suite(
        batches,
        [
            control
            for control in controls
            if control.control_id not in _FILE_CONTROL_IDS
        ],
        settled=load_failures,
    )
    store_results(batches, results, per=["control_id"])

    curated = warehouse["curated_claims"]
    promotable_runs = set(cleared_runs(runs, results)) - set(
        blocked_before(warehouse, runs) if verdicts_stand else ()
    )
    promotable_runs |= {run for run in runs if is_promoted(curated, run)}
    promoted_counts = promote_runs(
        curated, batches.rows("snapshot"), sorted(promotable_runs)
    )
    finish_runs(warehouse, runs, promoted_counts)

    raw_counts = dict(count_rows_per_date(batches.rows("snapshot")).collect())
    report_rows = [
        {
            **vars(run),
            "raw_rows": raw_counts.get(run.batch_date, 0),
            "file_checks_passed": run in verified_runs,
            "status": "PASSED" if run in promoted_counts else "FAILED",
            "record_count": promoted_counts.get(run, 0),
        }
        for run in runs
    ]
    return create_local_df(warehouse.spark, report_rows, _REPORT_SCHEMA)


def _get_runs_passing_file_checks(
    warehouse: Warehouse, runs: Sequence[Run]
) -> set[Run]:
    results_df = read_run_evidence(warehouse["control_result"], runs).filter(
        col("control_id").isin(_FILE_CONTROL_IDS)
    )
    has_all_checks = size(collect_set("control_id")) == len(_FILE_CONTROL_IDS)
    passed_by_run_id = dict(
        results_df.groupBy("run_id")
        .agg(has_all_checks & bool_and(upper("status").eqNullSafe("PASS")))
        .collect()
    )
    return {run for run in runs if passed_by_run_id.get(run.run_id)}
