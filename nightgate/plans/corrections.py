"""Apply corrected deliveries: replace a file's previous delivery in RAW and revalidate its batch date.

The nightly job would append the file, causing the row count control to block the date permanently. This job reads
and validates both files before removing any rows from RAW. Replaced rows are archived in `replaced_snapshot` and
`replaced_events`, and each RAW table swaps the old delivery for the new one atomically.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit

from nightgate.controls.batches import Batches
from nightgate.controls.register import DEFAULT_CONTROLS, SNAPSHOT_CONTROLS, Control
from nightgate.controls.results import cleared_runs
from nightgate.controls.suite import run_suite
from nightgate.curation.claims import filter_by_batch_dates
from nightgate.evidence.audit import Run, append_idempotently, read_run_evidence
from nightgate.functions.values import sum_money, coalesce_to_zero
from nightgate.ingest.feeds import FEEDS
from nightgate.ingest.lineage import loaded_row_counts
from nightgate.operators.keyed import union_all
from nightgate.plans.governed import Clock, audited_runs, finish_runs, govern, new_runs
from nightgate.plans.nightly import get_run_outcomes
from nightgate.schemas import CORRECTIONS
from nightgate.session import create_local_df, utc_now
from nightgate.sources.drop_folder import DropFolder
from nightgate.sources.warehouse import Warehouse


def apply_corrections(
    warehouse: Warehouse,
    drop_folder: DropFolder,
    controls: Sequence[Control] = DEFAULT_CONTROLS,
    clock: Clock = lambda _: utc_now(),
) -> DataFrame:
    """Apply the files in `drop_folder` that supersede a delivery in RAW, in date order, and report on each date.

    The report extends `get_run_outcomes` with `passed_before`, the replaced row counts and the promoted
    amount. Completed corrections are skipped unless their files have changed, and interrupted corrections
    are resumed.
    """
    dates = _find_redelivered_dates(warehouse, drop_folder.nightly())
    runs = _plan_pending_runs(warehouse, drop_folder.nightly(dates=dates), dates, clock)
    previously_passed = cleared_runs(
        runs, run_suite(Batches(warehouse, list(runs)), SNAPSHOT_CONTROLS)
    )
    log_table = warehouse["corrections"]
    for run, fingerprints in runs.items():
        start_record = {
            **vars(run),
            "fingerprints": fingerprints,
            "passed_before": run in previously_passed,
        }
        append_idempotently(
            log_table,
            create_local_df(warehouse.spark, [start_record], CORRECTIONS),
            [run],
            per=["fingerprints"],
        )
        promoted = govern(warehouse, drop_folder, [run], controls, replacing=True)
        if promoted:
            claims_df = filter_by_batch_dates(
                warehouse["curated_claims"].read(), [run.batch_date]
            )
            amount = sum_money("claim_amount_incurred").alias("promoted_amount")
            append_idempotently(
                log_table,
                claims_df.agg(amount, lit(run.run_id).alias("run_id")),
                [run],
                per=["promoted_amount"],
            )
        finish_runs(warehouse, [run], promoted)
    return _build_report(warehouse, dates, controls)


def _find_redelivered_dates(warehouse: Warehouse, files: DropFolder) -> list[date]:
    loaded_files_df = union_all(
        loaded_row_counts(
            warehouse[feed.raw_table].read(delivery=[*files.names, None]), feed.dataset
        )
        for feed in FEEDS
    )
    return files.named({row.file_name for row in loaded_files_df.collect()}).dates


def _plan_pending_runs(
    warehouse: Warehouse, files: DropFolder, dates: Sequence[date], clock: Clock
) -> dict[Run, str]:
    """Return the pending correction runs in order, each mapped to its file fingerprints."""
    fingerprints = dict.fromkeys(dates, "")
    for entry, fingerprint in zip(files.entries, files.fingerprints(), strict=True):
        fingerprints[entry.file_date] += f"{entry.dataset}:{fingerprint} "

    audit_by_date = audited_runs(warehouse, dates)
    corrections_df = read_run_evidence(
        warehouse["corrections"], [run for run, _ in audit_by_date.values()]
    )
    logged_deliveries = {
        (row.batch_date, row.fingerprints) for row in corrections_df.collect()
    }
    interrupted_runs = {
        day: run for day, (run, status) in audit_by_date.items() if status == "STARTED"
    }
    changed_dates = [
        day
        for day in dates
        if day not in interrupted_runs
        and (day, fingerprints[day]) not in logged_deliveries
    ]
    runs = sorted(
        [
            *interrupted_runs.values(),
            *new_runs(warehouse, changed_dates, clock, audit_by_date),
        ]
    )
    return {run: fingerprints[run.batch_date] for run in runs}


def _build_report(
    warehouse: Warehouse, dates: Sequence[date], controls: Sequence[Control]
) -> DataFrame:
    runs = [run for run, _ in audited_runs(warehouse, dates).values()]
    evidence_dfs = [
        read_run_evidence(warehouse["corrections"], runs).withColumn(
            "replaced", lit("")
        )
    ]
    for feed in FEEDS:
        if (archive := warehouse[f"replaced_{feed.dataset}"]).exists():
            evidence_dfs.append(
                read_run_evidence(archive, runs).select(
                    "run_id", lit(feed.dataset).alias("replaced")
                )
            )
    metrics_df = (
        union_all(evidence_dfs)
        .groupBy("run_id")
        .agg(
            F.max("batch_date").alias("batch_date"),
            bool_or("passed_before").alias("passed_before"),
            *[
                count_if(col("replaced") == feed.dataset).alias(
                    f"{feed.dataset}_replaced"
                )
                for feed in FEEDS
            ],
            coalesce_to_zero(F.max("promoted_amount")).alias("promoted_amount"),
        )
    )
    return (
        get_run_outcomes(warehouse, dates, controls)
        .join(metrics_df, "batch_date")
        .select(
            *[
                "batch_date",
                "passed_before",
                "outcome",
                "snapshot_replaced",
                "events_replaced",
            ],
            *[
                "snapshot_rows",
                "event_rows",
                "failed_controls",
                "record_count",
                "promoted_amount",
            ],
        )
    )
