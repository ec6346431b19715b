"""Registry of named, read-only reports that run against a live warehouse."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from nightgate.controls.metrics import evaluate_metrics
from nightgate.controls.register import deduplicate_register
from nightgate.curation.conform import to_typed_events, to_typed_snapshot
from nightgate.evidence import dashboard, exceptions, run_reports
from nightgate.evidence.results import (
    conform_results,
    with_audited_dates,
    with_register,
)
from nightgate.ingest import lineage
from nightgate.marts import breakdowns, daily, history
from nightgate.models.anomalies import unusual_claims
from nightgate.monitoring import changes, duplicates, event_checks, profiles
from nightgate.schemas import CONTROL_RESULT
from nightgate.sources.stored_table import align_to_schema
from nightgate.sources.warehouse import Warehouse

# Maps each report name to its function and inputs: warehouse tables or views from `_get_input_readers`.
REPORTS: dict[str, tuple[Callable[..., DataFrame], list[str]]] = {
    "kpis": (daily.with_rates, ["daily_mart"]),
    "layers": (daily.validate_layers, ["run_audit", "curated_claims", "daily_mart"]),
    "mart-history": (history.mart_after_each_night, ["snapshot"]),
    "segments": (breakdowns.kpis_by_segment, ["snapshot"]),
    "runs": (run_reports.ranked_runs, ["run_audit"]),
    "latest-runs": (run_reports.deciding_runs, ["run_audit"]),
    "recovery-times": (run_reports.recovery_times, ["run_audit"]),
    "scorecards": (dashboard.scorecards, ["evidence", "run_audit"]),
    "status-counts": (dashboard.status_counts, ["results"]),
    "facets": (dashboard.facets, ["evidence"]),
    "control-log": (dashboard.log_order, ["control_result"]),
    "promotion-decisions": (run_reports.promotion_decisions, ["run_audit", "evidence"]),
    "audit-integrity": (run_reports.integrity_findings, ["run_audit", "evidence"]),
    "failure-streaks": (run_reports.failure_streaks, ["results", "run_audit"]),
    "sql-versions": (run_reports.sql_versions, ["results"]),
    "exception-totals": (
        exceptions.reconcile_exceptions,
        ["control_result", "control_exceptions"],
    ),
    "recurring-claims": (
        exceptions.recurring_claims,
        ["control_exceptions", "run_audit", "curated_claims"],
    ),
    "snapshot-loads": (lineage.loads_per_file, ["snapshot"]),
    "event-loads": (lineage.loads_per_file, ["events"]),
    "misdated-claims": (lineage.reconcile_dates, ["snapshot"]),
    "misdated-events": (lineage.reconcile_dates, ["events"]),
    "money-metrics": (evaluate_metrics, ["snapshot"]),
    "changes": (changes.day_changes, ["snapshot"]),
    "profile": (profiles.field_profiles, ["snapshot"]),
    "quantiles": (profiles.amount_quantiles, ["snapshot"]),
    "cardinality": (profiles.distinct_estimates, ["batch_sketches"]),
    "duplicate-clusters": (duplicates.claim_clusters, ["snapshot"]),
    "payment-gaps": (event_checks.payment_gaps, ["snapshot", "events"]),
    "events-as-of": (event_checks.events_with_claim_state, ["events", "snapshot"]),
    "chain-breaks": (event_checks.chain_breaks, ["events"]),
    "lateness": (event_checks.lateness_by_source, ["events"]),
    "unusual-claims": (unusual_claims, ["snapshot", "events"]),
}


def run_report(warehouse: Warehouse, name: str, register: DataFrame) -> DataFrame:
    """Run the named report from `REPORTS`. `register` is the table describing the controls in the evidence."""
    report_fn, input_names = REPORTS[name]
    readers = _get_input_readers(warehouse, register)
    return report_fn(*[readers[input_name]() for input_name in input_names])


def build_dashboard_panels(
    warehouse: Warehouse,
    register: DataFrame,
    run_id: str | None = None,
    **filters: Collection[str] | None,
) -> dict[str, DataFrame]:
    """Build a run's control dashboard as sorted DataFrames keyed by title. Defaults to the most recently started run.

    `filters` restrict the Controls panel to the given `severities`, `statuses` or `control_ids`.
    """
    results_df = warehouse["control_result"].read()
    audit_df = warehouse["run_audit"].read()
    entries_df = deduplicate_register(register)
    run_ids = (
        [run_id]
        if run_id
        else [
            row.run_id
            for row in audit_df.sort(desc("start_ts"), desc("run_id")).take(1)
        ]
    )
    run_evidence_df = with_register(
        dashboard.get_evidence_for_runs(results_df, audit_df, run_ids), entries_df
    )
    recent_evidence_df = with_register(
        dashboard.get_recent_evidence(results_df, audit_df), entries_df
    )
    controls_df = dashboard.with_triage_rank(
        dashboard.search(run_evidence_df, **filters)
    )

    common_columns = [
        "control_id",
        "status",
        "total_count",
        "fail_count",
        "passed_count",
    ]
    return {
        "Summary": dashboard.scorecards(run_evidence_df, audit_df),
        "Controls": controls_df.sort("triage_rank").select(
            *common_columns, "severity", "blocking_flag", "description"
        ),
        "Failures": dashboard.rank_failures(run_evidence_df)
        .sort("failure_rank")
        .select(*common_columns, "details"),
        "Recent batches": dashboard.aggregate_trends(recent_evidence_df).sort(
            "batch_date"
        ),
    }


def _get_input_readers(
    warehouse: Warehouse, register: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    def read_evidence() -> DataFrame:
        results_df = conform_results(warehouse["control_result"].read())
        return with_register(
            with_audited_dates(results_df, warehouse["run_audit"].read()),
            deduplicate_register(register),
        )

    return warehouse.readers() | {
        "snapshot": lambda: to_typed_snapshot(warehouse["raw_snapshot"].read()),
        "events": lambda: to_typed_events(warehouse["raw_events"].read()),
        "results": lambda: align_to_schema(
            warehouse["control_result"].read(), CONTROL_RESULT
        ),
        "evidence": read_evidence,
    }
