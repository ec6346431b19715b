"""Evidence jobs and reports over a directory of exported tables. All writes go to a sandbox."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nightgate.controls import register, table_checks
from nightgate.controls.metrics import evaluate_metrics
from nightgate.curation.conform import to_typed_events
from nightgate.evidence import audit, dashboard, results, run_reports
from nightgate.evidence.backtest import find_changed_outcomes
from nightgate.evidence.export import EvidenceExport
from nightgate.evidence.retention import archive_old_runs
from nightgate.operators.keyed import union_all
from nightgate.session import run_concurrently, materialize, create_scratch_path
from nightgate.sources.stored_table import StoredTable
from nightgate.sources.tables import read_table_infer_schema, read_table, table_path
from nightgate.sources.warehouse import ARCHIVED_TABLES, Warehouse

_RESULT_TABLES = ("control_result", "control_result_legacy")

# Predefined filter for data control failures with BLOCK severity.
BLOCKING_DATA_FAILURES = {
    "severities": ["BLOCK"],
    "statuses": ["FAIL", "ERROR"],
    "control_ids": [
        "C2_DQ_NON_NEGATIVE",
        "C3_RECON_ROWCOUNT",
        "C5_EVENT_DOMAIN",
        "C8_DUPLICATE_CLAIM_ID",
    ],
}


def _read_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_audit")


def _read_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "control_result")


def _read_enriched_results(
    spark: SparkSession, tables_dir: str, results_df: DataFrame | None = None
) -> DataFrame:
    register_df = register.deduplicate_register(
        read_table(spark, tables_dir, "control_register")
    )
    return results.with_register(
        _read_results(spark, tables_dir) if results_df is None else results_df,
        register_df,
    )


def _read_all_result_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    conformed_df = union_all(
        results.conform_results(read_table_infer_schema(spark, tables_dir, name))
        for name in _RESULT_TABLES
    )
    return _read_enriched_results(spark, tables_dir, conformed_df)


def _copy_to_stored_table(
    spark: SparkSession, tables_dir: str, name: str
) -> StoredTable:
    table = StoredTable(spark, create_scratch_path(spark, name))
    table.adopt(table_path(tables_dir, name))
    return table


def evidence_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append each batch's non-negative check result to the current and legacy tables and return the new rows."""
    snapshot_df = read_table(spark, tables_dir, "raw_snapshot")
    events_df = to_typed_events(read_table(spark, tables_dir, "raw_events"))
    checks_df = table_checks.check_batches(
        snapshot_df, [register.NON_NEGATIVE], dates=events_df
    )
    new_results_df = materialize(
        checks_df.withColumn("run_id", audit.scheduled_run_id()), "new_results"
    )

    def append_to_table(name: str) -> DataFrame:
        table = _copy_to_stored_table(spark, tables_dir, name)
        appended_df = results.append_results(table, new_results_df)
        row_count = lit(table.read().count()).cast("bigint")
        return appended_df.withColumns(
            {"target": lit(results.vintage(appended_df)), "target_rows": row_count}
        )

    return union_all(
        run_concurrently(
            spark, [partial(append_to_table, name) for name in _RESULT_TABLES]
        )
    ).select(
        *["target", "run_id", "batch_date", "control_id", "control_name", "status"],
        *[
            "total_count",
            "control_value",
            "fail_count",
            "severity",
            "blocking_flag",
            "target_rows",
        ],
    )


def evidence_from_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate each batch's monetary metrics and store them as standard control results."""
    metrics_df = evaluate_metrics(read_table(spark, tables_dir, "raw_snapshot"))
    metrics_df = materialize(
        metrics_df.withColumn("run_id", audit.scheduled_run_id()), "metrics"
    )
    results.append_results(Warehouse.sandbox(spark)["control_result"], metrics_df)
    return metrics_df.select(
        "run_id", "control_id", "metric_value", "status", "fail_count", "severity"
    )


def evidence_upgrade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Migrate the legacy result table to the current schema and return it."""
    table = _copy_to_stored_table(spark, tables_dir, "control_result_legacy")
    results.upgrade_results(table)
    return table.read()


def evidence_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export every run's evidence as a JSON document and read the results back from the export."""
    export = EvidenceExport(spark, create_scratch_path(spark, "evidence"))
    export.write(_read_results(spark, tables_dir), _read_audit(spark, tables_dir))
    return export.results().select(
        *results.EVIDENCE_COLUMNS, "executed_ts", "audit_rows"
    )


def promotion_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the promotion history from the audit table."""
    warehouse = Warehouse.sandbox(spark)
    audit.record_promotions(warehouse, _read_audit(spark, tables_dir))
    return warehouse["promotion_history"].read()


def evidence_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conform current and legacy results to the evidence schema, filling null batch dates from the audit table."""
    result_dfs = [
        read_table_infer_schema(spark, tables_dir, name) for name in _RESULT_TABLES
    ]
    conformed_df = union_all(
        results.conform_results(df).select(
            lit(results.vintage(df)).alias("vintage"), "*"
        )
        for df in result_dfs
    )
    return results.with_audited_dates(conformed_df, _read_audit(spark, tables_dir))


def evidence_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich each result with control metadata from the register."""
    return _read_enriched_results(spark, tables_dir)


def evidence_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the total, failed and passed record counts for each result."""
    counts_df = dashboard.with_record_counts(_read_enriched_results(spark, tables_dir))
    return counts_df.select(
        "run_id",
        "control_id",
        "severity",
        "status",
        "total_count",
        "fail_count",
        "passed_count",
    )


def evidence_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each run's dashboard results, ranked by triage priority."""
    results_df = _read_results(spark, tables_dir)
    dated_df = results.with_audited_dates(results_df, _read_audit(spark, tables_dir))
    return dashboard.with_triage_rank(
        _read_enriched_results(spark, tables_dir, dated_df),
        results_df.groupBy("run_id").count(),
    ).select(
        *[
            "run_id",
            "triage_rank",
            "batch_date",
            "control_id",
            "description",
            "control_type",
            "enabled",
            "sql_path",
        ],
        *[
            "severity",
            "status",
            "blocking_flag",
            "total_count",
            "fail_count",
            "passed_count",
            "variance",
        ],
        *["details", "executed_at", "executed_sql_hash"],
    )


def failure_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank each run's failed controls, worst first, for the dashboard drill-down."""
    return dashboard.rank_failures(_read_results(spark, tables_dir)).select(
        *[
            "run_id",
            "failure_rank",
            "control_id",
            "status",
            "total_count",
            "fail_count",
            "passed_count",
        ],
        *["variance", "details", "executed_sql_hash"],
    )


def run_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the dashboard summary for each audited run."""
    return dashboard.scorecards(
        _read_enriched_results(spark, tables_dir), _read_audit(spark, tables_dir)
    )


def suite_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each run's stored results by status."""
    return dashboard.status_counts(_read_results(spark, tables_dir))


def recent_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest run for each of the last seven batches, as used by the trend report."""
    return dashboard.get_recent_runs(_read_audit(spark, tables_dir))


def evidence_recent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all evidence for the latest run of each of the last seven batches."""
    return dashboard.get_recent_evidence(
        _read_results(spark, tables_dir), _read_audit(spark, tables_dir)
    )


def control_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate failures, blocking failures and variance over the last seven batches."""
    return dashboard.aggregate_trends(
        _read_enriched_results(spark, tables_dir, evidence_recent(spark, tables_dir))
    )


def evidence_facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the available filter values for each run's evidence."""
    return dashboard.facets(_read_enriched_results(spark, tables_dir))


def evidence_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all evidence matching the `BLOCKING_DATA_FAILURES` filter."""
    filtered_df = dashboard.search(
        _read_enriched_results(spark, tables_dir), **BLOCKING_DATA_FAILURES
    )
    return filtered_df.select(
        "run_id",
        "control_id",
        "severity",
        "status",
        "total_count",
        "fail_count",
        "details",
        "executed_at",
    )


def control_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all control results, ranked newest first."""
    ranked_df = dashboard.log_order(_read_results(spark, tables_dir))
    return ranked_df.select(
        "log_rank",
        "run_id",
        "control_id",
        "status",
        "fail_count",
        "severity",
        "executed_ts",
    )


def run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank all runs newest first, both overall and within each batch date."""
    ranked_df = run_reports.ranked_runs(_read_audit(spark, tables_dir))
    return ranked_df.select(
        "newest_rank",
        "rank_in_date",
        "run_id",
        "batch_date",
        "status",
        "record_count",
        "start_ts",
        "end_ts",
    )


def latest_run_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest (authoritative) run for each batch date."""
    runs_df = run_reports.deciding_runs(_read_audit(spark, tables_dir))
    return runs_df.select(
        "batch_date",
        "recency",
        "run_id",
        "status",
        "record_count",
        "start_ts",
        "end_ts",
        "attempts",
    )


def promotion_decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate each run's promotion eligibility from stored evidence, in default and fail-on-warning modes."""
    return run_reports.promotion_decisions(
        _read_audit(spark, tables_dir), _read_all_result_versions(spark, tables_dir)
    )


def audit_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find runs whose audit record is missing, duplicated, unfinished or inconsistent with their evidence."""
    return run_reports.integrity_findings(
        _read_audit(spark, tables_dir), _read_all_result_versions(spark, tables_dir)
    )


def control_failure_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find streaks of consecutive days on which a control failed."""
    return run_reports.failure_streaks(
        _read_results(spark, tables_dir), _read_audit(spark, tables_dir)
    )


def control_sql_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each control's SQL version history, with run and failure counts per version."""
    return run_reports.sql_versions(_read_results(spark, tables_dir))


def batch_recovery_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the time from each blocked batch's first failure to its next successful run."""
    return run_reports.recovery_times(_read_audit(spark, tables_dir))


def evidence_for_run(
    spark: SparkSession, tables_dir: str, run_id: str | None = None
) -> DataFrame:
    """Return results for one or all runs, ranked by control, with batch dates filled from the audit table."""
    return dashboard.rank_by_control(
        _read_results(spark, tables_dir), _read_audit(spark, tables_dir), run_id
    )


def evidence_retention(
    spark: SparkSession,
    tables_dir: str,
    today: date = date(2026, 2, 24),
    age_days: int = 60,
) -> DataFrame:
    """Archive evidence for old runs, except the latest per batch date, and report row counts per run."""
    return archive_old_runs(
        Warehouse.sandbox(spark, tables_dir, *ARCHIVED_TABLES), today, age_days
    )


def threshold_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find past runs whose outcome would change if one control had a different threshold or blocking flag."""
    return find_changed_outcomes(
        _read_audit(spark, tables_dir), _read_all_result_versions(spark, tables_dir)
    )
