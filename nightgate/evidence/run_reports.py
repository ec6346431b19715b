"""Audit reports on run and control outcomes over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    min_by,
    row_number,
    struct,
)

from nightgate.evidence.audit import latest_runs
from nightgate.functions.claims import has_failed
from nightgate.functions.values import build_conditional_array
from nightgate.operators.keyed import lookup, union_all
from nightgate.operators.ranking import rank_in_groups, rank_overall, time_band


def ranked_runs(audit: DataFrame) -> DataFrame:
    """Rank audit rows newest first, both overall (`newest_rank`) and per batch date (`rank_in_date`)."""
    newest_first = {"start_ts": desc}
    ranked_df = rank_in_groups(audit, "rank_in_date", ["batch_date"], newest_first)
    return rank_overall(ranked_df, "newest_rank", newest_first, time_band)


def deciding_runs(audit: DataFrame) -> DataFrame:
    """Return the latest run per batch date, with the date's `attempts` count and `recency` rank."""
    attempts_df = audit.groupBy("batch_date").agg(
        count_distinct("run_id").alias("attempts")
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    recency = row_number().over(Window.orderBy(desc("batch_date"))).cast("bigint")
    return (
        latest_runs(audit)
        .join(attempts_df, "batch_date")
        .withColumn("recency", recency)
    )


def aggregate_run_stats(audit: DataFrame, enriched: DataFrame) -> DataFrame:
    """Aggregate row counts and status flags for each run id in either input, using one shuffle and no join."""
    combined_df = union_all(
        [
            audit.select(
                "run_id", lit(True).alias("is_audit"), col("status").alias("audited_as")
            ),
            enriched.select(
                "run_id",
                lit(False).alias("is_audit"),
                has_failed().alias("failed"),
                "blocking_flag",
            ),
        ]
    )
    status_by_flag = {
        "started": "STARTED",
        "passed": "PASSED",
        "ended_failed": "FAILED",
    }
    return combined_df.groupBy("run_id").agg(
        count_if("is_audit").alias("audit_rows"),
        count_if(~col("is_audit")).alias("result_rows"),
        (count_if("failed") > 0).alias("any_failed"),
        (count_if(col("failed") & col("blocking_flag")) > 0).alias("blocked"),
        *[
            (count_if(col("audited_as") == status) > 0).alias(flag)
            for flag, status in status_by_flag.items()
        ],
    )


def promotion_decisions(audit: DataFrame, enriched: DataFrame) -> DataFrame:
    """Evaluate each audited run's promotion eligibility from stored evidence, in default and fail-on-warning modes."""
    return (
        aggregate_run_stats(audit, enriched)
        .filter(col("audit_rows") > 0)
        .select(
            "run_id",
            col("result_rows").alias("result_count"),
            (~col("blocked")).alias("may_promote"),
            (~col("any_failed")).alias("may_promote_strict"),
        )
    )


_INTEGRITY_CHECKS = {
    "NO_AUDIT_ROW": "audit_rows = 0",
    "REPEATED_AUDIT_ROW": "audit_rows > 1",
    "NEVER_ENDED": "started",
    "NO_EVIDENCE": "passed AND result_rows = 0",
    "PASSED_BUT_BLOCKED": "passed AND blocked",
    "FAILED_BUT_CLEAR": "ended_failed AND NOT blocked",
}


def integrity_findings(audit: DataFrame, enriched: DataFrame) -> DataFrame:
    """Find runs whose audit record is missing, duplicated, unfinished or inconsistent with their evidence."""
    findings = build_conditional_array(
        (expr(condition), finding) for finding, condition in _INTEGRITY_CHECKS.items()
    )
    runs_df = aggregate_run_stats(audit, enriched).withColumn("findings", findings)
    return runs_df.select(
        "run_id", explode("findings").alias("finding"), "audit_rows", "result_rows"
    )


def failure_streaks(results: DataFrame, audit: DataFrame) -> DataFrame:
    """Find streaks of consecutive calendar days on which a control failed in the day's latest run."""
    failures_df = (
        results.filter(has_failed())
        .groupBy("run_id", "control_id")
        .agg(F.max("fail_count").alias("fail_count"))
    )
    daily_failures_df = failures_df.join(
        latest_runs(audit).select("run_id", "batch_date"), "run_id"
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    streak_key = date_sub(
        "batch_date",
        row_number().over(Window.partitionBy("control_id").orderBy("batch_date")),
    )
    by_streak = daily_failures_df.withColumn("streak", streak_key).groupBy(
        "control_id", "streak"
    )
    return by_streak.agg(
        F.min("batch_date").alias("first_date"),
        F.max("batch_date").alias("last_date"),
        count("*").alias("day_count"),
        F.max("fail_count").alias("worst_fail_count"),
    ).drop("streak")


def sql_versions(results: DataFrame) -> DataFrame:
    """Summarize each control SQL version: usage period, run and failure counts, and overlap with the next version."""
    version_keys = ["control_id", "executed_sql_hash"]
    executed_at = coalesce("executed_at", "executed_ts")
    per_run_df = (
        results.filter(isnotnull("executed_sql_hash"))
        .groupBy(*version_keys, "run_id")
        .agg(
            F.min(executed_at).alias("first_used"),
            F.max(executed_at).alias("last_used"),
            bool_or(has_failed()).alias("failed"),
        )
    )
    versions_df = per_run_df.groupBy(*version_keys).agg(
        F.min("first_used").alias("first_used"),
        F.max("last_used").alias("last_used"),
        count("*").alias("runs"),
        count_if("failed").alias("failed_runs"),
    )
    # The hash is computed before parameter binding, so each control has one row per SQL revision.
    version_window = Window.partitionBy("control_id").orderBy(
        asc_nulls_last("first_used"), "executed_sql_hash"
    )
    overlaps_next = coalesce(
        col("last_used") > lead("first_used").over(version_window), lit(False)
    )
    return versions_df.select(
        *version_keys,
        row_number().over(version_window).cast("bigint").alias("version_no"),
        "first_used",
        "last_used",
        "runs",
        "failed_runs",
        overlaps_next.alias("outlived_successor"),
    )


def recovery_times(audit: DataFrame) -> DataFrame:
    """Compute the time from the first failed run to the next successful run for each batch date with a failure."""
    failed_df, passed_df = (
        audit.filter(col("status") == status) for status in ("FAILED", "PASSED")
    )
    first_failures_df = failed_df.groupBy("batch_date").agg(
        F.min("start_ts").alias("first_failed_at")
    )
    recoveries_df = (
        lookup(passed_df, first_failures_df, ["batch_date"])
        .filter(col("start_ts") > col("first_failed_at"))
        .groupBy("batch_date")
        .agg(
            min_by("run_id", struct("start_ts", "run_id")).alias("recovery_run_id"),
            F.min("start_ts").alias("recovered_at"),
        )
    )
    failed_attempts_df = failed_df.groupBy("batch_date", "run_id").agg(
        F.min("start_ts").alias("start_ts")
    )
    is_before_recovery = isnull("recovered_at") | (
        col("start_ts") < col("recovered_at")
    )
    return (
        lookup(failed_attempts_df, recoveries_df, ["batch_date"])
        .groupBy("batch_date", "recovery_run_id", "recovered_at")
        .agg(
            F.min("start_ts").alias("first_failed_at"),
            count_if(is_before_recovery).alias("failed_runs"),
        )
        .withColumn(
            "wait_seconds",
            (col("recovered_at") - col("first_failed_at")).cast("bigint"),
        )
        .select(
            "batch_date",
            "first_failed_at",
            "recovery_run_id",
            "recovered_at",
            "wait_seconds",
            "failed_runs",
        )
    )
