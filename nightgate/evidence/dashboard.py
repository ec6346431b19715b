"""Control dashboard metrics, computed for all runs at once.

`enriched` parameters take the output of `results.with_register`.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    collect_set,
    count,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    nullif,
    sort_array,
    upper,
    zeroifnull,
)

from nightgate.evidence.audit import get_audited_dates, latest_runs
from nightgate.evidence.results import conform_results, passed_count, with_audited_dates
from nightgate.functions.claims import has_failed
from nightgate.functions.values import is_one_of, pass_or_fail
from nightgate.operators.ranking import rank_in_groups, rank_overall, time_band

RECENT_BATCHES = 7


def _count_failures(alias: str) -> Column:
    return count_if(has_failed()).alias(alias)


def _count_blocking_failures(alias: str) -> Column:
    return count_if(has_failed() & col("blocking_flag")).alias(alias)


def get_recent_runs(audit: DataFrame, num_batches: int = RECENT_BATCHES) -> DataFrame:
    """Return the latest run for each of the `num_batches` most recent batch dates."""
    return latest_runs(audit).orderBy(desc("batch_date")).limit(num_batches)


def get_evidence_for_runs(
    results: DataFrame, audit: DataFrame, run_ids: Collection[str]
) -> DataFrame:
    """Return conformed results with batch dates for `run_ids`. The filter is pushed down to both table scans."""
    run_filter = is_one_of("run_id", run_ids)
    return with_audited_dates(
        conform_results(results.filter(run_filter)), audit.filter(run_filter)
    )


def rank_by_control(
    results: DataFrame, audit: DataFrame, run_id: str | None = None
) -> DataFrame:
    """The conformed, dated results with their `control_rank` in their run: of all runs, or of one, sorted by it."""
    if run_id is not None:
        run_filter = is_one_of("run_id", [run_id])
        return rank_by_control(
            results.filter(run_filter), audit.filter(run_filter)
        ).sort("control_rank")
    dated_results = with_audited_dates(conform_results(results), audit)
    run_sizes = results.groupBy("run_id").count()
    ranked = rank_in_groups(
        dated_results, "control_rank", ["run_id"], {"control_id": asc}, run_sizes
    )
    return ranked.select("run_id", "control_rank", *dated_results.columns[1:])


def get_recent_evidence(
    results: DataFrame, audit: DataFrame, num_batches: int = RECENT_BATCHES
) -> DataFrame:
    """Return the results of the runs selected by `get_recent_runs`."""
    return get_evidence_for_runs(
        results,
        audit,
        {row.run_id for row in get_recent_runs(audit, num_batches).collect()},
    )


def with_record_counts(enriched: DataFrame) -> DataFrame:
    """Add `passed_count` and uppercase the label columns for display on the dashboard."""
    labels = {name: upper(name) for name in ("severity", "status", "control_type")}
    return enriched.withColumns({**labels, "passed_count": passed_count()})


def with_triage_rank(
    enriched: DataFrame, run_sizes: DataFrame | None = None
) -> DataFrame:
    """Apply `with_record_counts` and add a per-run `triage_rank`: blocking controls first, then by status.

    Pass `run_sizes`, the `count` of results per `run_id`, to avoid recomputing the enrichment just to count rows.
    """
    order_by = {
        "blocking_flag": desc_nulls_last,
        "status": asc_nulls_last,
        "control_id": asc,
    }
    return rank_in_groups(
        with_record_counts(enriched), "triage_rank", ["run_id"], order_by, run_sizes
    )


def rank_failures(results: DataFrame) -> DataFrame:
    """Return each run's failed controls with a `failure_rank`, ranked by descending `fail_count`."""
    failures = results.filter(has_failed()).withColumns(
        {"status": upper("status"), "_size": zeroifnull("fail_count")}
    )
    ranked = rank_in_groups(
        failures, "failure_rank", ["run_id"], {"_size": desc, "control_id": asc}
    )
    return ranked.drop("_size").withColumn("passed_count", passed_count())


def log_order(results: DataFrame) -> DataFrame:
    """Add a global `log_rank` to the results: newest first, then by control ID."""
    return rank_overall(
        results,
        "log_rank",
        {"executed_ts": desc_nulls_last, "control_id": asc},
        time_band,
    )


def scorecards(enriched: DataFrame, audit: DataFrame) -> DataFrame:
    """Return the control, failure and blocking failure counts and the gate status for each audited run."""
    counts = enriched.groupBy("run_id").agg(
        count("*").alias("total_controls"),
        _count_failures("failed"),
        _count_blocking_failures("blocking_failed"),
    )
    gate_status = pass_or_fail(col("blocking_failed") == 0)
    return (
        get_audited_dates(audit)
        .join(counts, "run_id")
        .withColumn("gate_status", gate_status)
    )


def status_counts(results: DataFrame) -> DataFrame:
    """Count each run's results by status. A failed gate is counted along with the blocking failures it reports."""
    status_by_alias = {
        "passed": "PASS",
        "failed": "FAIL",
        "skipped": "SKIP",
        "errored": "ERROR",
    }
    return results.groupBy("run_id").agg(
        count("*").alias("total"),
        *[
            count_if(upper("status") == status).alias(alias)
            for alias, status in status_by_alias.items()
        ],
        _count_blocking_failures("blocking_failures"),
    )


def aggregate_trends(enriched: DataFrame) -> DataFrame:
    """Aggregate failures, blocking failures and total variance by batch date."""
    return enriched.groupBy("batch_date").agg(
        _count_failures("failures"),
        _count_blocking_failures("blocking_failures"),
        F.sum("variance").alias("variance_sum"),
    )


def facets(enriched: DataFrame) -> DataFrame:
    """Return the distinct severities, statuses and control IDs available as filters for each run."""

    def collect_labels(column: str) -> Column:
        return sort_array(collect_set(nullif(upper(column), lit(""))))

    return enriched.groupBy("run_id").agg(
        collect_labels("severity").alias("severities"),
        collect_labels("status").alias("statuses"),
        sort_array(collect_set("control_id")).alias("control_ids"),
    )


def search(
    enriched: DataFrame,
    severities: Collection[str] | None = None,
    statuses: Collection[str] | None = None,
    control_ids: Collection[str] | None = None,
) -> DataFrame:
    """Filter results by severity, status and control ID. Filters set to None are not applied."""
    filtered = with_record_counts(enriched)
    for column, allowed_values in {
        "severity": severities,
        "status": statuses,
        "control_id": control_ids,
    }.items():
        if allowed_values is not None:
            filtered = filtered.filter(is_one_of(column, allowed_values))
    return filtered
