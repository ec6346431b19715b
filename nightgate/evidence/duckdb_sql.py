"""DuckDB SQL equivalents of the queries in `evidence.queries`."""

from nightgate.controls.duckdb_sql import CONTROL_NON_NEGATIVE
from nightgate.functions.duckdb_sql import (
    AMOUNT_GAP,
    BUSINESS_RULES,
    HAS_INVALID_PII_CLASS,
    HAS_FAILED,
    IS_NEGATIVE,
    LATEST_RUNS,
    SCHEDULED_RUN_ID,
    count_where_sql,
)

_REGISTER = """(
    SELECT trim(control_id, ' ') AS entry_id, coalesce(description, entry_id) AS description,
        coalesce(lower(trim(control_type, ' ')), 'sql') AS control_type, coalesce(enabled, true) AS enabled, sql_path,
        coalesce(upper(trim(severity, ' ')), 'BLOCK') AS entry_severity,
        coalesce(blocking, entry_severity = 'BLOCK') AS entry_blocks
    FROM control_register WHERE entry_id <> ''
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY entry_no) = 1)"""
_AUDITED_DATES = (
    "(SELECT run_id, max(batch_date) AS audited_date FROM run_audit GROUP BY run_id)"
)
_ALL_RESULT_VERSIONS = (
    "(FROM control_result UNION ALL BY NAME FROM control_result_legacy)"
)
_IS_ROW_EXCEPTION = "NOT starts_with(claim_id, 'batch_exception_')"
_BLOCKING_FAILURES = count_where_sql(f"{HAS_FAILED} AND blocking_flag")


def _build_enriched_sql(relation: str = "control_result") -> str:
    return f"""(
        SELECT * EXCLUDE (entry_id, entry_severity, entry_blocks) REPLACE (
            coalesce(severity, entry_severity) AS severity, coalesce(blocking_flag, entry_blocks) AS blocking_flag)
        FROM {relation} LEFT JOIN {_REGISTER} ON entry_id = control_id)"""


def _build_dated_sql(relation: str = "control_result") -> str:
    return f"""(
        SELECT * EXCLUDE (audited_date) REPLACE (coalesce(batch_date, audited_date) AS batch_date)
        FROM {relation} LEFT JOIN {_AUDITED_DATES} USING (run_id))"""


EVIDENCE_APPEND = f"""
    WITH checked AS ({CONTROL_NON_NEGATIVE}), appended AS (
        SELECT *, {SCHEDULED_RUN_ID} AS run_id, 'C2_DQ_NON_NEGATIVE' AS control_id, count(*) OVER () AS n FROM checked
    )
    SELECT 'current' AS target, run_id, batch_date, control_id, control_id AS control_name, status, total_count,
        NULL::BIGINT AS control_value, fail_count, 'BLOCK' AS severity, true AS blocking_flag,
        n + (SELECT count(*) FROM control_result) AS target_rows
    FROM appended
    UNION ALL
    SELECT 'legacy', run_id, NULL, control_id, NULL, status, NULL, NULL, fail_count, 'BLOCK', NULL,
        n + (SELECT count(*) FROM control_result_legacy)
    FROM appended"""

EVIDENCE_FROM_METRIC = " UNION ALL ".join(
    f"""SELECT {SCHEDULED_RUN_ID} AS run_id, '{metric}' AS control_id,
        coalesce({total_sql}, 0)::DECIMAL(28, 2) AS metric_value, if(metric_value <= {threshold}, 'PASS', 'FAIL') AS status,
        if(metric_value <= {threshold}, 0, trunc(metric_value))::BIGINT AS fail_count, '{severity}' AS severity
    FROM raw_snapshot WHERE batch_date IS NOT NULL GROUP BY batch_date"""
    for metric, severity, threshold, total_sql in [
        ("AMOUNT_GAP", "WARN", "0.01", f"sum({AMOUNT_GAP})"),
        (
            "NEGATIVE_RESERVE",
            "BLOCK",
            "0",
            "sum(abs(reserve_amount)) FILTER (WHERE reserve_amount < 0)",
        ),
    ]
)

EVIDENCE_UPGRADE = """
    SELECT *, NULL::DATE AS batch_date, NULL::VARCHAR AS control_name, NULL::BIGINT AS total_count,
        NULL::DOUBLE AS variance, NULL::BOOLEAN AS blocking_flag, NULL::VARCHAR AS details,
        NULL::VARCHAR AS executed_sql_hash, executed_ts AS executed_at
    FROM control_result_legacy"""

_EVIDENCE_COLUMNS = """run_id, batch_date, control_id, status, total_count, fail_count, severity, control_name,
    variance, blocking_flag, details, executed_sql_hash, executed_at"""

EVIDENCE_JSON = f"""
    SELECT {_EVIDENCE_COLUMNS}, executed_ts,
        (SELECT count(*) FROM run_audit WHERE run_id = control_result.run_id) AS audit_rows
    FROM control_result"""

EXCEPTION_RECONCILIATION = f"""
    WITH reports AS (
        SELECT run_id, control_id, max(fail_count) AS reported FROM control_result
        WHERE upper(status) = 'FAIL' GROUP BY ALL
    ), sized AS (
        SELECT run_id, control_id,
            CASE WHEN regexp_full_match(claim_id, 'batch_exception_[0-9]{{1,9}}') THEN claim_id[17:]::BIGINT END AS n
        FROM control_exceptions
    ), stored AS (
        SELECT run_id, control_id, {count_where_sql("n IS NULL")} AS singles, sum(n) AS condensed FROM sized GROUP BY ALL
    )
    SELECT run_id, control_id, reported, coalesce(singles, 0) AS row_exceptions,
        coalesce(condensed, 0)::BIGINT AS batch_total,
        CASE WHEN reported IS NULL THEN 'NO_RESULT' WHEN reported = row_exceptions + batch_total THEN 'MATCH'
            WHEN row_exceptions + batch_total = 0 THEN 'NO_EXCEPTIONS' ELSE 'MISMATCH' END AS verdict
    FROM reports FULL JOIN stored USING (run_id, control_id)"""

EXCEPTION_ROWS_WITHOUT_MESSAGES = " UNION ALL ".join(
    f"""SELECT {SCHEDULED_RUN_ID} AS run_id, '{rule_id}' AS control_id, claim_id, '{severity}' AS severity,
        src_filename, src_file_row_number
    FROM raw_snapshot WHERE batch_date IS NOT NULL AND {violation_predicate}"""
    for rule_id, severity, violation_predicate in [
        ("C2_DQ_NON_NEGATIVE", "BLOCK", IS_NEGATIVE),
        ("C4_CLASSIFICATION_DOMAIN", "BLOCK", HAS_INVALID_PII_CLASS),
        *BUSINESS_RULES,
    ]
)

EXCEPTION_BATCH = f"""
    SELECT run_id, control_id, 'batch_exception_' || count(*) AS claim_id,
        '{{"claims": ' || count(DISTINCT claim_id) || ', "rows": ' || count(*) || '}}' AS error_message,
        'BLOCK' AS severity
    FROM control_exceptions WHERE claim_id IS NULL OR {_IS_ROW_EXCEPTION}
    GROUP BY run_id, control_id"""

RECURRING_EXCEPTION_CLAIMS = f"""
    WITH offenders AS (
        SELECT claim_id, count(DISTINCT audited_date) AS batch_count, min(audited_date) AS first_date,
            max(audited_date) AS last_date, count(*) AS exception_count,
            list_sort(list(DISTINCT control_id)) AS control_ids
        FROM control_exceptions JOIN {_AUDITED_DATES} USING (run_id)
        WHERE {_IS_ROW_EXCEPTION} GROUP BY claim_id HAVING batch_count >= 2
    )
    SELECT offenders.*, claim_status FROM offenders LEFT JOIN curated_claims USING (claim_id)"""

PROMOTION_HISTORY = """
    SELECT run_id, 'CLAIMS_SNAPSHOT' AS dataset_name, max(end_ts) AS promoted_ts, 'PROMOTED' AS status
    FROM run_audit WHERE run_audit.status = 'PASSED' GROUP BY run_id"""

_LABELLED_RESULT_VERSIONS = """(
    SELECT 'current' AS vintage, * FROM control_result
    UNION ALL BY NAME
    SELECT 'legacy' AS vintage, *, control_value AS total_count, executed_ts AS executed_at
    FROM control_result_legacy)"""

EVIDENCE_CONFORM = f"SELECT vintage, {_EVIDENCE_COLUMNS} FROM {_build_dated_sql(_LABELLED_RESULT_VERSIONS)}"

EVIDENCE_ENRICH = f"SELECT * FROM {_build_enriched_sql()}"

EVIDENCE_RECORD_COUNTS = f"""
    SELECT run_id, control_id, upper(severity) AS severity, upper(status) AS status, total_count, fail_count,
        total_count - fail_count AS passed_count
    FROM {_build_enriched_sql()}"""

EVIDENCE_TRIAGE = f"""
    SELECT run_id,
        rank() OVER (PARTITION BY run_id ORDER BY blocking_flag DESC NULLS LAST, upper(status) NULLS LAST, control_id)
            AS triage_rank,
        batch_date, control_id, description, upper(control_type) AS control_type, enabled, sql_path,
        upper(severity) AS severity, upper(status) AS status, blocking_flag, total_count, fail_count,
        total_count - fail_count AS passed_count, variance, details, executed_at, executed_sql_hash
    FROM {_build_enriched_sql(_build_dated_sql())}"""

FAILURE_RANKING = f"""
    SELECT run_id, rank() OVER (PARTITION BY run_id ORDER BY coalesce(fail_count, 0) DESC, control_id) AS failure_rank,
        control_id, upper(status) AS status, total_count, fail_count, total_count - fail_count AS passed_count,
        variance, details, executed_sql_hash
    FROM control_result WHERE {HAS_FAILED}"""

RUN_SCORECARD = f"""
    SELECT run_id, audited_date AS batch_date, count(*) AS total_controls, {count_where_sql(HAS_FAILED)} AS failed,
        {_BLOCKING_FAILURES} AS blocking_failed, if(blocking_failed > 0, 'FAIL', 'PASS') AS gate_status
    FROM {_build_enriched_sql()} JOIN {_AUDITED_DATES} USING (run_id)
    GROUP BY run_id, audited_date"""

SUITE_SUMMARY = f"""
    SELECT run_id, count(*) AS total,
        {count_where_sql("upper(status) = 'PASS'")} AS passed, {count_where_sql("upper(status) = 'FAIL'")} AS failed,
        {count_where_sql("upper(status) = 'SKIP'")} AS skipped, {count_where_sql("upper(status) = 'ERROR'")} AS errored,
        {_BLOCKING_FAILURES} AS blocking_failures
    FROM control_result GROUP BY run_id"""

RECENT_BATCHES = f"""
    SELECT batch_date, start_ts, run_id, end_ts, status, record_count FROM {LATEST_RUNS}
    ORDER BY batch_date DESC LIMIT 7"""

EVIDENCE_RECENT = f"SELECT {_EVIDENCE_COLUMNS} FROM {_build_dated_sql()} WHERE run_id IN (SELECT run_id FROM ({RECENT_BATCHES}))"

CONTROL_TRENDS = f"""
    SELECT batch_date, {count_where_sql(HAS_FAILED)} AS failures, {_BLOCKING_FAILURES} AS blocking_failures,
        sum(variance) AS variance_sum
    FROM {_build_enriched_sql(f"({EVIDENCE_RECENT})")} GROUP BY batch_date"""

EVIDENCE_FACETS = f"""
    SELECT run_id,
        coalesce(list_sort(list(DISTINCT upper(severity)) FILTER (WHERE severity <> '')), []) AS severities,
        coalesce(list_sort(list(DISTINCT upper(status)) FILTER (WHERE status <> '')), []) AS statuses,
        list_sort(list(DISTINCT control_id)) AS control_ids
    FROM {_build_enriched_sql()} GROUP BY run_id"""

EVIDENCE_FILTER = f"""
    SELECT run_id, control_id, upper(severity) AS severity, upper(status) AS status, total_count, fail_count,
        details, executed_at
    FROM {_build_enriched_sql()}
    WHERE upper(severity) = 'BLOCK' AND {HAS_FAILED}
        AND control_id IN ('C2_DQ_NON_NEGATIVE', 'C3_RECON_ROWCOUNT', 'C5_EVENT_DOMAIN', 'C8_DUPLICATE_CLAIM_ID')"""

CONTROL_LOG = """
    SELECT rank() OVER (ORDER BY executed_ts DESC NULLS LAST, control_id) AS log_rank,
        run_id, control_id, status, fail_count, severity, executed_ts
    FROM control_result"""

RUN_HISTORY = """
    SELECT rank() OVER (ORDER BY start_ts DESC) AS newest_rank,
        rank() OVER (PARTITION BY batch_date ORDER BY start_ts DESC) AS rank_in_date,
        run_id, batch_date, status, record_count, start_ts, end_ts
    FROM run_audit"""

LATEST_RUN_PER_BATCH = f"""
    SELECT batch_date, row_number() OVER (ORDER BY batch_date DESC) AS recency, run_id, status, record_count,
        start_ts, end_ts, (SELECT count(DISTINCT run_id) FROM run_audit WHERE batch_date = runs.batch_date) AS attempts
    FROM {LATEST_RUNS} AS runs"""

_RESULTS_PER_RUN = f"""(
    SELECT run_id, count(*) AS results, {count_where_sql(HAS_FAILED)} AS failures, {_BLOCKING_FAILURES} AS blocks
    FROM {_build_enriched_sql(_ALL_RESULT_VERSIONS)} GROUP BY run_id)"""

PROMOTION_DECISION = f"""
    SELECT DISTINCT run_id, coalesce(results, 0) AS result_count, coalesce(blocks, 0) = 0 AS may_promote,
        coalesce(failures, 0) = 0 AS may_promote_strict
    FROM run_audit LEFT JOIN {_RESULTS_PER_RUN} USING (run_id)"""

AUDIT_INTEGRITY = f"""
    WITH audited AS (SELECT run_id, list(status) AS statuses FROM run_audit GROUP BY run_id), runs AS (
        SELECT run_id, statuses, coalesce(len(statuses), 0) AS audit_rows, coalesce(results, 0) AS result_rows,
            coalesce(blocks, 0) > 0 AS blocked
        FROM audited FULL JOIN {_RESULTS_PER_RUN} USING (run_id)
    )
    SELECT run_id, finding, audit_rows, result_rows
    FROM runs, unnest([
        if(audit_rows = 0, 'NO_AUDIT_ROW', NULL),
        if(audit_rows > 1, 'REPEATED_AUDIT_ROW', NULL),
        if(list_contains(statuses, 'STARTED'), 'NEVER_ENDED', NULL),
        if(list_contains(statuses, 'PASSED') AND result_rows = 0, 'NO_EVIDENCE', NULL),
        if(list_contains(statuses, 'PASSED') AND blocked, 'PASSED_BUT_BLOCKED', NULL),
        if(list_contains(statuses, 'FAILED') AND NOT blocked, 'FAILED_BUT_CLEAR', NULL)
    ]) AS findings(finding)
    WHERE finding IS NOT NULL"""

CONTROL_FAILURE_STREAKS = f"""
    WITH days AS (
        SELECT control_id, runs.batch_date, max(fail_count) AS fail_count
        FROM (FROM control_result WHERE {HAS_FAILED}) JOIN {LATEST_RUNS} AS runs USING (run_id)
        GROUP BY ALL
    ), starts AS (
        SELECT control_id, batch_date AS first_date FROM days AS own
        WHERE NOT EXISTS (FROM days WHERE control_id = own.control_id AND batch_date = own.batch_date - 1)
    )
    SELECT days.control_id, first_date, max(batch_date) AS last_date, count(*) AS day_count,
        max(fail_count) AS worst_fail_count
    FROM days ASOF JOIN starts ON days.control_id = starts.control_id AND batch_date >= first_date
    GROUP BY ALL"""

CONTROL_SQL_VERSIONS = f"""
    WITH versions AS (
        SELECT control_id, executed_sql_hash, min(coalesce(executed_at, executed_ts)) AS first_used,
            max(coalesce(executed_at, executed_ts)) AS last_used, count(DISTINCT run_id) AS runs,
            count(DISTINCT run_id) FILTER (WHERE {HAS_FAILED}) AS failed_runs
        FROM control_result WHERE executed_sql_hash IS NOT NULL GROUP BY ALL
    )
    SELECT control_id, executed_sql_hash, row_number() OVER in_order AS version_no, first_used, last_used, runs,
        failed_runs, coalesce(last_used > lead(first_used) OVER in_order, false) AS outlived_successor
    FROM versions WINDOW in_order AS (PARTITION BY control_id ORDER BY first_used NULLS LAST, executed_sql_hash)"""

BATCH_RECOVERY_TIME = """
    WITH failures AS (
        SELECT batch_date, min(start_ts) AS first_failed_at FROM run_audit WHERE status = 'FAILED' GROUP BY batch_date
    ), recoveries AS (
        SELECT failures.*, run_id AS recovery_run_id, start_ts AS recovered_at
        FROM failures LEFT JOIN run_audit
            ON run_audit.batch_date = failures.batch_date AND status = 'PASSED' AND start_ts > first_failed_at
        QUALIFY row_number() OVER (PARTITION BY failures.batch_date ORDER BY start_ts, run_id) = 1
    )
    SELECT *, (epoch_us(recovered_at) - epoch_us(first_failed_at)) // 1000000 AS wait_seconds,
        (SELECT count(DISTINCT run_id) FROM run_audit WHERE batch_date = recoveries.batch_date AND status = 'FAILED'
            AND (recovered_at IS NULL OR start_ts < recovered_at)) AS failed_runs
    FROM recoveries"""

EVIDENCE_FOR_RUN = f"""
    SELECT run_id, rank() OVER (PARTITION BY run_id ORDER BY control_id) AS control_rank, batch_date, control_id,
        status, total_count, fail_count, severity, control_name, variance, blocking_flag, details, executed_sql_hash,
        executed_at
    FROM {_build_dated_sql()}"""

EVIDENCE_RETENTION = f"""
    WITH stored(table_name, run_id, moment) AS (
        SELECT 'run_audit', run_id, greatest(start_ts, end_ts) FROM run_audit
        UNION ALL SELECT 'control_result', run_id, greatest(executed_at, executed_ts) FROM control_result
        UNION ALL SELECT 'control_result_legacy', run_id, executed_ts FROM control_result_legacy
        UNION ALL SELECT 'control_exceptions', run_id, recorded_ts FROM control_exceptions
    ), runs AS (
        SELECT run_id, max(moment) AS last_activity,
            CASE WHEN run_id IN (SELECT run_id FROM {LATEST_RUNS}) THEN 'DECIDING'
                WHEN last_activity < TIMESTAMP '2025-12-26' THEN 'ARCHIVED' ELSE 'KEPT' END AS disposition
        FROM stored GROUP BY run_id
    )
    SELECT table_name, run_id, last_activity, disposition,
        {count_where_sql("disposition <> 'ARCHIVED'")} AS live_rows, count(*) - live_rows AS archived_rows
    FROM stored JOIN runs USING (run_id) GROUP BY table_name, run_id, last_activity, disposition"""

THRESHOLD_BACKTEST = f"""
    WITH results AS (FROM {_build_enriched_sql(_ALL_RESULT_VERSIONS)} WHERE control_type IS DISTINCT FROM 'gate'
    ), trials AS (
        SELECT DISTINCT control_id AS tried, blocking, threshold::BIGINT AS threshold
        FROM results, (VALUES (false, 0), (true, 0), (true, 10), (true, 100)) AS settings(blocking, threshold)
    ), judged AS (
        SELECT *, {HAS_FAILED} AND blocking_flag AS blocks,
            CASE WHEN control_id <> tried THEN blocks
                WHEN upper(status) IN ('PASS', 'FAIL') AND fail_count > 0 AND control_type IS DISTINCT FROM 'precheck'
                    THEN blocking AND fail_count > threshold
                ELSE blocking AND {HAS_FAILED} END AS would_block
        FROM results, trials
    ), verdicts AS (
        SELECT tried AS control_id, blocking, threshold, run_id,
            {count_where_sql("blocks")} > 0 AS was_blocked, {count_where_sql("would_block")} > 0 AS is_blocked
        FROM judged GROUP BY tried, blocking, threshold, run_id
    )
    SELECT control_id, blocking, threshold, run_id, audited_date AS batch_date,
        run_id = (SELECT run_id FROM {LATEST_RUNS} WHERE batch_date = audited_date) AS is_latest,
        if(was_blocked, 'LET_THROUGH', 'BLOCKED') AS effect
    FROM verdicts JOIN {_AUDITED_DATES} USING (run_id) WHERE was_blocked <> is_blocked"""
