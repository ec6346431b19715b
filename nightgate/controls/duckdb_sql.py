"""DuckDB SQL equivalents of the queries in `controls.queries`."""

from nightgate.functions.duckdb_sql import (
    BUSINESS_RULES,
    CLAIM_KEY,
    HAS_INVALID_PII_CLASS,
    IS_NEGATIVE,
    LATEST_RUNS,
    TYPED_EVENTS,
    count_where_sql,
)

_BATCHES = f"""(
    FROM (SELECT batch_date FROM raw_snapshot UNION SELECT batch_date FROM {TYPED_EVENTS})
    WHERE batch_date IS NOT NULL)"""


def _build_row_control_sql(table: str, fail_condition: str) -> str:
    return f"""
        SELECT batch_date, count(checked.batch_date) AS total_count, {count_where_sql(fail_condition)} AS fail_count,
            if(total_count > 0 AND fail_count = 0, 'PASS', 'FAIL') AS status
        FROM {_BATCHES} LEFT JOIN {table} AS checked USING (batch_date)
        GROUP BY batch_date"""


CONTROL_NON_NEGATIVE = _build_row_control_sql("raw_snapshot", IS_NEGATIVE)
CONTROL_PII_DOMAIN = _build_row_control_sql("raw_snapshot", HAS_INVALID_PII_CLASS)
CONTROL_EVENT_DOMAIN = _build_row_control_sql(
    TYPED_EVENTS,
    "event_type NOT IN ('CREATED', 'UPDATED', 'STATUS_CHANGE', 'PAYMENT', 'NOTE')",
)

CONTROL_DUPLICATE_KEY = f"""
    WITH copies AS (SELECT batch_date, {CLAIM_KEY} AS claim_key, count(*) AS n FROM raw_snapshot GROUP BY ALL)
    SELECT batch_date, coalesce(sum(n), 0)::BIGINT AS total_count,
        coalesce(sum(n - 1) FILTER (WHERE claim_key IS NOT NULL), 0)::BIGINT AS fail_count,
        if(fail_count = 0, 'PASS', 'FAIL') AS status, count(claim_key) FILTER (WHERE n > 1)::DOUBLE AS variance
    FROM {_BATCHES} LEFT JOIN copies USING (batch_date)
    GROUP BY batch_date"""

CONTROL_GATE = f"""
    WITH judged AS (
        SELECT batch_date, (event_types.status = 'FAIL')::BIGINT AS warnings,
            if(signs.status = 'FAIL', ['C2_DQ_NON_NEGATIVE'], [])
                || if(classes.status = 'FAIL', ['C4_CLASSIFICATION_DOMAIN'], [])
                || if(duplicates.status = 'FAIL', ['C8_DUPLICATE_CLAIM_ID'], []) AS offenders
        FROM ({CONTROL_NON_NEGATIVE}) AS signs
        JOIN ({CONTROL_PII_DOMAIN}) AS classes USING (batch_date)
        JOIN ({CONTROL_EVENT_DOMAIN}) AS event_types USING (batch_date)
        JOIN ({CONTROL_DUPLICATE_KEY}) AS duplicates USING (batch_date)
    )
    SELECT batch_date, 3::BIGINT AS total_count, len(offenders) AS fail_count,
        if(fail_count = 0, 'PASS', 'FAIL') AS status, offenders, warnings,
        if(fail_count = 0, 0, fail_count + 1) AS blocking_failures
    FROM judged"""

DQ_RULE_LIBRARY = " UNION ALL ".join(
    f"""SELECT batch_date, '{rule_id}' AS rule_id, '{severity}' AS severity, count(*) AS total_count,
        {count_where_sql(fail_condition)} AS fail_count, if(fail_count = 0, 'PASS', 'FAIL') AS status
    FROM raw_snapshot GROUP BY batch_date"""
    for rule_id, severity, fail_condition in BUSINESS_RULES
)

CONTROL_RUN_AUDIT = """
    WITH runs AS (
        SELECT run_id FROM control_result
        UNION SELECT run_id FROM control_result_legacy
        UNION SELECT run_id FROM control_exceptions
    )
    SELECT run_id, count(run_audit.run_id) AS total_count, (total_count < 1)::BIGINT AS fail_count,
        if(total_count >= 1, 'PASS', 'FAIL') AS status
    FROM runs LEFT JOIN run_audit USING (run_id)
    GROUP BY run_id"""

SEVERITY_GATE = f"""
    WITH counted AS (
        SELECT batch_date, run_id,
            (SELECT count(*) FROM raw_snapshot WHERE batch_date = runs.batch_date AND {IS_NEGATIVE}) AS fail_count,
            (SELECT count(*) FROM control_result AS stored
                WHERE stored.run_id = runs.run_id AND severity = 'BLOCK' AND stored.status = 'FAIL') AS earlier
        FROM {LATEST_RUNS} AS runs
    )
    SELECT batch_date, run_id, fail_count, if(fail_count = 0, 'PASS', 'FAIL') AS sign_status,
        earlier + (fail_count > 0)::BIGINT AS block_failures, if(block_failures = 0, 'PASS', 'FAIL') AS verdict
    FROM counted"""
