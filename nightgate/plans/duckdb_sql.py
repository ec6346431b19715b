"""DuckDB SQL equivalents of the queries in `plans.queries`."""

from nightgate.curation.duckdb_sql import PROMOTE_SNAPSHOT
from nightgate.functions.duckdb_sql import (
    CURATED_COLUMNS,
    LATEST_RUNS,
    MART_AGGREGATES,
    TYPED_EVENTS,
    TYPED_LEGACY_SNAPSHOT,
    merged_rows_sql,
    passing_batches_sql,
    count_where_sql,
)

GATED_DAILY_KPIS = f"""
    SELECT batch_date, {MART_AGGREGATES},
        paid_claim_count / claim_count AS rtw_rate, denied_claim_count / claim_count AS denial_rate
    FROM {merged_rows_sql(passing_batches_sql("raw_snapshot"))}
    GROUP BY batch_date"""

RESUME_STOPPED_RUNS = f"""
    WITH vouched AS (
        SELECT run_id FROM control_result WHERE control_id IN ('C1_SCHEMA', 'C3_RECON_ROWCOUNT')
        GROUP BY run_id HAVING count(DISTINCT control_id) = 2 AND count(*) = {count_where_sql("upper(status) = 'PASS'")}
    ), runs AS (
        SELECT batch_date, run_id, run_id IN (FROM vouched) AS file_checks_passed,
            run_id IN (FROM vouched) AND batch_date IN (SELECT batch_date FROM {passing_batches_sql("raw_snapshot")})
                AS passed
        FROM {LATEST_RUNS} WHERE status = 'STARTED'
    ), merges AS (SELECT DISTINCT batch_date, claim_id FROM raw_snapshot JOIN runs USING (batch_date) WHERE passed
    ), right_after AS (
        SELECT batch_date FROM merges
        UNION ALL
        SELECT batch_date FROM curated_claims AS stored
        WHERE NOT EXISTS (FROM merges WHERE claim_id = stored.claim_id AND batch_date <= stored.batch_date)
    )
    SELECT batch_date, run_id, (SELECT count(*) FROM raw_snapshot WHERE batch_date = runs.batch_date) AS raw_rows,
        file_checks_passed, if(passed, 'PASSED', 'FAILED') AS status,
        (SELECT count(*) FROM right_after WHERE batch_date = runs.batch_date AND passed) AS record_count
    FROM runs"""

REPLAY_LEGACY_BATCHES = f"""
    SELECT claim_id,
        CASE WHEN stored.claim_id IS NULL THEN 'INSERTED'
            WHEN stored.batch_date > replayed.batch_date THEN 'ROLLED_BACK' ELSE 'UPDATED' END AS effect,
        replayed.batch_date, replayed.claim_status, replayed.claim_amount_incurred,
        stored.batch_date AS old_batch_date, stored.claim_status AS old_claim_status,
        stored.claim_amount_incurred AS old_amount_incurred
    FROM {merged_rows_sql(passing_batches_sql(TYPED_LEGACY_SNAPSHOT))} AS replayed
    LEFT JOIN ({PROMOTE_SNAPSHOT}) AS stored USING (claim_id)
    WHERE claim_id IS NOT NULL"""

LAYER_SETUP_AND_RESET = """
    WITH filled(layer, table_name, rows_before) AS (
        SELECT 'RAW', 'raw_snapshot', count(*) FROM raw_snapshot
        UNION ALL SELECT 'RAW', 'raw_events', count(*) FROM raw_events
        UNION ALL SELECT 'INT', 'curated_claims', count(*) FROM curated_claims
        UNION ALL SELECT 'INT', unnest(['curated_events', 'dim_policy', 'dim_customer', 'dim_actor']), 0
        UNION ALL SELECT 'GOLD', 'daily_mart', count(*) FROM daily_mart
        UNION ALL SELECT 'CTRL', 'run_audit', count(*) FROM run_audit
        UNION ALL SELECT 'CTRL', 'control_result', count(*) FROM control_result
        UNION ALL SELECT 'CTRL', 'control_exceptions', count(*) FROM control_exceptions
        UNION ALL SELECT 'CTRL', 'promotion_history', 0
    )
    SELECT *, if(layer = 'CTRL', rows_before, 0) AS rows_after FROM filled"""

PROMOTION_ROLLBACK = f"""
    WITH withdrawn AS (
        SELECT batch_date FROM raw_snapshot
        WHERE batch_date IS NOT NULL AND claim_status = 'CLOSED' AND close_date IS NULL
    ), affected AS (
        SELECT claim_id, max(batch_date) AS withdrawn_date FROM raw_snapshot WHERE claim_id IS NOT NULL
        GROUP BY claim_id HAVING withdrawn_date IN (FROM withdrawn)
    ), remaining AS (FROM {merged_rows_sql("(FROM raw_snapshot ANTI JOIN withdrawn USING (batch_date))")}
    ), states AS (
        FROM remaining UNION ALL SELECT {CURATED_COLUMNS} FROM curated_claims ANTI JOIN remaining USING (claim_id)
    )
    SELECT claim_id, withdrawn_date, if(batch_date IS NULL, 'REMOVED', 'RESTORED') AS action,
        states.* EXCLUDE (claim_id)
    FROM affected LEFT JOIN states USING (claim_id)"""

RUN_AUDIT_WITHOUT_CLOCK_TIMES = f"""
    WITH days AS (SELECT batch_date FROM raw_snapshot UNION SELECT batch_date FROM {TYPED_EVENTS}
    ), runs AS (
        SELECT batch_date, TIMESTAMP '2026-02-24 02:15:00' + to_seconds(delay) AS start_ts,
            'run_' || batch_date || strftime(start_ts, '_%H%M%S') AS new_id,
            batch_date IN (SELECT batch_date FROM {passing_batches_sql("raw_snapshot")}) AS passed
        FROM days, range(100) AS delays(delay)
        WHERE batch_date IS NOT NULL AND new_id NOT IN (SELECT run_id FROM run_audit)
        QUALIFY delay = min(delay) OVER (PARTITION BY batch_date)
    ), merges AS (SELECT DISTINCT batch_date, claim_id FROM raw_snapshot JOIN runs USING (batch_date) WHERE passed
    ), right_after AS (
        SELECT batch_date FROM merges
        UNION ALL
        SELECT batch_date FROM curated_claims AS stored
        WHERE NOT EXISTS (FROM merges WHERE claim_id = stored.claim_id AND batch_date <= stored.batch_date)
    )
    SELECT * EXCLUDE (end_ts, created_at) FROM run_audit
    UNION ALL
    SELECT new_id, 'claims_snapshot_events', batch_date,
        strftime(batch_date, 'claims_snapshot_%Y%m%d.csv,claims_events_%Y%m%d.csv'),
        start_ts, if(passed, 'PASSED', 'FAILED'),
        (SELECT count(*) FROM right_after WHERE batch_date = runs.batch_date AND passed)
    FROM runs"""
