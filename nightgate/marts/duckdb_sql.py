"""DuckDB SQL equivalents of the queries in `marts.queries`."""

from nightgate.functions.duckdb_sql import (
    CURRENT_CLAIMS,
    HAS_RETURNED_TO_WORK,
    LAST_LOADED_ORDER,
    LATEST_RUNS,
    MART_AGGREGATES,
    count_where_sql,
)

CLAIMS_MART = (
    f"SELECT batch_date, {MART_AGGREGATES} FROM curated_claims GROUP BY batch_date"
)

MART_REFRESH = f"""
    SELECT *, TIMESTAMP '2026-01-01 09:00:00' AS refresh_ts FROM ({CLAIMS_MART})
    UNION ALL BY NAME
    FROM daily_mart ANTI JOIN curated_claims USING (batch_date)"""

KPI_RATES = f"""
    SELECT batch_date, if(claim_count = 0, 0, paid_claim_count / claim_count) AS rtw_rate,
        if(claim_count = 0, 0, denied_claim_count / claim_count) AS denial_rate
    FROM ({MART_REFRESH})"""

LAYER_VALIDATION = f"""
    WITH dates AS (
        SELECT batch_date FROM run_audit
        UNION SELECT batch_date FROM curated_claims
        UNION SELECT batch_date FROM daily_mart
    ), counted AS (
        SELECT batch_date, status AS run_status, record_count,
            (SELECT count(*) FROM curated_claims WHERE batch_date = dates.batch_date) AS curated_rows,
            claim_count AS mart_claim_count
        FROM dates LEFT JOIN {LATEST_RUNS} USING (batch_date) LEFT JOIN daily_mart USING (batch_date)
    )
    SELECT *, CASE WHEN mart_claim_count IS NULL THEN if(curated_rows = 0, 'NONE', 'MISSING')
        ELSE if(mart_claim_count = curated_rows, 'CURRENT', 'STALE') END AS mart_state
    FROM counted"""

NIGHTLY_MART_HISTORY = f"""
    WITH merged AS (
        FROM raw_snapshot WHERE batch_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY claim_id, batch_date ORDER BY {LAST_LOADED_ORDER}) = 1
    ), nights AS (SELECT DISTINCT batch_date AS as_of_date FROM merged), curated AS (
        FROM nights JOIN merged ON batch_date <= as_of_date
        QUALIFY claim_id IS NULL OR batch_date = max(batch_date) OVER (PARTITION BY as_of_date, claim_id)
    ), refreshes AS (SELECT as_of_date AS refreshed_on, batch_date, {MART_AGGREGATES} FROM curated GROUP BY ALL)
    SELECT * EXCLUDE (refreshed_on), refreshed_on < as_of_date AS stale
    FROM nights JOIN refreshes ON refreshed_on <= as_of_date
    QUALIFY refreshed_on = max(refreshed_on) OVER (PARTITION BY as_of_date, batch_date)"""

SEGMENT_KPIS = f"""
    WITH claims AS (
        SELECT * REPLACE (upper(trim(jurisdiction, ' ')) AS jurisdiction, upper(trim(claim_type, ' ')) AS claim_type)
        FROM {CURRENT_CLAIMS}
    )
    SELECT CASE grouping(jurisdiction, claim_type) WHEN 0 THEN 'SEGMENT' WHEN 1 THEN 'JURISDICTION' ELSE 'TOTAL' END
            AS grain,
        jurisdiction, claim_type, count(*) AS claim_count,
        coalesce(sum(claim_amount_incurred), 0)::DECIMAL(28, 2) AS total_amount,
        {count_where_sql("claim_status = 'DENIED'")} / count(*) AS denial_rate,
        {count_where_sql("claim_status = 'PAID'")} / count(*) AS rtw_proxy_rate,
        {count_where_sql(HAS_RETURNED_TO_WORK)} / count(*) AS rtw_flag_rate
    FROM claims GROUP BY ROLLUP (jurisdiction, claim_type) HAVING count(*) > 0"""

POLICY_EXPOSURE = f"""
    WITH policies AS (
        SELECT policy_id, count(*) AS claim_count,
            {count_where_sql("claim_status IN ('OPEN', 'PENDING', 'REOPENED')")} AS open_claim_count,
            count(DISTINCT customer_id) AS customer_count,
            coalesce(sum(claim_amount_incurred), 0)::DECIMAL(28, 2) AS incurred_sum,
            coalesce(sum(paid_amount_to_date), 0)::DECIMAL(28, 2) AS paid_sum,
            coalesce(sum(reserve_amount), 0)::DECIMAL(28, 2) AS reserve_sum,
            first(claim_id ORDER BY claim_amount_incurred DESC, claim_id)
                FILTER (WHERE claim_id IS NOT NULL AND claim_amount_incurred IS NOT NULL) AS largest_claim_id
        FROM curated_claims GROUP BY policy_id
    )
    SELECT *, rank() OVER (ORDER BY incurred_sum DESC) AS exposure_rank FROM policies"""
