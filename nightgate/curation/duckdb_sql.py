"""DuckDB SQL equivalents of the queries in `curation.queries`."""

from nightgate.functions.duckdb_sql import (
    CLAIM_KEY,
    CLAIM_STATES,
    CURATED_COLUMNS,
    CURRENT_EVENTS,
    HAS_INVALID_PII_CLASS,
    IS_NEGATIVE,
    LAST_LOADED_ORDER,
    TYPED_EVENTS,
    TYPED_LEGACY_SNAPSHOT,
    merged_rows_sql,
)

CONFORM_SNAPSHOT = f"""
    SELECT 'named' AS layout, {CURATED_COLUMNS} FROM raw_snapshot
    UNION ALL
    SELECT 'positional', {CURATED_COLUMNS} FROM {TYPED_LEGACY_SNAPSHOT}"""

CONFORM_EVENTS = (
    f"SELECT * EXCLUDE (src_filename, src_file_row_number) FROM {TYPED_EVENTS}"
)

BATCH_SCOPE = f"""
    SELECT {CURATED_COLUMNS}, src_filename, src_file_row_number FROM raw_snapshot
    WHERE batch_date IN (SELECT batch_date FROM run_audit)"""

DEDUP_LATEST = f"""
    SELECT {CURATED_COLUMNS}, src_filename, src_file_row_number,
        count(*) OVER (PARTITION BY batch_date, claim_id) AS copies
    FROM raw_snapshot WHERE batch_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY batch_date, claim_id ORDER BY {LAST_LOADED_ORDER}) = 1"""

PROMOTE_SNAPSHOT = f"""
    WITH merged AS {merged_rows_sql("raw_snapshot")}
    SELECT {CURATED_COLUMNS} FROM curated_claims ANTI JOIN merged USING (claim_id)
    UNION ALL
    FROM merged"""

PROMOTED_COUNTS = "SELECT batch_date, count(*) AS curated_rows FROM curated_claims GROUP BY batch_date"

PROMOTE_EVENTS = f"SELECT * FROM {CURRENT_EVENTS}"

DIMENSION_FIRST_SEEN = """
    WITH sightings AS (
        SELECT policy_id, customer_id, loaded_at, false AS is_new FROM curated_claims
        UNION ALL
        SELECT policy_id, customer_id, loaded_at, true FROM raw_snapshot
    ), keyed AS (
        SELECT 'policy' AS dimension, policy_id AS key_value, loaded_at, is_new FROM sightings
        UNION ALL
        SELECT 'customer', customer_id, loaded_at, is_new FROM sightings
    )
    SELECT dimension, key_value, min(loaded_at) AS first_seen_at, is_new
    FROM keyed WHERE key_value IS NOT NULL
    GROUP BY dimension, key_value, is_new
    QUALIFY row_number() OVER (PARTITION BY dimension, key_value ORDER BY is_new) = 1"""

CLAIM_STATUS_HISTORY = f"""
    WITH states AS {CLAIM_STATES}, starts AS (
        SELECT claim_id, claim_status, batch_date AS valid_from FROM states
        WINDOW by_date AS (PARTITION BY claim_id ORDER BY batch_date)
        QUALIFY row_number() OVER by_date = 1 OR claim_status IS DISTINCT FROM lag(claim_status) OVER by_date
    ), periods AS (
        SELECT claim_id, row_number() OVER by_start AS period_no, claim_status, valid_from,
            lead(valid_from) OVER by_start AS valid_to
        FROM starts WINDOW by_start AS (PARTITION BY claim_id ORDER BY valid_from)
    )
    SELECT periods.*, max(batch_date) AS last_seen, count(*) AS nights, valid_to IS NULL AS is_current
    FROM periods JOIN states ON states.claim_id = periods.claim_id
        AND batch_date >= valid_from AND (valid_to IS NULL OR batch_date < valid_to)
    GROUP BY ALL"""

COLUMN_CLASSIFICATION = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name,
        CASE WHEN NOT {HAS_INVALID_PII_CLASS} THEN pii_class ELSE 'UNKNOWN' END AS row_class, '{level}' AS column_class,
        count(*) AS row_count, count({column}) AS value_count, count(DISTINCT {column}) AS distinct_count
    FROM raw_snapshot GROUP BY row_class"""
    for column, level in [
        ("customer_id", "MEDIUM"),
        ("policy_id", "LOW"),
        ("provider_id", "LOW"),
        ("claim_id", "LOW"),
    ]
)

CLASSIFIED_EXTRACT = f"""
    WITH levels(clearance, height) AS (VALUES ('NONE', 0), ('LOW', 1), ('MEDIUM', 2), ('HIGH', 3)), visible AS (
        SELECT * REPLACE (
            if(height >= 1, claim_id, NULL) AS claim_id,
            if(height >= 1, policy_id, NULL) AS policy_id,
            if(height >= 2, customer_id, NULL) AS customer_id)
        FROM curated_claims
        JOIN levels ON height >= CASE pii_class WHEN 'NONE' THEN 0 WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2 ELSE 3 END
    )
    SELECT clearance, {CURATED_COLUMNS} FROM visible"""

QUARANTINE_PROMOTION = f"""
    WITH faults AS (
        SELECT *, CASE WHEN batch_date IS NULL OR {CLAIM_KEY} IS NULL THEN 'NO_KEY'
            WHEN {IS_NEGATIVE} THEN 'NEGATIVE_AMOUNT' WHEN {HAS_INVALID_PII_CLASS} THEN 'BAD_CLASS' END AS fault
        FROM raw_snapshot
    ), placed AS (
        SELECT *, row_number() OVER (PARTITION BY fault, batch_date, {CLAIM_KEY} ORDER BY {LAST_LOADED_ORDER}) AS place
        FROM faults
    )
    SELECT batch_date, coalesce(fault, if(place = 1, 'PROMOTED', 'DUPLICATE')) AS disposition,
        count(*) AS row_count, coalesce(sum(claim_amount_incurred), 0)::DECIMAL(28, 2) AS incurred_sum
    FROM placed GROUP BY ALL"""
