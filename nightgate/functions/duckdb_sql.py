"""SQL fragments shared by the `duckdb_sql` modules.

Each package has reference implementations of its queries in plain DuckDB SQL over the exported
tables. They are not designed to scale; the tests compare the Spark jobs' output against them.
"""

from nightgate.schemas import CURATED_CLAIMS, EVENT_FIELDS, LOAD_ORDER


def parse_date_sql(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, ' *\d{{4}}-\d\d-\d\d *') AND trim({expr}) NOT LIKE '0000%'
        THEN TRY_CAST(trim({expr}) AS DATE) END"""


def parse_timestamp_sql(expr: str) -> str:
    pattern = r" *(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(?:Z|[+-]\d\d:\d\d)? *"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND trim({expr}) NOT LIKE '0000%'
        THEN TRY_CAST(regexp_extract({expr}, '{pattern}', 1) AS TIMESTAMP) END"""


def parse_money_sql(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN TRY_CAST(trim({expr}) AS DECIMAL(18, 2)) END"""


def parse_compact_date_sql(expr: str) -> str:
    return f"CASE WHEN {expr} NOT LIKE '0000%' THEN try_strptime({expr}, '%Y%m%d')::DATE END"


def count_where_sql(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def _last_loaded_order_sql(tiebreakers: list[str]) -> str:
    """Build the sort order for latest load first, breaking lineage ties on `tiebreakers` as the Spark code does."""
    return ", ".join(f"{name} DESC NULLS LAST" for name in [*LOAD_ORDER, *tiebreakers])


LAST_LOADED_ORDER = _last_loaded_order_sql(CURATED_CLAIMS.names)
CLAIM_KEY = "nullif(upper(trim(claim_id, ' ')), '')"
IS_NEGATIVE = (
    "(claim_amount_incurred < 0 OR paid_amount_to_date < 0 OR reserve_amount < 0)"
)
HAS_INVALID_PII_CLASS = "pii_class NOT IN ('NONE', 'LOW', 'MEDIUM', 'HIGH')"
HAS_RETURNED_TO_WORK = (
    "lower(trim(r_tw_flag, ' ')) IN ('true', 't', 'yes', 'y', 'on', '1')"
)
HAS_FAILED = "upper(status) IN ('FAIL', 'ERROR')"
AMOUNT_GAP = (
    "abs(claim_amount_incurred::DECIMAL(28, 2) - paid_amount_to_date - reserve_amount)"
)
SCHEDULED_RUN_ID = "'run_' || batch_date || '_021500'"
CURATED_COLUMNS = """claim_id, batch_date, policy_id, customer_id, claim_amount_incurred, paid_amount_to_date,
    reserve_amount, loss_date, report_date, claim_status, pii_class, loaded_at"""
MART_AGGREGATES = f"""count(*) AS claim_count, coalesce(sum(claim_amount_incurred), 0)::DECIMAL(18, 2) AS total_amount,
    {count_where_sql("claim_status = 'PAID'")} AS paid_claim_count,
    {count_where_sql("claim_status = 'DENIED'")} AS denied_claim_count"""

BUSINESS_RULES = (
    ("DQ001", "WARN", f"{AMOUNT_GAP} > 0.01"),
    ("DQ002", "BLOCK", "claim_status = 'CLOSED' AND close_date IS NULL"),
    ("DQ003", "WARN", f"{HAS_RETURNED_TO_WORK} AND r_tw_date IS NULL"),
)

TYPED_EVENTS = f"""(
    SELECT {parse_date_sql("col_1")} AS batch_date, col_2 AS claim_id, {parse_timestamp_sql("col_3")} AS event_ts,
        col_4 AS event_type, col_5 AS old_status, col_6 AS new_status, {parse_money_sql("col_7")} AS amount_delta,
        col_8 AS currency, col_9 AS source_system, col_10 AS note, load_ts AS loaded_at,
        src_filename, src_file_row_number
    FROM raw_events)"""
EVENTS_WITH_VALID_KEYS = f"""(
    FROM {TYPED_EVENTS}
    WHERE batch_date IS NOT NULL AND claim_id IS NOT NULL AND event_ts IS NOT NULL AND event_type IS NOT NULL)"""
CURRENT_EVENTS = f"""(
    SELECT * EXCLUDE (src_filename, src_file_row_number) FROM {EVENTS_WITH_VALID_KEYS}
    QUALIFY row_number() OVER (PARTITION BY claim_id, event_ts, event_type
        ORDER BY batch_date DESC, {_last_loaded_order_sql(EVENT_FIELDS.names)}) = 1)"""

TYPED_LEGACY_SNAPSHOT = f"""(
    SELECT col_3 AS claim_id, {parse_date_sql("col_1")} AS batch_date, col_5 AS policy_id, col_6 AS customer_id,
        {parse_money_sql("col_24")} AS claim_amount_incurred, {parse_money_sql("col_25")} AS paid_amount_to_date,
        {parse_money_sql("col_26")} AS reserve_amount, {parse_date_sql("col_12")} AS loss_date,
        {parse_date_sql("col_13")} AS report_date, col_18 AS claim_status, col_29 AS pii_class,
        load_ts AS loaded_at, src_filename, src_file_row_number
    FROM raw_snapshot_legacy)"""
CLAIM_STATES = f"""(
    FROM raw_snapshot WHERE claim_id IS NOT NULL AND batch_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY claim_id, batch_date ORDER BY {LAST_LOADED_ORDER}) = 1)"""
CURRENT_CLAIMS = f"(FROM {CLAIM_STATES} QUALIFY batch_date = max(batch_date) OVER (PARTITION BY claim_id))"

LATEST_RUNS = """(
    FROM run_audit
    QUALIFY row_number() OVER (PARTITION BY batch_date ORDER BY start_ts DESC, run_id DESC,
        end_ts DESC NULLS LAST, status DESC NULLS LAST, record_count DESC NULLS LAST) = 1)"""

CLAIM_FILES = rf"""(
    SELECT *, regexp_extract(file_name, '^claims_(.*)_\d{{8}}\.csv$', 1) AS dataset,
        {parse_compact_date_sql(r"regexp_extract(file_name, '^claims_.*_(\d{8})\.csv$', 1)")} AS batch_date
    FROM drop_files WHERE batch_date IS NOT NULL)"""
NIGHTLY_FILES = f"(FROM {CLAIM_FILES} WHERE dataset IN ('snapshot', 'events'))"


def passing_batches_sql(snapshot: str) -> str:
    return f"""(
        FROM {snapshot} WHERE batch_date IN (
            SELECT batch_date FROM {snapshot} GROUP BY batch_date
            HAVING {count_where_sql(f"{IS_NEGATIVE} OR {HAS_INVALID_PII_CLASS}")} = 0
                AND count({CLAIM_KEY}) = count(DISTINCT {CLAIM_KEY})))"""


def merged_rows_sql(snapshot: str) -> str:
    return f"""(
        SELECT {CURATED_COLUMNS} FROM {snapshot} WHERE batch_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY claim_id, batch_date ORDER BY {LAST_LOADED_ORDER}) = 1
            AND (claim_id IS NULL OR batch_date = max(batch_date) OVER (PARTITION BY claim_id)))"""
