"""Schemas for the two claim feeds and the warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


def layout(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The fields of each feed, in the column order of the nightly files.
SNAPSHOT_FIELDS = layout(
    batch_date=DATE,
    source_system=TEXT,
    claim_id=TEXT,
    claim_version=BIGINT,
    policy_id=TEXT,
    customer_id=TEXT,
    employer_id=TEXT,
    provider_id=TEXT,
    claim_type=TEXT,
    lodgement_channel=TEXT,
    jurisdiction=TEXT,
    loss_date=DATE,
    report_date=DATE,
    open_date=DATE,
    liability_decision=TEXT,
    liability_decision_date=DATE,
    close_date=DATE,
    claim_status=TEXT,
    status_effective_date=DATE,
    injury_code=TEXT,
    injury_severity=TEXT,
    r_tw_flag=TEXT,
    r_tw_date=DATE,
    claim_amount_incurred=MONEY,
    paid_amount_to_date=MONEY,
    reserve_amount=MONEY,
    currency=TEXT,
    sensitive_flag=TEXT,
    pii_class=TEXT,
    record_hash=TEXT,
    ingest_ts=TIME,
    last_updated_ts=TIME,
)
EVENT_FIELDS = layout(
    batch_date=DATE,
    claim_id=TEXT,
    event_ts=TIME,
    event_type=TEXT,
    old_status=TEXT,
    new_status=TEXT,
    amount_delta=MONEY,
    currency=TEXT,
    source_system=TEXT,
    note=TEXT,
)

AMOUNTS = ("claim_amount_incurred", "paid_amount_to_date", "reserve_amount")
EVENT_KEY = ("claim_id", "event_ts", "event_type")
FILE_LINEAGE = layout(src_filename=TEXT, src_file_row_number=BIGINT)

# Sort key for RAW rows: the row with the highest key was loaded last.
LOAD_ORDER = ("loaded_at", "src_filename", "src_file_row_number")

# Allowed values agreed with the data producers. Privacy classes are in ascending order of sensitivity.
CLAIM_STATUSES = ("OPEN", "PENDING", "PAID", "DENIED", "CLOSED", "REOPENED")
PRIVACY_CLASSES = ("NONE", "LOW", "MEDIUM", "HIGH")
APPROVED_EVENT_TYPES = ("CREATED", "UPDATED", "STATUS_CHANGE", "PAYMENT", "NOTE")
TRUTHY_STRINGS = ("true", "t", "yes", "y", "on", "1")


def positional(num_columns: int) -> StructType:
    """Build an untyped feed schema with `num_columns` string columns named `col_1`, `col_2` and so on."""
    return layout(**{f"col_{position}": TEXT for position in range(1, num_columns + 1)})


RAW_SNAPSHOT = layout(SNAPSHOT_FIELDS, FILE_LINEAGE, loaded_at=TIME)
RAW_EVENTS = layout(positional(len(EVENT_FIELDS)), FILE_LINEAGE, load_ts=TIME)

CURATED_CLAIMS = layout(
    claim_id=TEXT,
    batch_date=DATE,
    policy_id=TEXT,
    customer_id=TEXT,
    claim_amount_incurred=MONEY,
    paid_amount_to_date=MONEY,
    reserve_amount=MONEY,
    loss_date=DATE,
    report_date=DATE,
    claim_status=TEXT,
    pii_class=TEXT,
    loaded_at=TIME,
)
TYPED_EVENTS = layout(EVENT_FIELDS, loaded_at=TIME)
CURATED_EVENTS = layout(TYPED_EVENTS, FILE_LINEAGE)

DAILY_MART = layout(
    batch_date=DATE,
    claim_count=BIGINT,
    total_amount=MONEY,
    paid_claim_count=BIGINT,
    denied_claim_count=BIGINT,
    refresh_ts=TIME,
)

RUN_AUDIT = layout(
    run_id=TEXT,
    dataset_name=TEXT,
    batch_date=DATE,
    file_name=TEXT,
    start_ts=TIME,
    end_ts=TIME,
    status=TEXT,
    record_count=BIGINT,
    created_at=TIME,
)
CONTROL_RESULT = layout(
    run_id=TEXT,
    batch_date=DATE,
    control_id=TEXT,
    control_name=TEXT,
    status=TEXT,
    total_count=BIGINT,
    fail_count=BIGINT,
    variance=DOUBLE,
    severity=TEXT,
    blocking_flag=BOOLEAN,
    details=TEXT,
    executed_sql_hash=TEXT,
    executed_at=TIME,
    executed_ts=TIME,
)
CONTROL_EXCEPTIONS = layout(
    layout(
        run_id=TEXT,
        control_id=TEXT,
        claim_id=TEXT,
        error_message=TEXT,
        severity=TEXT,
        recorded_ts=TIME,
    ),
    FILE_LINEAGE,
)
PROMOTION_HISTORY = layout(
    run_id=TEXT, dataset_name=TEXT, promoted_ts=TIME, status=TEXT
)
CONTROL_REGISTER = layout(
    entry_no=BIGINT,
    control_id=TEXT,
    control_type=TEXT,
    enabled=BOOLEAN,
    blocking=BOOLEAN,
    severity=TEXT,
    description=TEXT,
    sql_path=TEXT,
    sql_text=TEXT,
    threshold=DOUBLE,
    params=TEXT,
)

LOAD_LOG = layout(
    run_id=TEXT,
    file_date=DATE,
    dataset=TEXT,
    file_name=TEXT,
    status=TEXT,
    row_count=BIGINT,
    fingerprint=TEXT,
    reason=TEXT,
)
LOAD_REJECTS = layout(
    run_id=TEXT,
    file_name=TEXT,
    record_no=BIGINT,
    column_name=TEXT,
    reason=TEXT,
    raw_value=TEXT,
    record_text=TEXT,
)
CONTRACT_VIOLATIONS = layout(
    run_id=TEXT, file_name=TEXT, line_no=BIGINT, column_name=TEXT, keyword=TEXT
)
CORRECTIONS = layout(
    run_id=TEXT,
    batch_date=DATE,
    fingerprints=TEXT,
    passed_before=BOOLEAN,
    promoted_amount=MONEY_TOTAL,
)

SEEN_CLAIM_KEYS = layout(batch_date=DATE, claim_key=TEXT)
BATCH_STATUS = layout(
    batch_date=DATE,
    total_count=BIGINT,
    negative_rows=BIGINT,
    bad_class_rows=BIGINT,
    duplicate_rows=BIGINT,
    gate_status=TEXT,
)
PAYMENT_DAYS = layout(
    event_date=DATE,
    currency=TEXT,
    payment_count=BIGINT,
    reversal_count=BIGINT,
    payment_sum=MONEY_TOTAL,
)
CLAIM_EVENT_STATE = layout(
    claim_id=TEXT,
    event_count=BIGINT,
    first_event_ts=TIME,
    last_event_ts=TIME,
    current_status=TEXT,
    payment_sum=MONEY_TOTAL,
)
# Incremental change to a claim's state, plus the event that set the status and whether it invalidates earlier ones.
CLAIM_STATE_CHANGES = layout(
    CLAIM_EVENT_STATE, _status_ts=TIME, _status_type=TEXT, _restates_status=BOOLEAN
)


def _event_ledger_schema(*columns: str) -> StructType:
    """Build a schema from the given curated event columns and those that identify each event's latest delivery."""
    return StructType(
        [
            CURATED_EVENTS[name]
            for name in (*EVENT_KEY, "batch_date", *LOAD_ORDER, *columns)
        ]
    )


CLAIM_LEDGER = _event_ledger_schema("new_status", "amount_delta")
PAYMENT_LEDGER = _event_ledger_schema("amount_delta", "currency")
