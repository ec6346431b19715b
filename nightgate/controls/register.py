"""The control register, which defines the data quality controls and their severities.

`control_type` determines how a control is evaluated:

- `row_rule`: `sql_text` is a predicate that matches invalid rows.
- `unique_key`: `sql_text` is a key expression that must be unique within a batch; null keys are exempt.
- `sql`: `sql_text` is a complete query; see `sql_controls`.
- `precheck`: a built-in file or audit check, selected by control id.
- `gate`: fails if any preceding blocking control failed.

For `row_rule` and `unique_key`, `params` may set `dataset` (`snapshot` by default, or `events`) and
`require_rows`, which makes an empty batch fail. Any number of these controls share a single scan.

`C1_SCHEMA` accepts `<dataset>_required_headers` (a list of names) and `<dataset>_schema` (a JSON Schema or
its path). `C6_RUN_AUDIT` accepts `table` and `min_rows`. Any other precheck parameter produces an ERROR result.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, fields, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, lower, min_by, struct, trim, upper

from nightgate.functions.claims import CLAIM_KEY_SQL, RETURNED_TO_WORK_SQL
from nightgate.schemas import (
    AMOUNTS,
    APPROVED_EVENT_TYPES,
    CONTROL_REGISTER,
    PRIVACY_CLASSES,
)
from nightgate.session import create_local_df

BASIC_TYPES = ("precheck", "sql", "gate")
ALL_TYPES = (*BASIC_TYPES, "row_rule", "unique_key")


@dataclass(frozen=True)
class Control:
    """A register entry. `threshold` is the number of failing rows allowed, and `params` is a JSON object."""

    control_id: str
    control_type: str
    description: str | None = None
    sql_text: str | None = None
    params: str | None = None
    severity: str = "BLOCK"
    blocking: bool = True
    enabled: bool = True
    threshold: float = 0.0
    entry_no: int | None = None

    @property
    def settings(self) -> dict[str, Any]:
        """Return `params` as a dict. It is parsed lazily, so a malformed entry affects only its own control."""
        parsed = json.loads(self.params or "{}")
        if not isinstance(parsed, dict):
            raise ValueError(f"The params of {self.control_id} are not a JSON object.")
        return parsed

    @property
    def dataset(self) -> str:
        return self.settings.get("dataset", "snapshot")


FILE_SCHEMA = Control(
    "C1_SCHEMA",
    "precheck",
    "Both files have their headers and keep their row contracts.",
)
NON_NEGATIVE = Control(
    "C2_DQ_NON_NEGATIVE",
    "row_rule",
    "No amount is below zero.",
    " OR ".join(f"{amount} < 0" for amount in AMOUNTS),
    '{"require_rows": true}',
)
ROW_COUNT = Control(
    "C3_RECON_ROWCOUNT",
    "precheck",
    "RAW holds as many rows from each file as it has records.",
)
PRIVACY_DOMAIN = Control(
    "C4_CLASSIFICATION_DOMAIN",
    "row_rule",
    "Each privacy class is an approved one.",
    f"pii_class NOT IN {PRIVACY_CLASSES}",
    '{"require_rows": true}',
)
EVENT_DOMAIN = Control(
    "C5_EVENT_DOMAIN",
    "row_rule",
    "Each event type is an approved one.",
    f"event_type NOT IN {APPROVED_EVENT_TYPES}",
    '{"dataset": "events", "require_rows": true}',
    severity="WARN",
    blocking=False,
)
RUN_IS_AUDITED = Control(
    "C6_RUN_AUDIT", "precheck", "The run has an audit record.", params='{"min_rows": 1}'
)
UNIQUE_CLAIM = Control(
    "C8_DUPLICATE_CLAIM_ID",
    "unique_key",
    "No claim comes twice in a batch.",
    CLAIM_KEY_SQL,
)
PROMOTION_GATE = Control("C7_PROMOTION_GATE", "gate", "No blocking control failed.")

# Not part of any register: the load runs before all controls and produces a result only on failure.
FILE_LOAD = Control("FILE_LOAD", "precheck", "Both files are in RAW.")

DEFAULT_CONTROLS = (
    FILE_SCHEMA,
    NON_NEGATIVE,
    ROW_COUNT,
    PRIVACY_DOMAIN,
    EVENT_DOMAIN,
    RUN_IS_AUDITED,
    UNIQUE_CLAIM,
    PROMOTION_GATE,
)
SNAPSHOT_CONTROLS = (NON_NEGATIVE, PRIVACY_DOMAIN, UNIQUE_CLAIM)
TABLE_CONTROLS = (NON_NEGATIVE, PRIVACY_DOMAIN, EVENT_DOMAIN, UNIQUE_CLAIM)

# Business rules that a register may add to the defaults.
CLOSED_HAS_DATE = Control(
    "DQ002",
    "row_rule",
    "A closed claim has a close date.",
    "claim_status = 'CLOSED' AND close_date IS NULL",
)
RULE_LIBRARY = (
    Control(
        "DQ001",
        "row_rule",
        "The incurred amount is paid plus reserve, to within a cent.",
        "abs(claim_amount_incurred - paid_amount_to_date - reserve_amount) > 0.01",
        severity="WARN",
        blocking=False,
    ),
    CLOSED_HAS_DATE,
    Control(
        "DQ003",
        "row_rule",
        "A return to work has a date.",
        f"{RETURNED_TO_WORK_SQL} AND r_tw_date IS NULL",
        severity="WARN",
        blocking=False,
    ),
)


def normalize_register(register: DataFrame) -> DataFrame:
    """Normalize whitespace and case, fill in defaults, and drop entries with a null or blank control id."""
    severity = coalesce(upper(trim("severity")), lit("BLOCK"))
    normalized_columns = {
        "control_id": trim("control_id"),
        "control_type": coalesce(lower(trim("control_type")), lit("sql")),
        "severity": severity,
        "enabled": coalesce("enabled", lit(True)),
        "blocking": coalesce("blocking", severity == "BLOCK"),
        "threshold": coalesce("threshold", lit(0.0)),
        "description": coalesce("description", trim("control_id")),
    }
    return register.withColumns(normalized_columns).filter(col("control_id") != "")


def deduplicate_register(register: DataFrame) -> DataFrame:
    """Normalize the register and keep the first entry per control id, so lookup joins never fan out."""
    entries = normalize_register(register)
    first_entry = min_by(struct(*entries.columns), "entry_no").alias("entry")
    return entries.coalesce(1).groupBy("control_id").agg(first_entry).select("entry.*")


def load_controls(register: DataFrame) -> list[Control]:
    """Return the register's controls in entry order. The register is a small config table, so it is safe to collect."""
    rows = sorted(normalize_register(register).collect(), key=lambda row: row.entry_no)
    return [
        Control(**{field.name: row[field.name] for field in fields(Control)})
        for row in rows
    ]


def treat_warnings_as_blocking(controls: Iterable[Control]) -> list[Control]:
    """Apply the fail-on-warning policy by marking every control as blocking."""
    return [replace(control, blocking=True) for control in controls]


def build_register_table(
    spark: SparkSession, entries: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Build a register table from mappings keyed by column name, such as entries parsed from a JSON file."""
    rows = [
        {**entry, "entry_no": entry_no}
        for entry_no, entry in enumerate(entries, start=1)
    ]
    for row in rows:
        if unknown_keys := set(row) - set(CONTROL_REGISTER.names):
            raise ValueError(
                f"Register entry {row['entry_no']} has unknown keys: {sorted(unknown_keys)}"
            )
        if isinstance(row.get("params"), Mapping):
            row["params"] = json.dumps(row["params"], default=str)
    return create_local_df(spark, rows, CONTROL_REGISTER)
