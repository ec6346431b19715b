"""Read and write control results in the current and legacy schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit

from nightgate.evidence.audit import Run, append_idempotently, get_audited_dates
from nightgate.functions.values import timestamp_literal
from nightgate.operators.keyed import lookup
from nightgate.schemas import CONTROL_RESULT
from nightgate.session import utc_now
from nightgate.sources.stored_table import StoredTable, align_to_schema

EVIDENCE_COLUMNS = [
    "run_id",
    "batch_date",
    "control_id",
    "status",
    "total_count",
    "fail_count",
    "severity",
    "control_name",
    "variance",
    "blocking_flag",
    "details",
    "executed_sql_hash",
    "executed_at",
]

# Maps current column names to their legacy fallbacks.
_FALLBACK_COLUMNS = {"total_count": "control_value", "executed_at": "executed_ts"}


def _add_execution_metadata(results: DataFrame) -> DataFrame:
    now = timestamp_literal(utc_now())
    return results.withColumns(
        {"control_name": col("control_id"), "executed_at": now, "executed_ts": now}
    )


def append_results(table: StoredTable, results: DataFrame) -> DataFrame:
    """Append `results` with execution timestamps, aligned to the table's schema, and return the written rows."""
    return table.append(_add_execution_metadata(results))


def append_missing_results(
    table: StoredTable, results: DataFrame, runs: Iterable[Run], keys: Sequence[str]
) -> None:
    """Append the results of `runs` idempotently, skipping rows a resumed run already wrote with the same `keys`."""
    append_idempotently(table, _add_execution_metadata(results), runs, keys)


def upgrade_results(table: StoredTable) -> None:
    """Migrate a result table to the current schema, preserving all existing rows and columns."""
    existing_df = table.read()
    missing_fields = [
        field for field in CONTROL_RESULT if field.name not in existing_df.columns
    ]
    migrated_df = existing_df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )
    table.overwrite(
        migrated_df.withColumn("executed_at", coalesce("executed_at", "executed_ts"))
    )


def vintage(results: DataFrame) -> str:
    """Return the schema version: `current` if all evidence columns are present, otherwise `legacy`."""
    return "current" if set(EVIDENCE_COLUMNS) <= set(results.columns) else "legacy"


def conform_results(results: DataFrame) -> DataFrame:
    """Conform results to the evidence schema, filling missing columns with a legacy fallback or null."""
    fallbacks = {
        name: col(legacy)
        for name, legacy in _FALLBACK_COLUMNS.items()
        if name not in results.columns and legacy in results.columns
    }
    return align_to_schema(results.withColumns(fallbacks), CONTROL_RESULT).select(
        *EVIDENCE_COLUMNS
    )


def with_audited_dates(results: DataFrame, audit: DataFrame) -> DataFrame:
    """Fill null batch dates from the audit table. Only rows with a null date are joined."""
    undated_df = results.filter(isnull("batch_date")).drop("batch_date")
    return results.filter(isnotnull("batch_date")).unionByName(
        lookup(undated_df, get_audited_dates(audit), ["run_id"])
    )


def with_register(results: DataFrame, register_df: DataFrame) -> DataFrame:
    """Join control metadata from the register, and use it to fill null severities and blocking flags.

    `register_df` must have one row per control id, as returned by `controls.register.deduplicate_register`.
    """
    metadata_columns = ["description", "control_type", "enabled", "sql_path"]
    metadata_df = register_df.select(
        "control_id", *metadata_columns, col("severity").alias("_severity"), "blocking"
    )
    fill_exprs = {
        "severity": coalesce("severity", "_severity"),
        "blocking_flag": coalesce("blocking_flag", "blocking"),
    }
    return (
        results.join(metadata_df, "control_id", "left")
        .withColumns(fill_exprs)
        .select(*results.columns, *metadata_columns)
    )


def passed_count() -> Column:
    """Return the number of records that passed a control, or null if either input count is null."""
    return col("total_count") - col("fail_count")
