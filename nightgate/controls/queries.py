"""Control queries over a folder of exported tables. All writes go to a sandbox warehouse.

Table controls evaluate every batch date present in either RAW table, so a batch with a missing
snapshot or missing events still gets a result.
"""

from __future__ import annotations

from datetime import date, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nightgate.controls import register
from nightgate.controls.severity import run_sign_procedure
from nightgate.controls.table_checks import (
    check_batches,
    check_datasets,
    check_precomputed_duplicates,
    repeated_keys,
)
from nightgate.controls.trials import recheck_history
from nightgate.curation.conform import to_typed_events
from nightgate.evidence.audit import Run, collect_latest_statuses, scheduled_run_id
from nightgate.evidence.results import append_results
from nightgate.operators.keyed import union_all
from nightgate.session import materialize
from nightgate.sources.tables import read_table_infer_schema, read_table
from nightgate.sources.warehouse import Warehouse

_RESULT_COLUMNS = ["total_count", "fail_count", "status"]


def _read_raw_tables(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "raw_snapshot"), to_typed_events(
        read_table(spark, tables_dir, "raw_events")
    )


def _load_sql_controls(spark: SparkSession, tables_dir: str) -> list[register.Control]:
    controls = register.load_controls(read_table(spark, tables_dir, "control_register"))
    return [
        control
        for control in controls
        if control.enabled and control.control_type == "sql"
    ]


def control_non_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check each batch for negative amounts."""
    snapshot, events = _read_raw_tables(spark, tables_dir)
    return check_batches(snapshot, [register.NON_NEGATIVE], dates=events).select(
        "batch_date", *_RESULT_COLUMNS
    )


def control_pii_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that each batch contains only approved PII classes."""
    snapshot, events = _read_raw_tables(spark, tables_dir)
    return check_batches(snapshot, [register.PRIVACY_DOMAIN], dates=events).select(
        "batch_date", *_RESULT_COLUMNS
    )


def control_event_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that each batch contains only approved event types."""
    snapshot, events = _read_raw_tables(spark, tables_dir)
    return check_batches(events, [register.EVENT_DOMAIN], dates=snapshot).select(
        "batch_date", *_RESULT_COLUMNS
    )


def control_duplicate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check each batch for duplicate claim keys and store them as evidence."""
    snapshot, events = _read_raw_tables(spark, tables_dir)
    duplicate_keys = repeated_keys(snapshot, register.UNIQUE_CLAIM).withColumn(
        "run_id", scheduled_run_id()
    )
    stored_keys = Warehouse.sandbox(spark)["duplicate_keys"].append(duplicate_keys)
    results = check_precomputed_duplicates(
        snapshot, register.UNIQUE_CLAIM, stored_keys, dates=events
    )
    return results.select("batch_date", *_RESULT_COLUMNS, "variance")


def dq_rule_library(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate the business rules on every RAW snapshot batch. Rows with a null batch date form their own group."""
    results = check_batches(
        read_table(spark, tables_dir, "raw_snapshot"),
        register.RULE_LIBRARY,
        undated=True,
    )
    return results.select(
        "batch_date", col("control_id").alias("rule_id"), "severity", *_RESULT_COLUMNS
    )


def register_recheck(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the enabled SQL controls as of noon on every past batch date, and record each failure as an exception."""
    warehouse = Warehouse.sandbox(spark, tables_dir, "raw_snapshot", "raw_events")
    return recheck_history(warehouse, _load_sql_controls(spark, tables_dir), time(12))


def severity_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the standalone negative amount check for the latest run of every audited batch."""
    warehouse = Warehouse.sandbox(
        spark, tables_dir, "raw_snapshot", "control_result", "control_exceptions"
    )
    return run_sign_procedure(
        warehouse,
        list(collect_latest_statuses(read_table(spark, tables_dir, "run_audit"))),
    )
