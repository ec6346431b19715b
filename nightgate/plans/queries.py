"""End-to-end jobs over a directory of exported tables, each run in a sandbox warehouse."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nightgate.controls import register
from nightgate.controls.table_checks import check_batches
from nightgate.curation.claims import collect_batch_dates, merge_batches, merge_dates
from nightgate.marts.daily import refresh_mart, with_rates
from nightgate.plans import layers
from nightgate.plans.replay import gate_and_promote, replay_batches, retry_batches
from nightgate.plans.resume import finish_stopped_runs
from nightgate.plans.rollback import roll_back_dates
from nightgate.session import run_concurrently
from nightgate.sources.tables import read_table_infer_schema, read_table
from nightgate.sources.warehouse import Warehouse

_EXPORTED_TABLES = (
    "raw_snapshot",
    "raw_events",
    "curated_claims",
    "daily_mart",
    "run_audit",
    "control_result",
    "control_exceptions",
)


def gated_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute daily KPIs from RAW in one job, using only batches that pass their blocking controls."""
    warehouse = Warehouse.sandbox(spark)
    gate_and_promote(warehouse, read_table(spark, tables_dir, "raw_snapshot"))
    refresh_mart(warehouse)
    return with_rates(warehouse["daily_mart"].read()).drop("refresh_ts")


def resume_stopped_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resume runs interrupted after loading, revalidating their snapshots as currently stored in RAW."""
    warehouse = Warehouse.sandbox(
        spark,
        tables_dir,
        "run_audit",
        "control_result",
        "raw_snapshot",
        "curated_claims",
    )
    controls = [
        *register.SNAPSHOT_CONTROLS,
        register.RUN_IS_AUDITED,
        register.PROMOTION_GATE,
    ]
    return finish_stopped_runs(warehouse, controls, verdicts_stand=False)


def run_audit(
    spark: SparkSession,
    tables_dir: str,
    started_at: datetime = datetime(2026, 2, 24, 2, 15),
) -> DataFrame:
    """Retry every batch in RAW as a new run and return the audit table, including the earlier runs."""
    warehouse = Warehouse.sandbox(
        spark, tables_dir, "run_audit", "raw_snapshot", "raw_events", "curated_claims"
    )
    retry_batches(warehouse, started_at)
    return warehouse["run_audit"].read()


def promotion_rollback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promote all RAW batches, then roll back those containing a closed claim without a close date."""
    warehouse = Warehouse.sandbox(
        spark, tables_dir, "raw_snapshot", "curated_claims", "daily_mart"
    )
    snapshot_df = warehouse["raw_snapshot"].read()
    baseline_df = warehouse["curated_claims"].read()
    merge_dates(
        warehouse["curated_claims"], snapshot_df, collect_batch_dates(snapshot_df)
    )
    refresh_mart(warehouse)
    failures_df = check_batches(snapshot_df, [register.CLOSED_HAS_DATE]).filter(
        "status = 'FAIL'"
    )
    return roll_back_dates(warehouse, collect_batch_dates(failures_df), baseline_df)


def replay_legacy_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge RAW into the curated table, then replay the legacy-schema batches on top of it."""
    warehouse = Warehouse.sandbox(spark, tables_dir, "curated_claims")
    merge_batches(
        warehouse["curated_claims"], read_table(spark, tables_dir, "raw_snapshot")
    )
    return replay_batches(
        warehouse, read_table_infer_schema(spark, tables_dir, "raw_snapshot_legacy")
    )


def layer_setup_and_reset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the exported tables into a sandbox warehouse, reset it, and return the row counts before and after."""
    warehouse = Warehouse.sandbox(spark)
    layers.set_up_warehouse(warehouse)
    run_concurrently(
        spark,
        [
            partial(warehouse[name].append, read_table(spark, tables_dir, name))
            for name in _EXPORTED_TABLES
        ],
    )
    counts_before_df = layers.count_table_rows(warehouse, "rows_before")
    layers.reset_data_layers(warehouse)
    return counts_before_df.join(
        layers.count_table_rows(warehouse, "rows_after"), ["layer", "table_name"]
    )
