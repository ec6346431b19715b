"""Mart and KPI queries over a directory of exported tables. All writes go to a sandbox warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from nightgate.marts import breakdowns, daily, history
from nightgate.sources.tables import read_table
from nightgate.sources.warehouse import Warehouse


def claims_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the daily mart metrics without writing them."""
    return daily.aggregate_daily_metrics(
        read_table(spark, tables_dir, "curated_claims")
    )


def mart_refresh(
    spark: SparkSession,
    tables_dir: str,
    refreshed_at: datetime = datetime(2026, 1, 1, 9),
) -> DataFrame:
    """Refresh the daily mart from the curated claims and return it."""
    warehouse = Warehouse.sandbox(spark, tables_dir, "curated_claims", "daily_mart")
    daily.refresh_mart(warehouse, refreshed_at)
    return warehouse["daily_mart"].read()


def kpi_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the mart and read the return-to-work proxy and the denial rate from their views."""
    warehouse = Warehouse.sandbox(spark, tables_dir, "curated_claims", "daily_mart")
    daily.refresh_mart(warehouse)
    rtw_rates, denial_rates = (
        spark.table(daily.kpi_view_name(warehouse, rate))
        for rate in daily.KPI_NUMERATORS
    )
    return rtw_rates.join(denial_rates, "batch_date")


def layer_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the run audit, curated table and mart for each batch date as a post-load check."""
    tables = [
        read_table(spark, tables_dir, name)
        for name in ("run_audit", "curated_claims", "daily_mart")
    ]
    return daily.validate_layers(*tables)


def nightly_mart_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconstruct the mart as of each nightly batch in RAW."""
    return history.mart_after_each_night(read_table(spark, tables_dir, "raw_snapshot"))


def segment_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the KPIs by jurisdiction and claim type, with subtotals."""
    return breakdowns.kpis_by_segment(read_table(spark, tables_dir, "raw_snapshot"))


def policy_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the policy mart, ranked by incurred cost."""
    warehouse = Warehouse.sandbox(spark, tables_dir, "curated_claims")
    breakdowns.refresh_policy_mart(warehouse)
    return warehouse["policy_mart"].read()
