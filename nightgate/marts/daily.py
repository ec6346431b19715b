"""The daily mart and its two KPI views.

The mart does not preserve history: each claim counts under its latest batch date, so counts for earlier dates
drop when their claims reappear in later batches. A refresh therefore aggregates all dates, not just the latest.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from nightgate.curation.claims import count_rows_per_date
from nightgate.evidence.audit import latest_runs
from nightgate.functions.values import (
    is_one_of,
    sum_money,
    coalesce_to_zero,
    timestamp_literal,
)
from nightgate.operators.keyed import latest_per_key, union_all
from nightgate.schemas import DAILY_MART
from nightgate.session import utc_now
from nightgate.sources.stored_table import align_to_schema
from nightgate.sources.warehouse import Warehouse

# Numerator column for each rate; the denominator is `claim_count`. Paid claims are a proxy for returns to work.
KPI_NUMERATORS = {"rtw_rate": "paid_claim_count", "denial_rate": "denied_claim_count"}


def claim_aggregates() -> dict[str, Column]:
    """Return the mart's aggregate expressions, keyed by output column name."""
    return {
        "claim_count": count("*"),
        "total_amount": sum_money("claim_amount_incurred"),
        "paid_claim_count": count_if(col("claim_status") == "PAID"),
        "denied_claim_count": count_if(col("claim_status") == "DENIED"),
    }


def aggregate_daily_metrics(curated: DataFrame) -> DataFrame:
    """Aggregate curated claims into mart metrics per batch date."""
    metrics = curated.groupBy("batch_date").agg(
        *[metric.alias(name) for name, metric in claim_aggregates().items()]
    )
    return align_to_schema(metrics, DAILY_MART).drop("refresh_ts")


def refresh_mart(
    warehouse: Warehouse,
    refreshed_at: datetime | None = None,
    withdrawn: Collection[date] = (),
) -> None:
    """Upsert the current metrics into the daily mart.

    A date with no remaining claims keeps its existing row unless it is listed in `withdrawn`.
    """
    mart = warehouse["daily_mart"]
    existing = mart.read().filter(~is_one_of("batch_date", withdrawn))
    updates = aggregate_daily_metrics(warehouse["curated_claims"].read()).withColumns(
        {
            "refresh_ts": timestamp_literal(refreshed_at or utc_now()),
            "is_fresh": lit(True),
        }
    )
    combined = union_all([updates, existing]).coalesce(1)
    mart.overwrite(
        latest_per_key(combined, ["batch_date"], ["is_fresh"]).drop("is_fresh")
    )
    publish_views(warehouse)


def _rate_sql(rate: str) -> str:
    return f"CASE WHEN claim_count = 0 THEN 0D ELSE {KPI_NUMERATORS[rate]} / claim_count END AS {rate}"


def with_rates(mart: DataFrame) -> DataFrame:
    """Add both KPI rate columns to the mart."""
    return mart.selectExpr("*", *map(_rate_sql, KPI_NUMERATORS))


def kpi_view_name(warehouse: Warehouse, rate: str) -> str:
    """Return the schema-qualified view name for `rate`."""
    return f"`{warehouse.catalog_schema}`.kpi_{rate}"


def publish_views(warehouse: Warehouse) -> None:
    """Point the catalog's external `daily_mart` table at the current mart location and create the KPI views.

    The views reference the table rather than its files, so they pick up later refreshes automatically.
    """
    spark = warehouse.spark
    mart = warehouse["daily_mart"]
    if not mart.locations():
        mart.overwrite(mart.read())
    (location,) = mart.locations()
    schema = f"`{warehouse.catalog_schema}`"
    table = f"{schema}.daily_mart"
    columns = DAILY_MART.toDDL()
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION :path",
        {"path": warehouse.path("sem")},
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet LOCATION :path",
        {"path": location},
    )
    spark.sql(f"ALTER TABLE {table} SET LOCATION :path", {"path": location})
    for rate in KPI_NUMERATORS:
        view_sql = f"SELECT batch_date, {_rate_sql(rate)} FROM {table}"
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {kpi_view_name(warehouse, rate)} AS {view_sql}"
        )


def validate_layers(audit: DataFrame, curated: DataFrame, mart: DataFrame) -> DataFrame:
    """Reconcile curated and mart counts per date, reporting the latest run and whether the mart is up to date."""
    runs = latest_runs(audit).select(
        "batch_date", col("status").alias("run_status"), "record_count"
    )
    mart_counts = mart.select(
        "batch_date", col("claim_count").alias("mart_claim_count")
    )
    joined = runs.join(count_rows_per_date(curated), "batch_date", "full").join(
        mart_counts, "batch_date", "full"
    )
    state = (
        when(isnull("mart_claim_count") & (col("curated_rows") == 0), "NONE")
        .when(isnull("mart_claim_count"), "MISSING")
        .when(col("mart_claim_count") == col("curated_rows"), "CURRENT")
        .otherwise("STALE")
    )
    return joined.withColumn(
        "curated_rows", coalesce_to_zero("curated_rows")
    ).withColumn("mart_state", state)
