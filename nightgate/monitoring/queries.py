"""Monitoring queries over a directory of exported tables. All writes go to a sandbox warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightgate.curation.conform import to_typed_events
from nightgate.monitoring import changes, duplicates, event_checks, profiles
from nightgate.sources.tables import read_table
from nightgate.sources.warehouse import Warehouse


def _read_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_snapshot")


def _read_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_typed_events(read_table(spark, tables_dir, "raw_events"))


def snapshot_day_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the claims added, removed or changed between consecutive batches."""
    return changes.day_changes(_read_snapshot(spark, tables_dir))


def payment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return mismatches between snapshot paid amounts and payment events."""
    return event_checks.payment_gaps(
        _read_snapshot(spark, tables_dir), _read_events(spark, tables_dir)
    )


def events_as_of_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each event to the claim state as of the event date."""
    return event_checks.events_with_claim_state(
        _read_events(spark, tables_dir), _read_snapshot(spark, tables_dir)
    )


def status_chain_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return status changes that indicate a missing or out-of-order event."""
    return event_checks.chain_breaks(_read_events(spark, tables_dir))


def event_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise event lateness and duplicate deliveries per source system."""
    return event_checks.lateness_by_source(_read_events(spark, tables_dir))


def batch_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each field per batch, including the previous batch's metrics for comparison."""
    return profiles.field_profiles(_read_snapshot(spark, tables_dir))


def approx_batch_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate per-batch and cumulative distinct counts of claims, policies and customers."""
    table = Warehouse.sandbox(spark)["batch_sketches"]
    profiles.store_distinct_sketches(table, _read_snapshot(spark, tables_dir))
    return profiles.distinct_estimates(table.read())


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each amount column per batch."""
    return profiles.amount_quantiles(_read_snapshot(spark, tables_dir))


def duplicate_claim_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster claims that record the same loss under different IDs, across all batches."""
    return duplicates.claim_clusters(_read_snapshot(spark, tables_dir))
