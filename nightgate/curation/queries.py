"""Curation queries over a folder of exported tables. All table writes go to a sandbox warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nightgate.curation import (
    claims,
    classification,
    conform,
    dimensions,
    events,
    quarantine,
    status_history,
)
from nightgate.operators.keyed import union_all
from nightgate.schemas import CURATED_CLAIMS, TYPED_EVENTS
from nightgate.session import run_concurrently, create_scratch_path
from nightgate.sources.tables import read_table_infer_schema, read_table
from nightgate.sources.warehouse import Warehouse


def conform_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conform snapshots in both RAW layouts to the same twelve typed columns."""
    raw_dfs = [
        read_table_infer_schema(spark, tables_dir, name)
        for name in ("raw_snapshot", "raw_snapshot_legacy")
    ]
    return union_all(
        conform.to_typed_snapshot(raw_df).select(
            lit(conform.detect_raw_layout(raw_df)).alias("layout"),
            *CURATED_CLAIMS.names,
        )
        for raw_df in raw_dfs
    )


def conform_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conform RAW events to named, typed columns."""
    return conform.to_typed_events(
        read_table_infer_schema(spark, tables_dir, "raw_events")
    ).select(*TYPED_EVENTS.names)


def batch_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the RAW rows whose batch date matches an audited run."""
    audited_dates = claims.collect_batch_dates(
        read_table(spark, tables_dir, "run_audit")
    )
    return claims.filter_by_batch_dates(
        read_table(spark, tables_dir, "raw_snapshot"), audited_dates
    ).select(*claims.COLUMNS_WITH_LINEAGE)


def dedup_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate each RAW batch to the last loaded row per claim."""
    return claims.last_loaded_rows(read_table(spark, tables_dir, "raw_snapshot"))


def promote_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every RAW batch without running controls, and return the curated claims."""
    table = Warehouse.sandbox(spark, tables_dir, "curated_claims")["curated_claims"]
    snapshot = read_table(spark, tables_dir, "raw_snapshot")
    claims.promote_dates(table, snapshot, claims.collect_batch_dates(snapshot))
    return table.read()


def promoted_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count curated claims per batch date."""
    return claims.count_rows_per_date(read_table(spark, tables_dir, "curated_claims"))


def promote_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all RAW events into an empty table and return the curated events."""
    warehouse = Warehouse.sandbox(spark)
    events.merge_events(warehouse, read_table(spark, tables_dir, "raw_events"))
    return warehouse["curated_events"].read().select(*TYPED_EVENTS.names)


def dimension_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed the policy and customer dimensions from curated claims, then add new keys from RAW (`is_new`)."""
    warehouse = Warehouse.sandbox(spark)
    curated_df = read_table(spark, tables_dir, "curated_claims")
    raw_df = read_table(spark, tables_dir, "raw_snapshot")

    def build_dimension(dimension: str) -> DataFrame:
        return union_all(
            dimensions.add_new_keys(warehouse, dimension, source_df)
            .toDF("key_value", "first_seen_at")
            .select(lit(dimension).alias("dimension"), "*", lit(is_new).alias("is_new"))
            for source_df, is_new in [(curated_df, False), (raw_df, True)]
        )

    return union_all(
        run_concurrently(
            spark,
            [
                partial(build_dimension, dimension)
                for dimension in dimensions.DIMENSIONS
            ],
        )
    )


def claim_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the status history from all RAW batches, with one row per claim and status period."""
    table = Warehouse.sandbox(spark)["claim_status_history"]
    snapshot = read_table(spark, tables_dir, "raw_snapshot")
    status_history.extend_status_history(
        table, snapshot, claims.collect_batch_dates(snapshot)
    )
    return table.read()


def column_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write RAW with its identifier columns tagged, and summarize exposure by sensitivity class."""
    table = Warehouse.sandbox(spark)["classified_snapshot"]
    table.overwrite(
        classification.tag_columns(read_table(spark, tables_dir, "raw_snapshot"))
    )
    return classification.summarize_exposure_by_class(table.read())


def classified_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish and return an extract of the curated claims for each clearance level."""
    curated_df = read_table(spark, tables_dir, "curated_claims")
    return classification.publish_extracts(
        curated_df, create_scratch_path(spark, "extracts")
    )


def quarantine_promotion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine rejected rows from every RAW batch, promote the rest, and return totals by date and disposition."""
    warehouse = Warehouse.sandbox(spark, tables_dir, "curated_claims")
    return quarantine.quarantine_and_promote(
        warehouse, read_table(spark, tables_dir, "raw_snapshot")
    )
