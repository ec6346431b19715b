"""Training and scoring over a directory of exported tables. Models are saved in the scratch directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nightgate.curation.conform import to_typed_events
from nightgate.models.anomalies import unusual_claims
from nightgate.models.denial import DENIAL_MODEL
from nightgate.models.incurred import INCURRED_MODEL
from nightgate.models.training import train_and_save
from nightgate.session import create_scratch_path
from nightgate.sources.tables import read_table

TEST_START_DATE = date(2026, 1, 29)


def denial_model(
    spark: SparkSession, tables_dir: str, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Train on claims with a liability decision, save the model, and predict every claim's denial probability."""
    snapshot = read_table(spark, tables_dir, "raw_snapshot")
    return train_and_save(
        DENIAL_MODEL, snapshot, test_from, create_scratch_path(spark, "denial_model")
    )


def incurred_model(
    spark: SparkSession, tables_dir: str, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Train on settled claims, save the model, and predict every claim's final cost."""
    snapshot = read_table(spark, tables_dir, "raw_snapshot")
    return train_and_save(
        INCURRED_MODEL,
        snapshot,
        test_from,
        create_scratch_path(spark, "incurred_model"),
    )


def claim_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the anomaly model on valid claim rows and their state changes, and rank the claims by anomaly score."""
    events = to_typed_events(read_table(spark, tables_dir, "raw_events"))
    return unusual_claims(read_table(spark, tables_dir, "raw_snapshot"), events)
