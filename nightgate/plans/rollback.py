"""Roll back promoted batches that are later found to be invalid. RAW is not modified."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, when

from nightgate.curation.claims import (
    final_rows,
    get_promoted_dates,
    build_rollback_markers,
)
from nightgate.curation.quarantine import read_unquarantined_rows
from nightgate.evidence.audit import record_rollbacks
from nightgate.functions.values import is_one_of
from nightgate.marts.breakdowns import refresh_policy_mart
from nightgate.marts.daily import refresh_mart
from nightgate.operators.keyed import broadcast_if_small, latest_per_key, union_all
from nightgate.plans.derived import roll_back_derived_tables
from nightgate.schemas import CURATED_CLAIMS
from nightgate.session import create_local_df, materialize
from nightgate.sources.warehouse import Warehouse


def roll_back_dates(
    warehouse: Warehouse, dates: Collection[date], baseline_df: DataFrame | None = None
) -> DataFrame:
    """Restore the curated claims, derived tables and marts as if `dates` had never been promoted.

    A claim whose latest record came from one of these dates is RESTORED from its latest remaining promoted batch,
    falling back to `baseline_df` (the curated rows from before any RAW data was merged). If neither has the claim,
    it is REMOVED. Returns a row per affected claim with its `withdrawn_date`, `action` and resulting values.

    Dates that aren't promoted are ignored, so the rollback is idempotent and dates can be rolled back together or
    individually in any order.
    """
    curated = warehouse["curated_claims"]
    baseline_df = (
        create_local_df(warehouse.spark, [], CURATED_CLAIMS)
        if baseline_df is None
        else baseline_df
    )
    rollback_dates = get_promoted_dates(curated) & set(dates)
    remaining_dates = get_promoted_dates(curated) - set(dates)
    affected_df = materialize(
        _find_previous_states(warehouse, rollback_dates, remaining_dates, baseline_df),
        "withdrawn_claims",
    )

    if markers := build_rollback_markers(curated, rollback_dates):
        # Each date added a row for its records with a null claim_id. Baseline rows can also match, so add those back.
        is_added_null_id = isnull("claim_id") & is_one_of("batch_date", rollback_dates)
        restored_df = union_all(
            [
                curated.read()
                .filter(~is_added_null_id)
                .join(broadcast_if_small(affected_df), "claim_id", "left_anti"),
                affected_df.filter("action = 'RESTORED'"),
                baseline_df.filter(is_added_null_id),
            ]
        )
        # The dates stay marked as promoted until the final write, so a retry completes an interrupted rollback.
        roll_back_derived_tables(warehouse, rollback_dates)
        record_rollbacks(warehouse, [marker.partition(" ")[2] for marker in markers])
        curated.overwrite(restored_df.select(*CURATED_CLAIMS.names), markers)
    refresh_mart(warehouse, withdrawn=dates)
    if warehouse["policy_mart"].exists():
        refresh_policy_mart(warehouse)
    return affected_df


def _find_previous_states(
    warehouse: Warehouse,
    rollback_dates: set[date],
    remaining_dates: set[date],
    baseline_df: DataFrame,
) -> DataFrame:
    by_claim = (
        read_unquarantined_rows(warehouse, rollback_dates)
        .filter(isnotnull("claim_id"))
        .groupBy("claim_id")
    )
    claims_df = materialize(
        by_claim.agg(F.max("batch_date").alias("withdrawn_date")), "carried_claims"
    )
    claim_ids_df = broadcast_if_small(claims_df.select("claim_id"))
    source_dfs = read_unquarantined_rows(warehouse, remaining_dates), baseline_df
    raw_matches_df, baseline_matches_df = (
        df.join(claim_ids_df, "claim_id", "left_semi") for df in source_dfs
    )
    raw_candidates_df = final_rows(raw_matches_df).withColumn(
        "raw_date", col("batch_date")
    )
    fallback_df = latest_per_key(
        union_all([raw_candidates_df, baseline_matches_df]), ["claim_id"], ["raw_date"]
    )

    affected_df = claims_df.join(fallback_df, "claim_id", "left").filter(
        "(raw_date > withdrawn_date) IS NOT TRUE"
    )
    action = when(isnull("batch_date"), "REMOVED").otherwise("RESTORED").alias("action")
    return affected_df.select(
        "claim_id", "withdrawn_date", action, *CURATED_CLAIMS.names[1:]
    )
