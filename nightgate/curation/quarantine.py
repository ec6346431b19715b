"""Recover blocked batches by quarantining invalid rows and promoting the rest."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from nightgate.controls.register import NON_NEGATIVE, PRIVACY_DOMAIN
from nightgate.curation.claims import (
    COLUMNS_WITH_LINEAGE,
    collect_batch_dates,
    merge_batches,
    promote_runs,
)
from nightgate.curation.conform import to_typed_snapshot
from nightgate.evidence.audit import Run
from nightgate.functions.claims import claim_key
from nightgate.functions.values import sum_money
from nightgate.operators.keyed import latest_per_key, lookup
from nightgate.schemas import LOAD_ORDER
from nightgate.session import run_concurrently, materialize
from nightgate.sources.warehouse import Warehouse

_BATCH_CLAIM_KEY = ["batch_date", "claim_key"]


def quarantine_and_promote(
    warehouse: Warehouse, snapshot: DataFrame, runs: Sequence[Run] = ()
) -> DataFrame:
    """Quarantine rejected rows from complete batches, promote the rest, and return totals by date and disposition.

    Each batch's quarantined rows are overwritten, so reruns are idempotent. If `runs` is given (one per
    date), the promotion is recorded against those runs.
    """
    valid_df, rejected_df = split_valid_and_rejected(snapshot)
    quarantine_table = warehouse["quarantined_claims"]
    curated_table = warehouse["curated_claims"]
    promote = (
        partial(promote_runs, curated_table, valid_df, runs)
        if runs
        else partial(merge_batches, curated_table, valid_df)
    )
    staged_rejects, _ = run_concurrently(
        warehouse.spark, [partial(quarantine_table.stage, rejected_df), promote]
    )
    quarantine_table.publish(
        [staged_rejects], batch_date=staged_rejects.values("batch_date")
    )
    return _count_by_disposition(snapshot, staged_rejects.read())


def read_unquarantined_rows(warehouse: Warehouse, dates: Collection[date]) -> DataFrame:
    """Read the curated columns and lineage from RAW for `dates`, excluding quarantined rows.

    Anything derived from promoted batches must use this as its source. Only dates with quarantined rows are shuffled.
    """

    def read_batches(batch_dates: Collection[date]) -> DataFrame:
        return to_typed_snapshot(
            warehouse["raw_snapshot"].read(batch_date=batch_dates)
        ).select(*COLUMNS_WITH_LINEAGE)

    quarantine_table = warehouse["quarantined_claims"]
    quarantine_dates = (
        collect_batch_dates(quarantine_table.read(batch_date=dates))
        if quarantine_table.exists()
        else []
    )
    if not quarantine_dates:
        return read_batches(dates)
    quarantined_df = quarantine_table.read(batch_date=quarantine_dates).select(
        *COLUMNS_WITH_LINEAGE
    )
    return read_batches(set(dates) - set(quarantine_dates)).union(
        read_batches(quarantine_dates).exceptAll(quarantined_df)
    )


def split_valid_and_rejected(snapshot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `snapshot` into valid rows and rejected rows with their `disposition`.

    Invalid rows are rejected as NO_KEY, NEGATIVE_AMOUNT or BAD_CLASS. Of the rest, all but the last
    loaded row per claim and batch are rejected as DUPLICATE. Exact duplicates can only be distinguished
    by a row ID, so invalid and duplicated rows (usually few) get one and are materialized in the work folder.
    """
    rejection_reason = (
        when(isnull("batch_date") | isnull("claim_key"), "NO_KEY")
        .when(expr(NON_NEGATIVE.sql_text), "NEGATIVE_AMOUNT")
        .when(expr(PRIVACY_DOMAIN.sql_text), "BAD_CLASS")
    )
    df = snapshot.select(
        *COLUMNS_WITH_LINEAGE, claim_key().alias("claim_key")
    ).withColumn("fault", rejection_reason)
    key_counts_df = (
        df.filter(isnull("fault"))
        .groupBy(*_BATCH_CLAIM_KEY)
        .agg(count("*").alias("copies"))
    )
    df = lookup(
        df,
        materialize(key_counts_df.filter(col("copies") > 1), "repeated_claims"),
        _BATCH_CLAIM_KEY,
    )

    is_valid_and_unique = isnull("fault") & isnull("copies")
    flagged_df = materialize(
        df.filter(~is_valid_and_unique).withColumn(
            "row_id", monotonically_increasing_id()
        ),
        "doubtful",
    )
    deduplicated_df = latest_per_key(
        flagged_df.filter(isnull("fault")), _BATCH_CLAIM_KEY, LOAD_ORDER
    )
    rejected_df = flagged_df.join(
        deduplicated_df.select("row_id"), "row_id", "left_anti"
    )
    return (
        df.filter(is_valid_and_unique)
        .select(*COLUMNS_WITH_LINEAGE)
        .union(deduplicated_df.select(*COLUMNS_WITH_LINEAGE)),
        rejected_df.select(
            *COLUMNS_WITH_LINEAGE,
            coalesce("fault", lit("DUPLICATE")).alias("disposition"),
        ),
    )


def _count_by_disposition(snapshot: DataFrame, quarantined_df: DataFrame) -> DataFrame:
    """Total rows and incurred amounts by date and disposition. PROMOTED is all rows minus quarantined rows."""

    def to_signed_entries(df: DataFrame, disposition_expr: str, sign: int) -> DataFrame:
        amount_expr = f"{sign} * claim_amount_incurred AS incurred"
        return df.selectExpr(
            "batch_date",
            f"{disposition_expr} AS disposition",
            f"{sign} AS rows",
            amount_expr,
        )

    adjustments_df = to_signed_entries(quarantined_df, "'PROMOTED'", -1).union(
        to_signed_entries(quarantined_df, "disposition", 1)
    )
    return (
        to_signed_entries(snapshot, "'PROMOTED'", 1)
        .union(adjustments_df)
        .groupBy("batch_date", "disposition")
        .agg(
            F.sum("rows").alias("row_count"),
            sum_money("incurred").alias("incurred_sum"),
        )
        .filter(col("row_count") > 0)
    )
