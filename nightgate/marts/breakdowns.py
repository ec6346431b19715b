"""Claim aggregates by segment and by policy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    isnotnull,
    struct,
    trim,
    upper,
    when,
)

from nightgate.curation.conform import get_current_claims
from nightgate.functions.claims import returned_to_work
from nightgate.functions.values import sum_money
from nightgate.marts.daily import claim_aggregates
from nightgate.operators.ranking import magnitude_band, rank_overall
from nightgate.schemas import AMOUNTS
from nightgate.session import materialize
from nightgate.sources.warehouse import Warehouse

OPEN_STATUSES = ("OPEN", "PENDING", "REOPENED")
_SEGMENT_COLUMNS = ("jurisdiction", "claim_type")
_RATE_NUMERATORS = {
    "denial_rate": "denied_claim_count",
    "rtw_proxy_rate": "paid_claim_count",
    "rtw_flag_rate": "flagged_count",
}


def kpis_by_segment(snapshot: DataFrame) -> DataFrame:
    """Compute KPIs by jurisdiction and claim type with subtotals, including flag-based and proxy return-to-work rates.

    The rollup runs on pre-aggregated segment totals, so claim rows are aggregated only once.
    """
    claims = get_current_claims(
        snapshot,
        [*_SEGMENT_COLUMNS, "claim_amount_incurred", "claim_status", "r_tw_flag"],
    )
    metrics = claim_aggregates() | {"flagged_count": count_if(returned_to_work())}
    segments = claims.groupBy(
        *[upper(trim(name)).alias(name) for name in _SEGMENT_COLUMNS]
    )
    segments = segments.agg(*[metric.alias(name) for name, metric in metrics.items()])
    grain = when(grouping("jurisdiction") == 1, "TOTAL").when(
        grouping("claim_type") == 1, "JURISDICTION"
    )
    totals = segments.rollup(*_SEGMENT_COLUMNS).agg(
        grain.otherwise("SEGMENT").alias("grain"),
        F.sum("claim_count").alias("claim_count"),
        sum_money("total_amount").alias("total_amount"),
        *[
            (F.sum(numerator) / F.sum("claim_count")).alias(rate)
            for rate, numerator in _RATE_NUMERATORS.items()
        ],
    )
    return totals.select(
        "grain", *_SEGMENT_COLUMNS, "claim_count", "total_amount", *_RATE_NUMERATORS
    )


def exposure_by_policy(curated: DataFrame) -> DataFrame:
    """Return claim and customer counts, total amounts, and the id of the largest claim for each policy."""
    has_amount_and_id = isnotnull("claim_amount_incurred") & isnotnull("claim_id")
    claim_sort_key = when(
        has_amount_and_id, struct(-col("claim_amount_incurred"), "claim_id")
    )
    sum_columns = dict(
        zip(("incurred_sum", "paid_sum", "reserve_sum"), AMOUNTS, strict=True)
    )
    return curated.groupBy("policy_id").agg(
        count("*").alias("claim_count"),
        count_if(col("claim_status").isin(*OPEN_STATUSES)).alias("open_claim_count"),
        count_distinct("customer_id").alias("customer_count"),
        *[sum_money(amount).alias(name) for name, amount in sum_columns.items()],
        F.min(claim_sort_key)["claim_id"].alias("largest_claim_id"),
    )


def refresh_policy_mart(warehouse: Warehouse) -> None:
    """Rebuild the policy mart from curated claims, assigning `exposure_rank` by descending incurred cost."""
    policies = materialize(
        exposure_by_policy(warehouse["curated_claims"].read()), "policies"
    )
    ranked = rank_overall(
        policies, "exposure_rank", {"incurred_sum": desc}, magnitude_band
    )
    warehouse["policy_mart"].overwrite(ranked)
