"""Controls that compare a monetary total with a threshold instead of counting rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from nightgate.functions.values import sum_money, pass_or_fail


@dataclass(frozen=True)
class Metric:
    """A control that sums the SQL expression `amount` per batch and passes if the total is at most `threshold`."""

    control_id: str
    severity: str
    threshold: Decimal
    amount: str


MONEY_METRICS = (
    Metric(
        "AMOUNT_GAP",
        "WARN",
        Decimal("0.01"),
        "abs(claim_amount_incurred - paid_amount_to_date - reserve_amount)",
    ),
    Metric(
        "NEGATIVE_RESERVE",
        "BLOCK",
        Decimal("0.00"),
        "CASE WHEN reserve_amount < 0 THEN -reserve_amount END",
    ),
)


def evaluate_metrics(
    snapshot: DataFrame, metrics: Sequence[Metric] = MONEY_METRICS
) -> DataFrame:
    """Return one control result per batch and metric. On failure, `fail_count` is the truncated `metric_value`."""
    metric_structs = [
        struct(
            lit(metric.control_id).alias("control_id"),
            lit(metric.severity).alias("severity"),
            lit(metric.threshold).alias("threshold"),
            sum_money(expr(metric.amount)).alias("metric_value"),
        )
        for metric in metrics
    ]
    batches = snapshot.filter(isnotnull("batch_date")).groupBy("batch_date")
    batch_metrics = batches.agg(
        count("*").alias("total_count"), array(*metric_structs).alias("measures")
    )
    passed = col("metric_value") <= col("threshold")
    return batch_metrics.select(
        "batch_date", "total_count", inline("measures")
    ).withColumns(
        {
            "status": pass_or_fail(passed),
            "fail_count": when(passed, 0).otherwise(col("metric_value").cast("bigint")),
            "blocking_flag": col("severity") == "BLOCK",
            "details": expr(
                "concat('Measured ', metric_value, ' against a threshold of ', threshold)"
            ),
        }
    )
