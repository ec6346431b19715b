"""Aggregates over deduplicated, typed events, maintained by the streaming jobs between nightly snapshots.

`aggregate_claim_totals` and `aggregate_daily_payments` compute them from a full events table. The other functions
compute the same results incrementally from change records: events with a `sign` of 1 (insert) or -1 (retraction).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from nightgate.functions.values import sum_money


def aggregate_claim_totals(events: DataFrame) -> DataFrame:
    """Return the event count, first and last event timestamps, latest status and payment total for each claim."""
    status_struct = when(
        isnotnull("new_status"), struct("event_ts", "event_type", "new_status")
    )
    return events.groupBy("claim_id").agg(
        count("*").alias("event_count"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
        F.max(status_struct)["new_status"].alias("current_status"),
        sum_money(_payment_amount()).alias("payment_sum"),
    )


def aggregate_daily_payments(payments: DataFrame) -> DataFrame:
    """Return the payment count, reversal count and payment total for each event date and currency."""
    return payments.groupBy(
        col("event_ts").cast("date").alias("event_date"), "currency"
    ).agg(
        count("*").alias("payment_count"),
        count_if(col("amount_delta") < 0).alias("reversal_count"),
        sum_money("amount_delta").alias("payment_sum"),
    )


def aggregate_claim_deltas(changes: DataFrame) -> DataFrame:
    """Aggregate `changes` into one delta per claim. Events with a `sign` of 0 restate the claim's status."""
    sign = col("sign")
    return _aggregate_by_claim(
        changes.withColumns(
            {
                "event_count": sign,
                "first_event_ts": col("event_ts"),
                "last_event_ts": col("event_ts"),
                "current_status": when(sign >= 0, col("new_status")),
                "payment_sum": sign * _payment_amount(),
                "_status_ts": col("event_ts"),
                "_status_type": col("event_type"),
                "_restates_status": sign == 0,
                "merge_no": lit(0),
            }
        )
    )


def add_up_claim_changes(merges: DataFrame) -> DataFrame:
    """Combine several `aggregate_claim_deltas` results, each tagged with its `merge_no`, into one row per claim."""
    last_restatement_no = F.max(when(col("_restates_status"), col("merge_no"))).over(
        Window.partitionBy("claim_id")
    )
    effective_status = when(
        col("merge_no") >= zeroifnull(last_restatement_no), col("current_status")
    )
    return _aggregate_by_claim(merges.withColumn("current_status", effective_status))


def apply_payment_changes(daily_totals: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply `changes` to the output of `aggregate_daily_payments`, dropping groups with no remaining payments."""
    deltas = changes.selectExpr(
        "date(event_ts) AS event_date",
        "currency",
        "sign AS payment_count",
        "if(amount_delta < 0, sign, 0) AS reversal_count",
        "sign * amount_delta AS payment_sum",
    )
    count_exprs = [
        F.sum(name).alias(name) for name in ("payment_count", "reversal_count")
    ]
    grouped = daily_totals.unionByName(deltas).groupBy("event_date", "currency")
    return grouped.agg(
        *count_exprs, sum_money("payment_sum").alias("payment_sum")
    ).filter("payment_count > 0")


def _payment_amount() -> Column:
    return when(col("event_type") == "PAYMENT", col("amount_delta"))


def _aggregate_by_claim(partial_totals: DataFrame) -> DataFrame:
    status_struct = when(
        isnotnull("current_status"),
        struct("_status_ts", "_status_type", "merge_no", "current_status"),
    )
    totals = partial_totals.groupBy("claim_id").agg(
        F.sum("event_count").alias("event_count"),
        F.min("first_event_ts").alias("first_event_ts"),
        F.max("last_event_ts").alias("last_event_ts"),
        sum_money("payment_sum").alias("payment_sum"),
        bool_or("_restates_status").alias("_restates_status"),
        F.max(status_struct).alias("status"),
    )
    return totals.select("*", "status.*").drop("status", "merge_no")
