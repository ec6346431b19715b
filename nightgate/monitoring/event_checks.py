"""Consistency checks within the event feed and against the snapshots. `events` are typed RAW rows.

The feed is skewed: a clearing claim can account for a large share of all events. To avoid sending all of
a claim's events to one task, they are first aggregated by day or bucketed by minute.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    isnotnull,
    lag,
    lit,
    struct,
    when,
)

from nightgate.curation.conform import EVENT_IDENTITY, claim_states, get_current_events
from nightgate.functions.values import coalesce_to_zero
from nightgate.operators.keyed import union_all
from nightgate.operators.ranking import time_band
from nightgate.operators.sequences import join_as_of_day, with_previous
from nightgate.schemas import EVENT_KEY, MONEY_TOTAL

PAYMENT_TOLERANCE = Decimal("0.01")


def with_payments_since(
    states: DataFrame, events: DataFrame, lag_columns: Sequence[str]
) -> DataFrame:
    """Add the `previous` state and the payment count and sum over (previous date, current date] to each claim state.

    States and daily payment totals are unioned and ordered by date within each claim. The payments
    between two states are then the difference of their running totals, which avoids a range join.
    """
    payments = get_current_events(
        events.filter(col("event_type") == "PAYMENT"), ["amount_delta"]
    )
    daily_payments = payments.groupBy(
        "claim_id", col("event_ts").cast("date").alias("batch_date")
    )
    daily_payments = daily_payments.agg(
        count("*").alias("payment_count"), F.sum("amount_delta").alias("payment_sum")
    )

    claim_window = Window.partitionBy("claim_id").orderBy("batch_date")
    running_totals = {
        "payment_count": coalesce_to_zero(F.sum("payment_count").over(claim_window)),
        "payment_sum": coalesce_to_zero(F.sum("payment_sum").over(claim_window)).cast(
            MONEY_TOTAL
        ),
    }
    return (
        union_all([states.withColumn("is_state", lit(True)), daily_payments])
        .withColumns(running_totals)
        .filter("is_state")
        .withColumn(
            "previous",
            lag(struct("batch_date", *lag_columns, *running_totals)).over(claim_window),
        )
        .withColumns(
            {name: col(name) - col(f"previous.{name}") for name in running_totals}
        )
        .drop("is_state")
    )


def payment_gaps(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """Find consecutive claim snapshots where the change in paid amount doesn't match the sum of payment events."""
    paid_column = "paid_amount_to_date"
    transitions = with_payments_since(
        claim_states(snapshot, [paid_column]).filter(isnotnull(paid_column)),
        events,
        [paid_column],
    )
    paid_change = col(paid_column) - col(f"previous.{paid_column}")
    return transitions.select(
        "claim_id",
        "batch_date",
        col("previous.batch_date").alias("prev_batch_date"),
        paid_change.cast(MONEY_TOTAL).alias("paid_change"),
        "payment_count",
        col("payment_sum").cast(MONEY_TOTAL),
        (paid_change - col("payment_sum")).cast(MONEY_TOTAL).alias("gap"),
    ).filter(F.abs("gap") > PAYMENT_TOLERANCE)


def events_with_claim_state(events: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Join each event to its claim's state as of the event date. `link` marks unmatched events EARLY or ORPHAN."""
    state_columns = ["policy_id", "claim_status", "reserve_amount"]
    states = claim_states(snapshot, state_columns).withColumnRenamed(
        "batch_date", "snapshot_date"
    )
    event_keys = (
        events.groupBy(*EVENT_KEY)
        .agg(F.max("batch_date").alias("batch_date"))
        .dropna(subset=EVENT_IDENTITY)
    )
    dated_events = event_keys.select(
        *EVENT_KEY, col("event_ts").cast("date").alias("day")
    )
    joined = join_as_of_day(dated_events, states, "claim_id", "day", "snapshot_date")
    match_status = (
        when(isnotnull("snapshot_date"), "MATCHED")
        .when(col("has_states"), "EARLY")
        .otherwise("ORPHAN")
    )
    return joined.select(
        *EVENT_KEY, match_status.alias("link"), "snapshot_date", *state_columns
    )


def chain_breaks(events: DataFrame) -> DataFrame:
    """Find status changes whose `old_status` isn't the claim's previous `new_status`, which suggests missing events."""
    status_events = events.filter(col("event_type").isin("CREATED", "STATUS_CHANGE"))
    current_events = get_current_events(
        status_events, ["old_status", "new_status"]
    ).filter(isnotnull("new_status"))
    # Ordering by event type breaks timestamp ties so that CREATED comes first.
    lagged_events = with_previous(
        current_events,
        "previous",
        ["event_ts", "new_status"],
        keys=["claim_id"],
        order=["event_ts", "event_type"],
        band=time_band(col("event_ts"), minutes=1),
    )
    expected_status = col("previous.new_status")
    is_mismatch = (
        (col("event_type") == "STATUS_CHANGE")
        & expected_status.isNotNull()
        & ~expected_status.eqNullSafe(col("old_status"))
    )
    return lagged_events.filter(is_mismatch).select(
        "claim_id",
        "event_ts",
        "old_status",
        "new_status",
        col("previous.event_ts").alias("previous_ts"),
        expected_status.alias("expected_status"),
    )


def lateness_by_source(events: DataFrame) -> DataFrame:
    """Compute arrival delay metrics and count cross-batch redeliveries for each batch and source system."""
    deliveries = events.groupBy(*EVENT_IDENTITY, "source_system").count()
    first_delivery = F.min("batch_date").over(Window.partitionBy(*EVENT_KEY))
    delay = datediff("batch_date", col("event_ts").cast("date"))

    def count_where(condition: Column, name: str) -> Column:
        return coalesce_to_zero(F.sum(when(condition, col("count")))).alias(name)

    return (
        deliveries.withColumn("first_delivery", first_delivery)
        .dropna(subset=EVENT_IDENTITY)
        .groupBy("batch_date", "source_system")
        .agg(
            F.sum("count").alias("deliveries"),
            count_where(delay < 0, "early"),
            count_where(delay == 0, "on_time"),
            count_where(delay > 0, "late"),
            F.max(delay).cast("bigint").alias("max_delay_days"),
            (F.sum(delay * col("count")) / F.sum("count")).alias("mean_delay_days"),
            count_where(col("first_delivery") < col("batch_date"), "redelivered"),
        )
    )
