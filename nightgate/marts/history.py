"""Point-in-time history of the daily mart, reconstructed without replaying the nightly batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    desc_nulls_first,
    explode,
    isnotnull,
    isnull,
    last,
    lead,
    when,
)

from nightgate.marts.daily import claim_aggregates
from nightgate.operators.keyed import latest_per_key, union_all
from nightgate.schemas import LOAD_ORDER, MONEY


def mart_after_each_night(snapshot: DataFrame) -> DataFrame:
    """Return one row per `as_of_date` and `batch_date` up to it, assuming every batch was promoted in order.

    A claim counts towards a batch date until a later batch supersedes it. Claims are aggregated
    once into cohorts by (batch date, superseded date), so a batch date's metrics are the sum of its
    cohorts still active on `as_of_date`. The remaining work scales only with the number of dates.
    A batch date with no active claims is flagged `stale` and its metrics are forward-filled.
    """
    metrics = claim_aggregates()
    dated_rows = snapshot.filter(isnotnull("batch_date"))
    claims = dated_rows.select(
        "claim_id", "batch_date", "claim_amount_incurred", "claim_status", *LOAD_ORDER
    )
    next_date = lead("batch_date").over(
        Window.partitionBy("claim_id").orderBy("batch_date")
    )
    cohorts = (
        latest_per_key(claims, ["claim_id", "batch_date"], LOAD_ORDER)
        .withColumn("as_of_date", when(isnotnull("claim_id"), next_date))
        .groupBy("batch_date", "as_of_date")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )

    as_of_dates = collect_list("batch_date").over(Window.orderBy(desc("batch_date")))
    date_spine = (
        dated_rows.select("batch_date").distinct().withColumn("nights", as_of_dates)
    )
    dense_cohorts = (
        union_all(
            [
                cohorts,
                date_spine.select("batch_date", explode("nights").alias("as_of_date")),
            ]
        )
        .groupBy("batch_date", "as_of_date")
        .agg(*[F.sum(name).alias(name) for name in metrics])
    )

    # The cohort that is never superseded has a null `as_of_date`, which is treated as later than any date.
    batch_window = Window.partitionBy("batch_date")
    active_cohorts_window = batch_window.orderBy(
        desc_nulls_first("as_of_date")
    ).rowsBetween(Window.unboundedPreceding, -1)
    active_totals = dense_cohorts.withColumns(
        {name: F.sum(name).over(active_cohorts_window) for name in metrics}
    )
    forward_filled = [
        last(name, ignorenulls=True)
        .over(batch_window.orderBy("as_of_date"))
        .alias(name)
        for name in metrics
    ]
    return (
        active_totals.filter(isnotnull("as_of_date"))
        .select(
            "as_of_date",
            "batch_date",
            *forward_filled,
            isnull("claim_count").alias("stale"),
        )
        .withColumn("total_amount", col("total_amount").cast(MONEY))
    )
