"""Lag and as-of join operators for keyed time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lag,
    last,
    lead,
    lit,
    struct,
)

from nightgate.operators.keyed import lookup, union_all


def with_previous(
    df: DataFrame,
    name: str,
    lag_columns: Sequence[str],
    *,
    keys: Sequence[str],
    order: Sequence[str],
    band: Column,
) -> DataFrame:
    """Add struct column `name` with `lag_columns` from the key's previous row, or null for its first row.

    This is a skew-tolerant `lag`. `band` splits each key's rows into buckets and must be non-decreasing
    in `order`. The lag is computed within each bucket, then a second window over only the first and
    last row of each bucket fills in the values across bucket boundaries.
    """
    value = struct(*lag_columns)
    bucket_window = Window.partitionBy(*keys, "_band").orderBy(*order)
    lagged_df = df.withColumn("_band", band).withColumns(
        {
            name: lag(value).over(bucket_window),
            "_last": lead(lit(True)).over(bucket_window).isNull(),
        }
    )
    is_boundary = col(name).isNull() | col("_last")
    cross_bucket_lag = lag(value).over(Window.partitionBy(*keys).orderBy(*order))
    boundary_df = lagged_df.filter(is_boundary).withColumn(
        name, coalesce(name, cross_bucket_lag)
    )
    return (
        lagged_df.filter(~is_boundary).unionByName(boundary_df).drop("_band", "_last")
    )


def join_as_of_day(
    df: DataFrame, states_df: DataFrame, key: str, date_col: str, state_date_col: str
) -> DataFrame:
    """Join each row to its key's latest state on or before the row's date.

    Also adds `has_states`, which is true if the key has a state on any date. `states_df` must have one
    row per key and date. The distinct lookup dates are unioned with the states and forward-filled, so a
    key's window size is bounded by the number of dates and each row matches at most one state.
    """
    state_columns = [name for name in states_df.columns if name != key]
    history_df = states_df.select(
        key, col(state_date_col).alias(date_col), struct(*state_columns).alias("_state")
    )
    timeline_df = union_all(
        [history_df, df.select(key, date_col).distinct()]
    ).withColumn("_asked", isnull("_state"))
    date_window = Window.partitionBy(key).orderBy(date_col, "_asked")
    cumulative_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    filled_df = timeline_df.withColumns(
        {
            "_found": last("_state", ignorenulls=True).over(cumulative_window),
            "has_states": count("_state").over(full_window) > 0,
        }
    )
    return lookup(
        df,
        filled_df.filter("_asked").select(key, date_col, "_found.*", "has_states"),
        [key, date_col],
    )
