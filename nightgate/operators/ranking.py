"""Exact ranking without shuffling a large group or an entire table into a single partition.

A row's rank is 1 plus the number of rows that sort strictly before it, so ties share a rank.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    expr,
    floor,
    isnull,
    lit,
    log1p,
    signum,
    spark_partition_id,
)

from nightgate.functions.values import coalesce_to_zero
from nightgate.operators.keyed import lookup
from nightgate.session import materialize

# Maps column names, in order of precedence, to sort directions such as `F.desc_nulls_last`.
type SortOrder = Mapping[str, Callable[[str], Column]]

# Groups up to this size are ranked with a regular window function.
SMALL_GROUP_ROWS = 50_000


def time_band(moment: Column, minutes: int = 60) -> Column:
    """Return an order-preserving bucket index for a `timestamp_ntz`, using buckets `minutes` wide."""
    return floor(
        (moment - expr("TIMESTAMP_NTZ '1970-01-01'")).cast("bigint") / (60 * minutes)
    )


def magnitude_band(number: Column) -> Column:
    """Return an order-preserving bucket index for `number`, using logarithmic buckets about 0.4% wide."""
    return floor(signum(number) * log1p(F.abs(number.cast("double"))) * 256)


def rank_in_groups(
    rows: DataFrame,
    name: str,
    group: Sequence[str],
    order: SortOrder,
    sizes_df: DataFrame | None = None,
) -> DataFrame:
    """Add column `name` with each row's rank within its `group`, for groups of any size.

    Pass `sizes_df` (the group columns and `count`) if it is cheaper to obtain than aggregating `rows`.
    """
    window_rank = (
        F.rank()
        .over(Window.partitionBy(*group).orderBy(*_sort_keys(order)))
        .cast("bigint")
    )
    if sizes_df is None:
        sizes_df = rows.groupBy(*group).count()
    large_groups_df = sizes_df.filter(col("count") > SMALL_GROUP_ROWS).select(
        *group, lit(True).alias("_large")
    )
    if large_groups_df.isEmpty():
        return rows.withColumn(name, window_rank)
    flagged_df = lookup(rows, materialize(large_groups_df, "large_groups"), group)
    small_groups_df = flagged_df.filter(isnull("_large")).withColumn(name, window_rank)
    return small_groups_df.unionByName(
        _rank_large_groups(flagged_df.filter("_large"), name, group, order)
    ).drop("_large")


def rank_overall(
    rows: DataFrame, name: str, order: SortOrder, band: Callable[[Column], Column]
) -> DataFrame:
    """Add column `name` with each row's global rank.

    `band` buckets the first sort column and must be monotonically non-decreasing. Rows are ranked
    within their bucket, then offset by the row count of the preceding buckets. The single task that
    computes these offsets processes only one count per bucket.
    """
    first_column, first_direction = next(iter(order.items()))
    bucketed_df = rows.withColumn("_band", band(col(first_column)))
    bucket_offset = _count_preceding_rows([], [first_direction("_band")]).alias(
        "_before_band"
    )
    sizes_df = materialize(
        bucketed_df.groupBy("_band").count().select("*", bucket_offset), "bands"
    )
    ranked_df = lookup(
        rank_in_groups(bucketed_df, name, ["_band"], order, sizes_df),
        sizes_df.drop("count"),
        ["_band"],
    )
    return ranked_df.withColumn(name, col(name) + col("_before_band")).drop(
        "_band", "_before_band"
    )


def _rank_large_groups(
    rows: DataFrame, name: str, group: Sequence[str], order: SortOrder
) -> DataFrame:
    """Rank rows by range-partitioning the count of each distinct sort key and summing the preceding counts.

    Range boundaries are sampled, so the partition assignments are materialised to stay stable across task retries.
    """
    counts_df = (
        rows.groupBy(*group, *order)
        .count()
        .repartitionByRange(*group, *_sort_keys(order))
    )
    counts_df = materialize(
        counts_df.withColumn("_range", spark_partition_id()), "ties"
    )
    range_keys = [*group, "_range"]
    ranges_df = counts_df.groupBy(*range_keys).agg(F.sum("count").alias("count"))
    ranges_df = ranges_df.select(
        *range_keys,
        _count_preceding_rows(group, [asc("_range")]).alias("_before_range"),
    )
    offsets_df = lookup(
        counts_df.withColumn(
            "_before_tie", _count_preceding_rows(range_keys, _sort_keys(order))
        ),
        ranges_df,
        range_keys,
    )
    rank = (col("_before_range") + col("_before_tie") + 1).alias(name)
    return lookup(rows, offsets_df.select(*group, *order, rank), [*group, *order])


def _sort_keys(order: SortOrder) -> list[Column]:
    return [direction(column) for column, direction in order.items()]


def _count_preceding_rows(group: Sequence[str], sort_keys: Sequence[Column]) -> Column:
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce_to_zero(F.sum("count").over(preceding_window))
