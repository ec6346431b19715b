"""Key-based deduplication and lookup joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, row_number, struct

MAX_BROADCAST_KEYS = 300_000


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, sorting by `order` descending with nulls last. Null keys form a group.

    Spark applies the one-row group limit in each task before the shuffle, so hot keys do not cause skew.
    The remaining columns act as tiebreakers, keeping the result deterministic across task retries.
    """
    window = Window.partitionBy(*keys).orderBy(
        *map(desc, _order_with_tiebreakers(order, rows, keys))
    )
    return (
        rows.withColumn("_place", row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )


def latest_with_count(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], count_as: str
) -> DataFrame:
    """Like `latest_per_key`, but add each group's row count. Partial aggregation reduces rows before the shuffle."""
    aggregated_df = rows.groupBy(*keys).agg(
        F.max(struct(*_order_with_tiebreakers(order, rows, keys))), F.count("*")
    )
    columns = [name if name in keys else f"_latest.{name}" for name in rows.columns]
    return aggregated_df.toDF(*keys, "_latest", count_as).select(*columns, count_as)


def lookup(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join `rows` to `table` on `keys` using null-safe equality. `table` must have one row per key.

    Spark broadcasts `table` if its measured size is small enough. Otherwise the null-safe condition forces
    a new shuffle of both sides, even if `table` was just aggregated by `keys`. Adaptive query execution
    requires that plan shape to split a skewed key in `rows` across multiple tasks.
    """
    prefix = "_lookup_"
    while any(
        name.lower().startswith(prefix) for name in (*rows.columns, *table.columns)
    ):
        prefix = f"_{prefix}"
    key_aliases = {key: prefix + key for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        table.withColumnsRenamed(key_aliases), join_conditions, "left"
    ).drop(*key_aliases.values())


def broadcast_if_small(keys: DataFrame, count: int | None = None) -> DataFrame:
    """Add a join hint to materialised `keys`: broadcast up to `MAX_BROADCAST_KEYS` rows, otherwise sort-merge.

    Spark greatly underestimates the in-memory size of a few columns read from compressed files.
    """
    return (
        broadcast(keys)
        if (keys.count() if count is None else count) <= MAX_BROADCAST_KEYS
        else keys.hint("merge")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _order_with_tiebreakers(
    order: Sequence[str], rows: DataFrame, keys: Sequence[str]
) -> list[str]:
    return [*order, *(name for name in rows.columns if name not in (*keys, *order))]
