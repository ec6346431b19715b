"""Policy and customer dimensions: one row per key, with its first-seen timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from nightgate.operators.keyed import broadcast_if_small
from nightgate.session import materialize
from nightgate.sources.warehouse import Warehouse

DIMENSIONS = ("policy", "customer")


def add_new_keys(warehouse: Warehouse, dimension: str, rows: DataFrame) -> DataFrame:
    """Append and return the keys in `rows` that are not yet in the dimension. Existing keys are never updated."""
    key = f"{dimension}_id"
    return warehouse[f"dim_{dimension}"].append_new(
        _aggregate_first_seen(rows, key), [key]
    )


def roll_back_keys(
    warehouse: Warehouse,
    dimension: str,
    rollback_df: DataFrame,
    remaining_df: DataFrame,
) -> None:
    """Recompute `first_seen_at` from `remaining_df` for keys first seen in `rollback_df`, dropping any with no rows left."""
    key = f"{dimension}_id"
    table = warehouse[f"dim_{dimension}"]
    load_times_df = (
        rollback_df.select(col(key).alias("seen"), "loaded_at").distinct().hint("merge")
    )
    matches_first_seen = (col(key) == col("seen")) & col("first_seen_at").eqNullSafe(
        col("loaded_at")
    )
    affected_keys_df = materialize(
        table.read().join(load_times_df, matches_first_seen, "left_semi").select(key),
        "withdrawn_keys",
    )
    if key_count := affected_keys_df.count():
        affected_keys_df = broadcast_if_small(affected_keys_df, key_count)
        recomputed_df = _aggregate_first_seen(remaining_df, key).join(
            affected_keys_df, key, "left_semi"
        )
        table.overwrite(
            table.read()
            .join(affected_keys_df, key, "left_anti")
            .unionByName(recomputed_df)
        )


def _aggregate_first_seen(rows: DataFrame, key: str) -> DataFrame:
    return (
        rows.filter(isnotnull(key))
        .groupBy(key)
        .agg(F.min("loaded_at").alias("first_seen_at"))
    )
