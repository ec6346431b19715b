"""Row-level and uniqueness checks, evaluated for any number of batches in one scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    format_string,
    inline,
    isnotnull,
    lit,
    sha2,
    struct,
    when,
)

from nightgate.controls.register import Control
from nightgate.functions.values import coalesce_to_zero, pass_or_fail
from nightgate.operators.keyed import union_all


def check_batches(
    df: DataFrame,
    controls: Sequence[Control] | Mapping[int, Control],
    dates: DataFrame | None = None,
    undated: bool = False,
) -> DataFrame:
    """Return one result per `batch_date` and control. If `controls` is a mapping, its keys set `run_order`.

    An empty batch has no rows to group, so it could never fail. Pass `dates`, any DataFrame with a
    `batch_date` column, to evaluate those batches even when empty. Rows with a null date are
    ignored unless `undated` is set, which treats them as one batch.

    Row-level rules only need a partial aggregation per date. A uniqueness check adds one shuffle
    on its key, and rule violations are counted in the same aggregation.
    """
    controls_by_order = dict(
        controls if isinstance(controls, Mapping) else enumerate(controls, start=1)
    )
    unique_key_orders = [
        order
        for order, control in controls_by_order.items()
        if control.control_type == "unique_key"
    ]
    extra_scans = [
        {order: controls_by_order.pop(order)} for order in unique_key_orders[1:]
    ]
    if not undated:
        df = df.filter(isnotnull("batch_date"))
    return union_all(
        _check_in_one_scan(df, scan, dates)
        for scan in [controls_by_order, *extra_scans]
    )


def check_datasets(
    datasets: Mapping[str, DataFrame], controls: Sequence[Control], dates: DataFrame
) -> DataFrame:
    """Run `check_batches` on each dataset, numbering the controls in the order given."""
    numbered_controls = list(enumerate(controls, start=1))
    return union_all(
        check_batches(
            datasets[dataset],
            {
                order: control
                for order, control in numbered_controls
                if control.dataset == dataset
            },
            dates,
        )
        for dataset in dict.fromkeys(control.dataset for control in controls)
    )


def repeated_keys(df: DataFrame, control: Control) -> DataFrame:
    """Return each `key` that is duplicated within a batch, with its `row_count`."""
    keys_df = df.select("batch_date", expr(control.sql_text).alias("key")).dropna()
    duplicates_df = (
        keys_df.groupBy("batch_date", "key")
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") > 1)
    )
    return duplicates_df.withColumns(
        {"key": col("key").cast("string"), "control_id": lit(control.control_id)}
    )


def check_precomputed_duplicates(
    df: DataFrame, control: Control, duplicates_df: DataFrame, dates: DataFrame
) -> DataFrame:
    """Evaluate a uniqueness check from precomputed `repeated_keys` output to avoid a second shuffle on the key."""
    row_counts_df = df.filter(isnotnull("batch_date")).selectExpr(
        "batch_date", "1 AS rows"
    )
    duplicate_counts_df = duplicates_df.selectExpr(
        "batch_date", "row_count - 1 AS surplus", "1 AS repeated_keys"
    )
    return _aggregate_results(
        union_all([row_counts_df, duplicate_counts_df]), {1: control}, dates
    )


def _check_in_one_scan(
    df: DataFrame, controls: Mapping[int, Control], dates: DataFrame | None
) -> DataFrame:
    """Evaluate any number of row-level rules and at most one uniqueness check in a single scan."""
    failure_conditions, key = {}, None
    for order, control in controls.items():
        if control.control_type == "unique_key":
            key = expr(control.sql_text)
        else:
            failure_conditions[f"failed_{order}"] = expr(control.sql_text)

    if key is None:
        failure_flags = [
            when(condition, 1).alias(name)
            for name, condition in failure_conditions.items()
        ]
        counts_df = df.select("batch_date", lit(1).alias("rows"), *failure_flags)
    else:
        failure_counts = [
            count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ]
        key_counts_df = df.groupBy("batch_date", key.alias("key")).agg(
            count("*").alias("rows"), *failure_counts
        )
        is_duplicate = isnotnull("key") & (col("rows") > 1)
        duplicate_metrics = {
            "surplus": when(is_duplicate, col("rows") - 1),
            "repeated_keys": when(is_duplicate, 1),
        }
        counts_df = key_counts_df.withColumns(duplicate_metrics).drop("key")
    return _aggregate_results(counts_df, controls, dates)


def _aggregate_results(
    counts_df: DataFrame, controls: Mapping[int, Control], dates: DataFrame | None
) -> DataFrame:
    """Sum `counts_df` (`batch_date` followed by count columns) by date and build each control's result."""
    if dates is not None:
        counts_df = union_all([counts_df, dates.select("batch_date").dropna()])
    totals_df = counts_df.groupBy("batch_date").agg(
        *[coalesce_to_zero(F.sum(name)).alias(name) for name in counts_df.columns[1:]]
    )
    return totals_df.select(
        "batch_date",
        inline(
            array(
                *[
                    _build_result_struct(order, control)
                    for order, control in controls.items()
                ]
            )
        ),
    )


def _build_result_struct(order: int, control: Control) -> Column:
    if control.control_type == "unique_key":
        fail_count = col("surplus")
        variance = col("repeated_keys")
        details = format_string(
            "%d keys repeat, in %d surplus rows", variance, fail_count
        )
    else:
        fail_count = col(f"failed_{order}")
        variance = lit(None)
        details = format_string("%d of %d rows break the rule", fail_count, "rows")
    min_rows = 1 if control.settings.get("require_rows") else 0
    return struct(
        lit(order).alias("run_order"),
        lit(control.control_id).alias("control_id"),
        lit(control.severity).alias("severity"),
        lit(control.blocking).alias("blocking_flag"),
        pass_or_fail(
            (col("rows") >= min_rows) & (fail_count <= control.threshold)
        ).alias("status"),
        col("rows").alias("total_count"),
        fail_count.alias("fail_count"),
        variance.cast("double").alias("variance"),
        details.alias("details"),
        sha2(lit(control.sql_text), 256).alias("executed_sql_hash"),
    )
