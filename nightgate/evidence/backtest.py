"""Backtest alternative control settings against past runs using only their stored results."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
    upper,
    when,
)

from nightgate.evidence.audit import get_audited_dates, latest_runs
from nightgate.functions.claims import has_failed


class Setting(NamedTuple):
    blocking: bool
    threshold: int


DEFAULT_SETTINGS = (
    Setting(False, 0),
    Setting(True, 0),
    Setting(True, 10),
    Setting(True, 100),
)


def find_changed_outcomes(
    audit: DataFrame,
    enriched: DataFrame,
    settings: Sequence[Setting] = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one row per control, setting and audited run where changing only that control changes the run outcome.

    `effect` is LET_THROUGH or BLOCKED. Thresholds apply only to results with a positive `fail_count`; errors and
    prechecks keep their outcome, and gates are excluded. Results are first aggregated to one row per run and control,
    so the evidence is scanned once and every setting is evaluated against the small aggregate.
    """
    control_type = coalesce("control_type", lit("sql"))
    fail_count = col("fail_count")
    threshold_applies = coalesce(
        upper("status").isin("PASS", "FAIL")
        & (fail_count > 0)
        & (control_type != "precheck"),
        lit(False),
    )
    per_control = (
        enriched.filter(control_type != "gate")
        .groupBy("run_id", "control_id")
        .agg(
            (count_if(has_failed() & col("blocking_flag")) > 0).alias("blocked"),
            (count_if(has_failed() & ~threshold_applies) > 0).alias("fails_anyway"),
            F.max(when(threshold_applies, fail_count)).alias("worst_count"),
        )
    )
    other_blocker_count = count_if("blocked").over(Window.partitionBy("run_id")) - col(
        "blocked"
    ).cast("bigint")
    candidates = per_control.withColumn("other_blocks", other_blocker_count).filter(
        "other_blocks = 0"
    )

    settings_array = array(
        *(
            struct(lit(blocking), lit(threshold))
            for blocking, threshold in set(settings)
        )
    )
    scenarios = candidates.select(
        "*",
        inline(
            settings_array.cast("array<struct<blocking: boolean, threshold: bigint>>")
        ),
    )
    would_block = expr(
        "blocking AND (fails_anyway OR (worst_count > threshold) IS TRUE)"
    )
    latest_run_ids = latest_runs(audit).select(
        "batch_date", col("run_id").alias("latest_id")
    )
    runs = get_audited_dates(audit).join(latest_run_ids, "batch_date")
    return (
        scenarios.filter(would_block != col("blocked"))
        .join(runs, "run_id")
        .select(
            *["control_id", "blocking", "threshold", "run_id", "batch_date"],
            (col("run_id") == col("latest_id")).alias("is_latest"),
            when(col("blocked"), "LET_THROUGH").otherwise("BLOCKED").alias("effect"),
        )
    )
