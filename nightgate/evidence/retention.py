"""Move evidence for old runs to archive tables without losing or duplicating rows.

Each move has a sequential id, and its list of runs is persisted first. Each table's rows are then written to that
id's archive partition, and only afterwards deleted from the live table, with a receipt as the commit marker.
An interrupted move is resumed at the start of the next call.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, bool_or, col, count_if, lit, when

from nightgate.evidence.audit import latest_runs
from nightgate.functions.values import timestamp_literal
from nightgate.operators.keyed import broadcast_if_small, lookup, union_all
from nightgate.session import run_concurrently
from nightgate.sources.warehouse import ARCHIVED_TABLES, Warehouse

_ACTIVITY_TIME_COLUMNS = (
    "start_ts",
    "end_ts",
    "executed_at",
    "executed_ts",
    "recorded_ts",
)


def archive_old_runs(warehouse: Warehouse, today: date, age_days: int) -> DataFrame:
    """Archive all rows of runs last active more than `age_days` before `today`, and return a row count report.

    The latest run per batch date (DECIDING) and runs with no timestamps are always retained. The report has
    one row per table and previously live run, with its `disposition`, `live_rows` and `archived_rows`.
    """
    plan = warehouse["expiring_runs"]
    table_names = [name for name in ARCHIVED_TABLES if warehouse[name].schema]
    _finish_pending_move(warehouse, table_names)
    cutoff = datetime.combine(today - timedelta(days=age_days), time())
    plan.overwrite(
        _compute_dispositions(warehouse, table_names, cutoff),
        {"move": plan.receipts.get("move", 0) + 1},
    )
    _finish_pending_move(warehouse, table_names)

    all_rows_df = union_all(
        warehouse[table]
        .read()
        .select(
            lit(name).alias("table_name"), "run_id", lit(table == name).alias("is_live")
        )
        for name in table_names
        for table in (name, f"archived_{name}")
    )
    count_exprs = count_if("is_live").alias("live_rows"), count_if(
        ~col("is_live")
    ).alias("archived_rows")
    report_df = lookup(
        all_rows_df.groupBy("table_name", "run_id").agg(*count_exprs),
        plan.read(),
        ["run_id"],
    )
    return report_df.dropna(subset="disposition").select(
        "table_name", *plan.schema.names, "live_rows", "archived_rows"
    )


def _compute_dispositions(
    warehouse: Warehouse, table_names: list[str], cutoff: datetime
) -> DataFrame:
    def select_activity_time(df: DataFrame) -> DataFrame:
        timestamp_columns = [
            name for name in _ACTIVITY_TIME_COLUMNS if name in df.columns
        ]
        return df.select("run_id", array_max(array(*timestamp_columns)).alias("at"))

    latest_df = latest_runs(warehouse["run_audit"].read()).select(
        "run_id", lit(True).alias("decides")
    )
    by_run = union_all(
        [
            *(select_activity_time(warehouse[name].read()) for name in table_names),
            latest_df,
        ]
    ).groupBy("run_id")
    disposition = when(bool_or("decides"), "DECIDING").when(
        F.max("at") < timestamp_literal(cutoff), "ARCHIVED"
    )
    return by_run.agg(
        F.max("at").alias("last_activity"),
        disposition.otherwise("KEPT").alias("disposition"),
    )


def _finish_pending_move(warehouse: Warehouse, table_names: list[str]) -> None:
    plan = warehouse["expiring_runs"]
    move = plan.receipts.get("move")
    if pending := [
        name
        for name in table_names
        if move and warehouse[name].receipts.get("move") != move
    ]:
        expiring = broadcast_if_small(
            plan.read().filter("disposition = 'ARCHIVED'").select("run_id")
        )
        run_concurrently(
            warehouse.spark,
            [partial(_move_rows, warehouse, name, expiring, move) for name in pending],
        )


def _move_rows(warehouse: Warehouse, name: str, expiring: DataFrame, move: int) -> None:
    """Move the rows of expiring runs to the archive, rewriting only the affected month partitions."""
    live_table = warehouse[name]
    archive_table = warehouse[f"archived_{name}"]
    staged = archive_table.stage(
        live_table.read()
        .join(expiring, "run_id", "left_semi")
        .withColumn("move", lit(move))
    )
    archive_table.widen(staged.schema)
    archive_table.publish([staged], move=[move])
    affected_partitions = live_table.partitions_of(staged.read())
    retained_df = live_table.read(**affected_partitions).join(
        expiring, "run_id", "left_anti"
    )
    live_table.publish(
        [live_table.stage(retained_df, rebalance=True)],
        {"move": move},
        **affected_partitions,
    )
