"""Pipeline runs and their audit trail: one record per run, STARTED until it is closed as PASSED or FAILED."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat, greatest, lit, when

from nightgate.functions.file_names import NIGHTLY_DATASETS, format_nightly_name
from nightgate.functions.values import (
    is_one_of,
    map_values_by_key,
    coalesce_to_zero,
    timestamp_literal,
)
from nightgate.operators.keyed import latest_per_key
from nightgate.schemas import DATE, PROMOTION_HISTORY, RUN_AUDIT, TEXT, layout
from nightgate.session import create_local_df, utc_now
from nightgate.sources.stored_table import StoredTable
from nightgate.sources.warehouse import RUN_MONTH_PATTERN, Warehouse

# Each batch is scheduled at this time on the day after its batch date.
SCHEDULED_TIME = time(2, 15)

# The `dataset_name` values written to the audit and promotion history tables.
AUDITED_DATASET = "claims_snapshot_events"
PROMOTED_DATASET = "CLAIMS_SNAPSHOT"


@dataclass(frozen=True, order=True)
class Run:
    """A single attempt to process a batch. Its start time is also the load timestamp of the rows it loads.

    `is_resumed` marks a run restored from the audit table, which may have written some of its evidence already.
    """

    batch_date: date
    run_id: str
    started_at: datetime
    prev_batch_date: date | None = field(default=None, compare=False)
    is_resumed: bool = field(default=False, compare=False)

    @property
    def previous_date(self) -> date:
        """The batch date that controls compare against: `prev_batch_date`, defaulting to the previous day."""
        return self.prev_batch_date or self.batch_date - timedelta(days=1)

    @classmethod
    def starting(cls, batch_date: date, started_at: datetime) -> Run:
        return cls(batch_date, f"run_{batch_date}_{started_at:%H%M%S}", started_at)

    @classmethod
    def scheduled(cls, batch_date: date) -> Run:
        return cls.starting(batch_date, scheduled_start(batch_date))


def scheduled_start(batch_date: date) -> datetime:
    return datetime.combine(batch_date + timedelta(days=1), SCHEDULED_TIME)


def scheduled_run_id() -> Column:
    """Build the scheduled run ID from each row's `batch_date`."""
    return concat(
        lit("run_"), col("batch_date").cast("string"), lit(f"_{SCHEDULED_TIME:%H%M%S}")
    )


def build_runs_df(spark: SparkSession, runs: Iterable[Run]) -> DataFrame:
    return create_local_df(spark, map(vars, runs), layout(run_id=TEXT, batch_date=DATE))


def build_run_filter(runs: Iterable[Run]) -> Column:
    """Build a `run_id` predicate that can be pushed down to an evidence table scan."""
    return is_one_of("run_id", {run.run_id for run in runs})


def read_run_evidence(table: StoredTable, runs: Iterable[Run]) -> DataFrame:
    """Read the evidence rows for `runs`, scanning only the month partitions derived from their IDs."""
    runs = list(runs)
    months = {
        match and match[0]
        for match in (re.search(RUN_MONTH_PATTERN, run.run_id) for run in runs)
    }
    return table.read(run_month=months).filter(build_run_filter(runs))


def truncate_to_months(dates: Iterable[date]) -> set[date]:
    return {day.replace(day=1) for day in dates}


def with_run_ids(df: DataFrame, runs: Iterable[Run]) -> DataFrame:
    """Filter `df` to the batch dates of `runs` and add `run_id`. Assumes at most one run per date."""
    return df.join(broadcast(build_runs_df(df.sparkSession, runs)), "batch_date")


def append_idempotently(
    table: StoredTable, df: DataFrame, runs: Iterable[Run], per: Sequence[str]
) -> DataFrame:
    """Append evidence for `runs`, skipping rows a resumed run already wrote, and return the rows as stored.

    `per` lists the key columns of a group that a run writes atomically, such as all rows for one control or file.
    These groups are few but may be very large, so the existing keys are broadcast to avoid shuffling `df`.
    """
    if (resumed_runs := [run for run in runs if run.is_resumed]) and table.locations():
        existing_keys = (
            read_run_evidence(table, resumed_runs).select("run_id", *per).distinct()
        )
        df = df.join(broadcast(existing_keys), existing_keys.columns, "left_anti")
    return table.append(df)


def latest_runs(audit: DataFrame) -> DataFrame:
    """Return the audit row of the most recently started run for each batch date, regardless of status."""
    order_by = ["start_ts", "run_id", "end_ts", "status", "record_count"]
    return latest_per_key(
        audit.select("batch_date", *order_by), ["batch_date"], order_by
    )


def collect_latest_statuses(audit: DataFrame) -> dict[Run, str | None]:
    """Collect the statuses of `latest_runs` in date order for job planning. Returns at most one entry per date."""
    rows = sorted(latest_runs(audit).collect(), key=lambda row: row.batch_date)
    return {
        Run(row.batch_date, row.run_id, row.start_ts, is_resumed=True): row.status
        for row in rows
    }


def get_audited_dates(audit: DataFrame) -> DataFrame:
    """Return the latest audited `batch_date` for each `run_id`."""
    return audit.groupBy("run_id").agg(F.max("batch_date").alias("batch_date"))


def open_runs(warehouse: Warehouse, runs: Sequence[Run]) -> None:
    """Record `runs` as STARTED, skipping resumed runs because they already have an audit record."""
    records = [
        {
            **vars(run),
            "dataset_name": AUDITED_DATASET,
            "file_name": ",".join(
                format_nightly_name(dataset, run.batch_date)
                for dataset in NIGHTLY_DATASETS
            ),
            "start_ts": run.started_at,
            "status": "STARTED",
            "record_count": 0,
            "created_at": max(utc_now(), run.started_at),
        }
        for run in runs
        if not run.is_resumed
    ]
    if records:
        warehouse["run_audit"].append(
            create_local_df(warehouse.spark, records, RUN_AUDIT).coalesce(1)
        )


def close_runs(
    warehouse: Warehouse, runs: Sequence[Run], promoted_counts: Mapping[Run, int]
) -> None:
    """Mark runs in `promoted_counts` as PASSED, with a row count and history entry, and the other `runs` as FAILED.

    The audit record is updated last, so a run interrupted at any earlier step still appears unfinished.
    Only the month partitions of `runs` are rewritten, which also compacts their files.
    """
    table, now = warehouse["run_audit"], utc_now()
    if promoted_counts:
        entries = _build_history_entries(
            warehouse.spark, {run.run_id for run in promoted_counts}, "PROMOTED", now
        )
        append_idempotently(
            warehouse["promotion_history"], entries, promoted_counts, per=["status"]
        )

    key_expr = "concat(batch_date, ' ', run_id)"
    should_close = (col("status") == "STARTED") & is_one_of(
        key_expr, [f"{run.batch_date} {run.run_id}" for run in runs]
    )
    record_count = map_values_by_key(
        key_expr,
        {
            f"{run.batch_date} {run.run_id}": count
            for run, count in promoted_counts.items()
        },
    )
    status = when(record_count.isNull(), "FAILED").otherwise("PASSED")
    final_values = {
        "status": status,
        "record_count": coalesce_to_zero(record_count),
        "end_ts": greatest(timestamp_literal(now), "start_ts"),
    }
    months = truncate_to_months(run.batch_date for run in runs)
    updates = {
        name: when(should_close, value).otherwise(col(name))
        for name, value in final_values.items()
    }
    table.publish(
        [table.stage(table.read(batch_month=months).withColumns(updates))],
        batch_month=months,
    )


def record_rollbacks(warehouse: Warehouse, run_ids: Iterable[str]) -> None:
    """Add a WITHDRAWN promotion history entry for each run that does not already have one."""
    entries = _build_history_entries(warehouse.spark, run_ids, "WITHDRAWN", utc_now())
    warehouse["promotion_history"].append_new(entries, ["run_id", "status"])


def record_promotions(warehouse: Warehouse, audit: DataFrame) -> None:
    """Add a promotion history entry for each passed run in `audit` that does not already have one."""
    passed_runs = (
        audit.filter(col("status") == "PASSED")
        .groupBy("run_id")
        .agg(F.max("end_ts").alias("promoted_ts"))
    )
    entries = passed_runs.withColumns(
        {"dataset_name": lit(PROMOTED_DATASET), "status": lit("PROMOTED")}
    )
    warehouse["promotion_history"].append_new(entries, ["run_id"])


def _build_history_entries(
    spark: SparkSession, run_ids: Iterable[str], status: str, timestamp: datetime
) -> DataFrame:
    common_fields = {
        "dataset_name": PROMOTED_DATASET,
        "promoted_ts": timestamp,
        "status": status,
    }
    return create_local_df(
        spark,
        [{"run_id": run_id, **common_fields} for run_id in run_ids],
        PROMOTION_HISTORY,
    ).coalesce(1)
