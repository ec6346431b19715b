"""Promote snapshot batches into the curated table, which holds one current row per claim.

Multiple dates are merged in one write, with the same result as merging them one by one in
ascending order. IDs are matched exactly. There is no recency check: replaying an old date reverts
its claims to that date. Null IDs never match, so each date that contains any adds one row.

Merges are append-only; see `sources.merged_table`.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    isnull,
    struct,
    when,
)

from nightgate.evidence.audit import Run
from nightgate.functions.values import is_one_of
from nightgate.operators.keyed import latest_per_key, latest_with_count
from nightgate.schemas import CURATED_CLAIMS, FILE_LINEAGE, LOAD_ORDER
from nightgate.sources.merged_table import MergedTable
from nightgate.sources.stored_table import Receipts

log = logging.getLogger(__name__)

COLUMNS_WITH_LINEAGE = [*CURATED_CLAIMS.names, *FILE_LINEAGE.names]
_MERGE_KEY = ["claim_id", "_without_id"]
_MERGE_ORDER = ["batch_date", *LOAD_ORDER]


def collect_batch_dates(df: DataFrame) -> list[date]:
    """Return the distinct non-null batch dates, ascending. Safe to collect, as there is at most one row per day."""
    return sorted(
        row.batch_date for row in df.select("batch_date").distinct().dropna().collect()
    )


def filter_by_batch_dates(df: DataFrame, dates: Collection[date]) -> DataFrame:
    """Return the rows whose `batch_date` is in `dates`, regardless of source file."""
    return df.filter(is_one_of("batch_date", dates))


def last_loaded_rows(snapshot: DataFrame) -> DataFrame:
    """Deduplicate each batch to the last loaded row per claim, with the original row count in `copies`."""
    dated_df = snapshot.filter(isnotnull("batch_date")).select(*COLUMNS_WITH_LINEAGE)
    return latest_with_count(
        dated_df, ["batch_date", "claim_id"], LOAD_ORDER, count_as="copies"
    )


def final_rows(snapshot: DataFrame) -> DataFrame:
    """Return the latest row per merge key across all dates in `snapshot`."""
    return latest_per_key(_add_merge_key(snapshot), _MERGE_KEY, _MERGE_ORDER).select(
        *CURATED_CLAIMS.names
    )


def merge_batches(
    table: MergedTable, snapshot: DataFrame, receipts: Receipts | None = None
) -> DataFrame:
    """Upsert every date in `snapshot` into `table` and return the rows written. Nothing is deleted."""
    return table.merge(final_rows(snapshot), receipts)


def merge_dates(
    table: MergedTable, snapshot: DataFrame, dates: Collection[date]
) -> DataFrame:
    """Merge the given `dates` from `snapshot` outside any run, and mark them as promoted."""
    return merge_batches(
        table,
        filter_by_batch_dates(snapshot, dates),
        {f"{batch_date} merge_{batch_date}": True for batch_date in dates},
    )


def count_rows_per_date(curated_df: DataFrame) -> DataFrame:
    """Count curated claims by the batch date that last updated them."""
    return curated_df.groupBy("batch_date").agg(count("*").alias("curated_rows"))


def promote_dates(
    table: MergedTable, snapshot: DataFrame, dates: Collection[date]
) -> dict[date, int]:
    """Merge `dates` from `snapshot` without running controls, and return the resulting curated row count per date."""
    merge_dates(table, snapshot, dates)
    counts = _collect_counts_by_date(table.read(), dates)
    log.info(
        "Promoted %s",
        ", ".join(
            f"{batch_date}: {row_count} rows"
            for batch_date, row_count in counts.items()
        ),
    )
    return counts


def promote_runs(
    table: MergedTable, snapshot: DataFrame, runs: Sequence[Run]
) -> dict[Run, int]:
    """Merge the batches for `runs`, skipping any already committed before an interruption.

    Returns the curated row count for each run's date as of its own merge, before later dates superseded any rows.
    The counts come from each claim's batch dates, which are aggregated in the merge's single shuffle.
    """
    if pending_runs := [run for run in runs if not is_promoted(table, run)]:
        dates = [run.batch_date for run in pending_runs]
        staged_merge = table.stage_merge(
            _get_latest_rows_with_dates(filter_by_batch_dates(snapshot, dates))
        )
        counts = _collect_counts_by_date(
            _get_post_merge_batch_dates(table, staged_merge.read(), dates), dates
        )
        table.publish(
            [staged_merge],
            {
                _format_commit_marker(run): counts[run.batch_date]
                for run in pending_runs
            },
        )
    commit_markers = table.receipts
    return {run: commit_markers[_format_commit_marker(run)] for run in runs}


def is_promoted(table: MergedTable, run: Run) -> bool:
    return _format_commit_marker(run) in table.receipts


def get_promoted_dates(table: MergedTable) -> set[date]:
    """Return the dates that have been merged into the table and not rolled back."""
    return {_parse_marker_date(marker) for marker in table.receipts}


def build_rollback_markers(table: MergedTable, dates: Collection[date]) -> Receipts:
    """Build the commit marker updates that unmark `dates` as promoted. Each marker name is a date and a run ID."""
    return dict.fromkeys(
        marker for marker in table.receipts if _parse_marker_date(marker) in dates
    )


def _add_merge_key(snapshot: DataFrame) -> DataFrame:
    dated_df = snapshot.filter(isnotnull("batch_date"))
    return dated_df.select(
        *COLUMNS_WITH_LINEAGE,
        when(isnull("claim_id"), col("batch_date")).alias("_without_id"),
    )


def _get_latest_rows_with_dates(snapshot: DataFrame) -> DataFrame:
    """Return the same rows as `final_rows`, plus `carried_on`: the batch dates that contained each key."""
    latest_row = F.max(
        struct(*dict.fromkeys([*_MERGE_ORDER, *CURATED_CLAIMS.names]))
    ).alias("row")
    claims_df = (
        _add_merge_key(snapshot)
        .groupBy(*_MERGE_KEY)
        .agg(latest_row, collect_set("batch_date").alias("carried_on"))
    )
    return claims_df.select(
        *[f"row.{name}" for name in CURATED_CLAIMS.names], "carried_on"
    )


def _get_post_merge_batch_dates(
    table: MergedTable, staged_df: DataFrame, dates: Collection[date]
) -> DataFrame:
    """Return a `batch_date` per claim and batch, plus one per existing row in `dates` still current after its date's merge."""
    incoming_dates_df = staged_df.select(explode("carried_on").alias("batch_date"))
    if filter_by_batch_dates(table.versions(), dates).isEmpty():
        return incoming_dates_df
    first_dates_df = staged_df.select(
        "claim_id", array_min("carried_on").alias("first_date")
    ).hint("merge")
    existing_df = filter_by_batch_dates(table.read(), dates).join(
        first_dates_df, "claim_id", "left"
    )
    return incoming_dates_df.union(
        existing_df.filter("(first_date <= batch_date) IS NOT TRUE").select(
            "batch_date"
        )
    )


def _collect_counts_by_date(df: DataFrame, dates: Collection[date]) -> dict[date, int]:
    counts = dict(count_rows_per_date(df).collect())
    return {batch_date: counts.get(batch_date, 0) for batch_date in dates}


def _format_commit_marker(run: Run) -> str:
    return f"{run.batch_date} {run.run_id}"


def _parse_marker_date(marker: str) -> date:
    return date.fromisoformat(marker.partition(" ")[0])
