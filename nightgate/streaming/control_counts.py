"""Incrementally maintain the blocking control counts for each batch date as rows arrive.

The counts are additive across micro-batches. So is the duplicate count, computed as a micro-batch's
rows with a claim key minus its previously unseen keys, so duplicates are detected however far apart
they arrive. The lookup reads only the keys for the batch dates in the micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from nightgate.controls.register import NON_NEGATIVE, PRIVACY_DOMAIN
from nightgate.curation.claims import collect_batch_dates
from nightgate.functions.claims import claim_key
from nightgate.functions.values import coalesce_to_zero, pass_or_fail
from nightgate.operators.keyed import union_all
from nightgate.sources.warehouse import Warehouse
from nightgate.streaming.increments import follow, has_applied, receipt_of

_BATCH_CLAIM_KEYS = ["batch_date", "claim_key"]
_FAILURE_COUNT_COLUMNS = ["negative_rows", "bad_class_rows", "duplicate_rows"]


def follow_control_counts(
    warehouse: Warehouse, stream: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that maintains `batch_status` from RAW snapshot rows."""
    seen_keys_table = warehouse["seen_claim_keys"]
    status_table = warehouse["batch_status"]

    def process_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
        if has_applied(seen_keys_table, batch_id):
            return
        keys_df = batch_df.select(*_BATCH_CLAIM_KEYS).dropna().distinct()
        seen_keys_df = seen_keys_table.read(
            batch_date=collect_batch_dates(batch_df)
        ).hint("merge")
        staged_new_keys = seen_keys_table.stage(
            keys_df.join(seen_keys_df, _BATCH_CLAIM_KEYS, "left_anti"), rebalance=True
        )
        if not has_applied(status_table, batch_id):
            duplicate_adjustments_df = staged_new_keys.read().select(
                "batch_date", lit(-1).alias("duplicate_rows")
            )
            status_table.overwrite(
                _aggregate_batch_status(
                    union_all([status_table.read(), batch_df, duplicate_adjustments_df])
                ),
                receipt_of(batch_id),
            )
        seen_keys_table.publish([staged_new_keys], receipt_of(batch_id))

    counts_df = stream.filter(isnotnull("batch_date")).select(
        "batch_date",
        claim_key().alias("claim_key"),
        lit(1).alias("total_count"),
        expr(NON_NEGATIVE.sql_text).cast("int").alias("negative_rows"),
        expr(PRIVACY_DOMAIN.sql_text).cast("int").alias("bad_class_rows"),
        claim_key().isNotNull().cast("int").alias("duplicate_rows"),
    )
    return follow(counts_df, warehouse, "control_counts", process_micro_batch, every)


def _aggregate_batch_status(counts_df: DataFrame) -> DataFrame:
    sum_exprs = [
        coalesce_to_zero(F.sum(name)).alias(name)
        for name in ["total_count", *_FAILURE_COUNT_COLUMNS]
    ]
    return (
        counts_df.groupBy("batch_date")
        .agg(*sum_exprs)
        .withColumn("gate_status", pass_or_fail(greatest(*_FAILURE_COUNT_COLUMNS) == 0))
    )
