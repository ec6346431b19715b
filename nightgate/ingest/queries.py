"""Delivery and load reports over a directory of exported tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nightgate.curation.conform import conform_to_schema
from nightgate.ingest import deliveries
from nightgate.ingest.feeds import FEEDS, Feed
from nightgate.operators.keyed import union_all
from nightgate.sources.drop_folder import filter_nightly_files
from nightgate.sources.tables import read_table_infer_schema, read_table


def drop_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether both nightly files arrived, and which are missing, for each day of the delivery log."""
    return deliveries.check_completeness(
        read_table_infer_schema(spark, tables_dir, "drop_files")
    )


def header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether the header of each nightly file in the delivery log is complete and in load order."""
    checks_df = deliveries.check_headers(
        filter_nightly_files(read_table_infer_schema(spark, tables_dir, "drop_files"))
    )
    return checks_df.select(
        "file_name",
        "dataset",
        "has_header",
        "missing_columns",
        "passed",
        "in_load_order",
    )


def _union_dataset_reports(
    spark: SparkSession,
    tables_dir: str,
    report_fn: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    def build_feed_report(feed: Feed) -> DataFrame:
        conformed_df = conform_to_schema(
            read_table(spark, tables_dir, feed.raw_table), feed.fields
        )
        return report_fn(conformed_df, feed.dataset).select(
            lit(feed.dataset).alias("dataset"), "*"
        )

    return union_all(map(build_feed_report, FEEDS))
