"""List delivered files, check completeness, validate headers and record the manifest."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    lit,
    row_number,
    sequence,
    size,
    when,
)

from nightgate.functions.csv_text import split_fields
from nightgate.functions.file_names import NIGHTLY_DATASETS, format_nightly_name_column
from nightgate.functions.values import string_array_literal, build_conditional_array
from nightgate.ingest.feeds import FEEDS, Feed
from nightgate.sources.drop_folder import DropFolder, filter_nightly_files
from nightgate.sources.warehouse import Warehouse


def list_files(drop_folder: DropFolder) -> DataFrame:
    """List all claim files with their sizes, ranked by file name within each date."""
    file_order = (
        row_number()
        .over(Window.partitionBy("file_date").orderBy("file_name"))
        .cast("bigint")
    )
    return drop_folder.files().select(
        "file_name",
        col("file_date").alias("batch_date"),
        "dataset",
        file_order.alias("file_order"),
        "size_bytes",
    )


def check_completeness(files_df: DataFrame) -> DataFrame:
    """Check that both nightly files arrived for each day in the delivered range, using `file_name` and `arrived_at`."""
    by_date = filter_nightly_files(files_df).groupBy(
        col("file_date").alias("batch_date")
    )
    arrivals_df = by_date.pivot("dataset", list(NIGHTLY_DATASETS)).agg(
        F.max("arrived_at")
    )
    date_range_df = arrivals_df.agg(
        sequence(F.min("batch_date"), F.max("batch_date")).alias("days")
    )
    daily_df = date_range_df.select(explode("days").alias("batch_date")).join(
        arrivals_df, "batch_date", "left"
    )
    missing_files = build_conditional_array(
        (isnull(dataset), format_nightly_name_column(dataset, col("batch_date")))
        for dataset in NIGHTLY_DATASETS
    )
    is_complete = size(missing_files) == 0
    return daily_df.select(
        "batch_date",
        is_complete.alias("complete"),
        missing_files.alias("missing_files"),
        when(is_complete, greatest(*NIGHTLY_DATASETS)).alias("ready_at"),
    )


def check_headers(files_df: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Validate each nightly file's `header_line` against the feed for its `dataset`.

    `passed` means all required columns are present, in any order. `in_load_order` is stricter:
    fields are loaded by position, so a reordered header would put values in the wrong columns.
    """

    def get_feed_columns(get_names: Callable[[Feed], Sequence[str]]) -> Column:
        return coalesce(
            *[
                when(
                    col("dataset") == feed.dataset,
                    string_array_literal(get_names(feed)),
                )
                for feed in feeds
            ]
        )

    header_line = coalesce("header_line", lit(""))
    load_order = get_feed_columns(lambda feed: feed.fields.names)
    missing_columns = array_except(
        get_feed_columns(lambda feed: feed.required_headers), "header"
    )
    return files_df.withColumn("header", split_fields(header_line)).withColumns(
        {
            "has_header": header_line != "",
            "missing_columns": missing_columns,
            "passed": size(missing_columns) == 0,
            "in_load_order": F.slice("header", 1, size(load_order)) == load_order,
        }
    )


def record_manifest(warehouse: Warehouse, drop_folder: DropFolder) -> DataFrame:
    """Store the name, record count and SHA-256 of each file as proof of delivery, and return the written rows."""
    manifest_df = (
        drop_folder.record_counts()
        .coalesce(1)
        .join(broadcast(drop_folder.checksums()), "file_name")
    )
    return warehouse["file_manifest"].append(manifest_df)
