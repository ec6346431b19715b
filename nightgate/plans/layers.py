"""Set up the warehouse and reset its data layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from nightgate.functions.values import coalesce_to_zero
from nightgate.marts.daily import publish_views
from nightgate.operators.keyed import union_all
from nightgate.schemas import TEXT, layout
from nightgate.session import create_local_df
from nightgate.sources.filesystem import Folder
from nightgate.sources.tables import table_path
from nightgate.sources.warehouse import ARCHIVED_TABLES, CORE_TABLES, TABLES, Warehouse

DATA_LAYERS = ("RAW", "INT", "GOLD")


def set_up_warehouse(warehouse: Warehouse, exports_dir: str | None = None) -> None:
    """Create the layers, their typed tables and the KPI views. Existing tables are left unchanged.

    A new table is initialised from `<name>.parquet` in `exports_dir`, if present, regardless of the export's schema.
    """
    exported_files = Folder(warehouse.spark, exports_dir).names() if exports_dir else []
    for name in {*CORE_TABLES, *ARCHIVED_TABLES}:
        if f"{name}.parquet" in exported_files and not warehouse[name].exists():
            warehouse[name].adopt(table_path(exports_dir, name))
    for name in CORE_TABLES:
        warehouse[name].create()
    publish_views(warehouse)


def reset_data_layers(warehouse: Warehouse) -> None:
    """Truncate all existing RAW, INT and GOLD tables, preserving the control evidence in CTRL."""
    for name, spec in TABLES.items():
        if spec.layer in DATA_LAYERS and warehouse[name].exists():
            warehouse[name].truncate()
    if warehouse["daily_mart"].exists():
        publish_views(warehouse)


def compact(warehouse: Warehouse, name: str) -> None:
    """Compact a table into fewer files. For the daily mart, also point the KPI views at its new location."""
    warehouse[name].compact()
    if name == "daily_mart":
        publish_views(warehouse)


def count_table_rows(warehouse: Warehouse, count_as: str = "row_count") -> DataFrame:
    """Return the current row count of each core table."""
    table_records = [
        {"layer": spec.layer, "table_name": name} for name, spec in CORE_TABLES.items()
    ]
    all_rows_df = union_all(
        warehouse[name].read().select(lit(name).alias("table_name"))
        for name in CORE_TABLES
    )
    counts_df = all_rows_df.groupBy("table_name").agg(count("*").alias(count_as))
    tables_df = create_local_df(
        warehouse.spark, table_records, layout(layer=TEXT, table_name=TEXT)
    )
    return tables_df.join(counts_df, "table_name", "left").select(
        "layer", "table_name", coalesce_to_zero(count_as).alias(count_as)
    )
