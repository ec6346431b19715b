"""Readers for a directory of exported tables, each stored as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightgate import schemas

_CURRENT_SCHEMAS = {
    "raw_snapshot": schemas.RAW_SNAPSHOT,
    "raw_events": schemas.RAW_EVENTS,
    "curated_claims": schemas.CURATED_CLAIMS,
    "daily_mart": schemas.DAILY_MART,
    "control_register": schemas.CONTROL_REGISTER,
    "run_audit": schemas.RUN_AUDIT,
    "control_result": schemas.CONTROL_RESULT,
    "control_exceptions": schemas.CONTROL_EXCEPTIONS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{str(tables_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table that is known to use the current schema."""
    return spark.read.schema(_CURRENT_SCHEMAS[name]).parquet(
        table_path(tables_dir, name)
    )


def read_table_infer_schema(
    spark: SparkSession, tables_dir: str, name: str
) -> DataFrame:
    """Read a table, inferring the schema from its Parquet files."""
    return spark.read.parquet(table_path(tables_dir, name))
