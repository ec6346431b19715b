"""Column and row sensitivity classification, and extracts filtered and masked by clearance level."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    nullifzero,
    struct,
    when,
)

from nightgate.functions.values import coalesce_to_zero, string_array_literal
from nightgate.schemas import PRIVACY_CLASSES

# Sensitivity class of each identifier column.
COLUMN_CLASSES = {
    "customer_id": "MEDIUM",
    "policy_id": "LOW",
    "provider_id": "LOW",
    "claim_id": "LOW",
}

_SENSITIVITY_KEY = "sensitivity"


def tag_columns(
    df: DataFrame, classes: Mapping[str, str] = COLUMN_CLASSES
) -> DataFrame:
    """Add each sensitivity class to its column's metadata, which is preserved in Parquet files."""
    return df.select(
        *[
            (
                col(name).alias(name, metadata={_SENSITIVITY_KEY: classes[name]})
                if name in classes
                else name
            )
            for name in df.columns
        ]
    )


def get_column_classes(tagged_df: DataFrame) -> dict[str, str]:
    """Read the sensitivity class of each tagged column from the schema metadata."""
    return {
        field.name: field.metadata[_SENSITIVITY_KEY]
        for field in tagged_df.schema
        if _SENSITIVITY_KEY in field.metadata
    }


def summarize_exposure_by_class(tagged_df: DataFrame) -> DataFrame:
    """Count rows, non-null values and distinct values per classified column and row class."""
    column_structs = [
        struct(
            lit(name).alias("column_name"),
            lit(level).alias("column_class"),
            col(name).alias("value"),
        )
        for name, level in get_column_classes(tagged_df).items()
    ]
    row_class = when(
        col("pii_class").isin(*PRIVACY_CLASSES), col("pii_class")
    ).otherwise("UNKNOWN")
    group_columns = ["column_name", "row_class", "column_class"]
    value_counts_df = (
        tagged_df.select(row_class.alias("row_class"), inline(array(*column_structs)))
        .groupBy(*group_columns, "value")
        .count()
    )
    return value_counts_df.groupBy(*group_columns).agg(
        F.sum("count").alias("row_count"),
        coalesce_to_zero(F.sum(when(isnotnull("value"), col("count")))).alias(
            "value_count"
        ),
        count("value").alias("distinct_count"),
    )


def build_extracts_by_clearance(tagged_df: DataFrame) -> DataFrame:
    """Return each row once per `clearance` allowed to see it, nulling columns classified above that level.

    A row whose class is missing or unknown is treated as the most sensitive.
    """
    levels = string_array_literal(PRIVACY_CLASSES)
    min_level_position = coalesce(
        nullifzero(array_position(levels, col("pii_class"))), lit(len(PRIVACY_CLASSES))
    )
    allowed_levels = F.slice(
        levels, min_level_position.cast("int"), len(PRIVACY_CLASSES)
    )
    return tagged_df.select(
        explode(allowed_levels).alias("clearance"), "*"
    ).withColumns(
        {
            name: when(
                col("clearance").isin(*PRIVACY_CLASSES[PRIVACY_CLASSES.index(level) :]),
                col(name),
            )
            for name, level in get_column_classes(tagged_df).items()
        }
    )


def publish_extracts(claims_df: DataFrame, path: str) -> DataFrame:
    """Write extracts to a new `path`, partitioned by clearance for folder-level access control, and return them."""
    extracts_df = build_extracts_by_clearance(tag_columns(claims_df))
    extracts_df.write.parquet(path, partitionBy="clearance")
    return (
        claims_df.sparkSession.read.schema(extracts_df.schema)
        .parquet(path)
        .select(*extracts_df.columns)
    )
