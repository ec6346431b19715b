"""Per-batch data profiling to detect drift that the validation rules do not cover."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    extract,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    inline,
    isnotnull,
    isnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lag,
    lit,
    minute,
    struct,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from nightgate.functions.values import coalesce_to_zero, string_array_literal
from nightgate.schemas import AMOUNTS, BIGINT, DATE, MONEY, SNAPSHOT_FIELDS, TIME
from nightgate.sources.merged_table import MergedTable

ID_COLUMNS = ("claim_id", "policy_id", "customer_id")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# A KLL sketch of this size is within 0.02% of the true rank with 99% confidence.
_QUANTILE_SKETCH_SIZE = 16384

_PROFILE_KEY = ["batch_date", "column_name"]


def _to_cents(amount: Column) -> Column:
    return (amount * 100).cast("bigint")


# Distinct values of these types map to distinct integers, which are cheaper to group by than strings.
_INTEGER_CONVERTERS = {
    BIGINT: lambda value: value,
    DATE: unix_date,
    MONEY: _to_cents,
    TIME: lambda value: unix_date(value.cast("date")).cast("bigint") * 86_400_000_000
    + (hour(value).cast("bigint") * 60 + minute(value)) * 60_000_000
    + (extract(lit("second"), value) * 1_000_000).cast("bigint"),
}


def _field_value_struct(position: int, field: StructField) -> Column:
    to_integer = _INTEGER_CONVERTERS.get(field.dataType)
    number, text = (
        (to_integer(col(field.name)), lit(None))
        if to_integer
        else (lit(None), col(field.name))
    )
    return struct(lit(position), number, text).cast(
        "struct<position int, number bigint, text string>"
    )


def field_profiles(
    snapshot: DataFrame, fields: Sequence[StructField] = SNAPSHOT_FIELDS[1:]
) -> DataFrame:
    """Compute row, null and exact distinct counts per batch and field, with the previous row count and null rate."""
    field_values = inline(
        array(
            *[
                _field_value_struct(position, field)
                for position, field in enumerate(fields)
            ]
        )
    )
    values_df = snapshot.filter(isnotnull("batch_date")).select(
        "batch_date", field_values
    )
    is_null = isnull("number") & isnull("text")
    profiles_df = (
        values_df.groupBy(*values_df.columns)
        .count()
        .groupBy(
            "batch_date",
            string_array_literal(field.name for field in fields)[col("position")].alias(
                "column_name"
            ),
        )
        .agg(
            F.sum("count").alias("row_count"),
            coalesce_to_zero(F.sum(when(is_null, col("count")))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
        )
        .withColumn("null_rate", col("null_count") / col("row_count"))
    )
    window = Window.partitionBy("column_name").orderBy("batch_date")
    return profiles_df.withColumns(
        {f"prev_{name}": lag(name).over(window) for name in ("row_count", "null_rate")}
    )


def _unpivot_columns(snapshot: DataFrame, columns: Sequence[str]) -> DataFrame:
    return snapshot.filter(isnotnull("batch_date")).unpivot(
        "batch_date", list(columns), "column_name", "value"
    )


def store_distinct_sketches(
    table: MergedTable, batches: DataFrame, columns: Sequence[str] = ID_COLUMNS
) -> None:
    """Upsert HyperLogLog sketches of complete batches, replacing existing sketches for the same dates.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    sketch = hll_sketch_agg(
        when(isnotnull("value"), xxhash64("value")), _DISTINCT_SKETCH_BITS
    )
    grouped = _unpivot_columns(batches, columns).groupBy(*_PROFILE_KEY)
    table.merge(
        grouped.agg(count("value").alias("value_count"), sketch.alias("sketch"))
    )


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate per-batch and cumulative distinct counts using only the stored sketches."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("column_name").orderBy("batch_date")
    )
    return sketches.select(
        *_PROFILE_KEY,
        "value_count",
        hll_sketch_estimate("sketch").alias("distinct_in_batch"),
        hll_sketch_estimate(cumulative_sketch).alias("distinct_to_date"),
    )


def amount_quantiles(
    snapshot: DataFrame, columns: Sequence[str] = AMOUNTS
) -> DataFrame:
    """Compute the exact min and max and the approximate quantiles per batch and amount column.

    The sketch stores integer cents, so each estimate is a value present in the data. `percentile_approx`
    uses doubles, which cannot represent all 18 digits of precision.
    """
    summaries = _unpivot_columns(snapshot, columns).groupBy(*_PROFILE_KEY)
    summaries = summaries.agg(
        count("value").alias("value_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        kll_sketch_agg_bigint(_to_cents(col("value")), _QUANTILE_SKETCH_SIZE).alias(
            "sketch"
        ),
    )

    def estimate_quantile(probability: float) -> Column:
        cents = kll_sketch_get_quantile_bigint("sketch", lit(probability))
        return when(col("value_count") > 0, cents.cast("decimal(20,0)") / 100).cast(
            MONEY
        )

    estimates = [
        estimate_quantile(probability).alias(name)
        for name, probability in QUANTILES.items()
    ]
    return summaries.select(
        *_PROFILE_KEY, "value_count", "min_value", *estimates, "max_value"
    )
