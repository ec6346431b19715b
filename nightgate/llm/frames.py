"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    make_valid_utf8,
    shiftright,
    sqrt,
    zeroifnull,
)

from nightgate.operators.keyed import lookup

NUM_FOLDS = 5
_MIN_SPLIT_BYTES = 4 << 20
_MIN_TASK_BYTES = 512 << 10


def held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set excluded from training. Null ids are always held out."""
    return coalesce(crc32(col(id_col).cast("string")) % NUM_FOLDS == 0, lit(True))


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by an empty string and invalid UTF-8 sequences by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def repartition_small_input(docs: DataFrame) -> DataFrame:
    """Repartition `docs` if its files are too small for Spark's scan to use all cores; else return it unchanged."""
    size_bytes = int(
        str(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    return (
        docs.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * _MIN_SPLIT_BYTES
        else docs
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with the lower-cased column names of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a 64-bit hash to [0, 1), preserving order."""
    return shiftright(hash_col, 11) / 2.0**53 + 0.5


def with_prefix_sum(
    df: DataFrame,
    group_col: str,
    order_cols: list[str],
    amount: Column,
    group_size: Column,
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `amount`, partitioned by `group_col` and ordered by `order_cols`.

    The first of `order_cols` must be a 64-bit hash. A group of n rows, as given by `group_size`, is split into
    sqrt(n) hash-range buckets, so no window partition holds more than about sqrt(n) rows.
    """
    bucketed = df.withColumn(
        "range",
        floor(hash_to_unit_interval(col(order_cols[0])) * ceil(sqrt(group_size))),
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    bucket_window = (
        Window.partitionBy(group_col).orderBy("range").rowsBetween(*preceding_frame)
    )
    row_window = (
        Window.partitionBy(group_col, "range")
        .orderBy(*order_cols)
        .rowsBetween(*preceding_frame)
    )

    bucket_sums = bucketed.groupBy(group_col, "range").agg(F.sum(amount).alias("sum"))
    offsets = bucket_sums.select(
        group_col, "range", zeroifnull(F.sum("sum").over(bucket_window)).alias("base")
    )
    prefix_sum = col("base") + zeroifnull(F.sum(amount).over(row_window))
    return (
        lookup(bucketed, offsets, [group_col, "range"])
        .withColumn("before", prefix_sum)
        .drop("range", "base")
    )
