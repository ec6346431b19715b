"""Helpers for working with embedding columns in Spark and NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_sort,
    col,
    collect_list,
    greatest,
    posexplode,
    size,
    struct,
    when,
)

from nightgate.llm.arrays import get_column_array

TILE_BYTES = 4 << 20


def valid_vector(dim: int | None = None) -> Column:
    """Cast `embedding` to doubles; return null if it is zero, has null or non-finite values, or doesn't match `dim`."""
    vector = col("embedding").cast("array<double>")
    max_abs = greatest(array_max(vector), -array_min(vector))
    # Spark sorts NaN above infinity, and array_contains returns null instead of false if the array has nulls.
    is_valid = (
        (max_abs > 0) & (max_abs < float("inf")) & ~array_contains(vector, float("inf"))
    )
    return when(is_valid if dim is None else is_valid & (size(vector) == dim), vector)


def infer_vector_dimension(embeddings: DataFrame) -> int:
    """Return the most common dimension among valid vectors (the largest on a tie), or 1 if none are valid."""
    dim_counts = (
        embeddings.filter(valid_vector().isNotNull())
        .groupBy(size("embedding").alias("width"))
        .count()
    )
    return dim_counts.agg(F.max(struct("count", "width"))["width"]).first()[0] or 1


def to_matrix(table: pa.Table, dim: int) -> np.ndarray:
    return get_column_array(table, "vector").flatten().to_numpy().reshape(-1, dim)


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, first scaling exactly by a power of two to avoid overflow or underflow when squaring."""
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def sum_vectors_by_key(partial_sums: DataFrame) -> dict[str, np.ndarray]:
    """Sum the `sum` arrays element-wise per `key`, collecting only the totals to the driver."""
    element_sums = (
        partial_sums.select("key", posexplode("sum"))
        .groupBy("key", "pos")
        .agg(F.sum("col").alias("total"))
    )
    totals = element_sums.groupBy("key").agg(
        array_sort(collect_list(struct("pos", "total")))["total"]
    )
    return {key: np.array(total) for key, total in sorted(totals.collect())}
