"""Exact near-duplicate detection for embeddings, using a tiled self-join with principal-component pruning.

Unit vectors are rotated so that the leading dimensions carry the most energy, then range-partitioned into tiles on
the first. Vectors whose first coordinates are too far apart cannot be similar, so only nearby tiles are compared.
Within a tile pair, cosine similarity is accumulated a few dimensions at a time. The remaining dimensions contribute
at most the product of their norms, so a pair is pruned as soon as its upper bound falls below the threshold.

Pruning is only effective if the data has dominant directions. On isotropic data, all tile pairs are compared and
an exact result takes time quadratic in the row count; per-task memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    zeroifnull,
)

from nightgate.llm.arrays import splitmix64_hash
from nightgate.llm.components import (
    find_connected_components,
    merge_labels,
    with_component,
    with_component_id,
)
from nightgate.llm.vectors import (
    TILE_BYTES,
    infer_vector_dimension,
    to_matrix,
    sum_vectors_by_key,
    normalise_rows,
    valid_vector,
)
from nightgate.operators.keyed import lookup
from nightgate.session import materialize, ship_library

_NUM_STAGES = 8
_ROW_BLOCK_SIZE = 512
# Switch from dense matrix products to per-pair evaluation once a block pair's candidate density drops below this.
_SPARSE_DENSITY_THRESHOLD = 1 / 256
# Absorbs float32 rounding error in the upper bounds, so that a true match is never pruned.
_BOUND_TOLERANCE = 1e-4
_JITTER = 1e-7


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.9, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each row of `embeddings`.

    Two rows match if their double-precision cosine similarity is at least `threshold`; identical vectors always do.
    `component_id` is the minimum id in the connected component, and `kept` is true if that is the row's id. A vector
    that is null, zero, of the wrong dimension, or has a null or non-finite element matches nothing. Duplicate rows
    match each other. A row with a null id is matched normally but never kept. Other columns are ignored, and empty
    input gives empty output. Tasks emit match counts and spanning stars rather than every pair in a cluster.
    """
    ship_library(embeddings.sparkSession)
    dimension = infer_vector_dimension(embeddings)
    vectors_df = embeddings.select(
        col("vec_id").cast("long"), valid_vector(dimension).alias("vector")
    )
    distinct_df = (
        vectors_df.dropna(subset="vector")
        .groupBy("vector")
        .agg(F.min("vec_id").alias("first_id"), count("*"))
    )
    nodes = distinct_df.toDF("vector", "first_id", "copies").withColumn(
        "node", monotonically_increasing_id()
    )
    nodes = materialize(nodes, "vectors")

    matcher = _CosineMatcher(_compute_principal_axes(nodes, dimension), threshold)
    num_tiles = ceil(nodes.count() * dimension * 8 / tile_bytes)
    tile_pairs = _replicate_to_tile_pairs(nodes, matcher, num_tiles).groupBy(
        "low", "high"
    )
    edges = tile_pairs.applyInArrow(
        lambda key, table: matcher.links_in_cell(key, table),
        "a long, b long, links long",
    )
    edges = materialize(edges, "links")

    components = with_component(
        nodes, find_connected_components(edges.filter("a != b"))
    )
    link_counts = edges.groupBy(col("a").alias("node")).agg(
        F.sum("links").alias("links")
    )
    results = lookup(
        vectors_df,
        lookup(with_component_id(components), link_counts, ["node"]),
        ["vector"],
    )
    n_links = zeroifnull(col("copies") - 1) + zeroifnull("links")
    component_id = coalesce("component_id", "vec_id")
    is_kept = coalesce(col("vec_id") == component_id, lit(False))
    return results.select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def _compute_principal_axes(nodes: DataFrame, dimension: int) -> np.ndarray:
    """Return the eigenvectors of the unit vectors' second-moment matrix as columns, by descending eigenvalue."""

    def sum_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimension, dimension))
        for batch in batches:
            unit_vectors = normalise_rows(to_matrix(pa.table(batch), dimension))
            total += unit_vectors.T @ unit_vectors
        yield pa.record_batch({"key": np.arange(dimension), "sum": list(total)})

    moments = sum_vectors_by_key(
        nodes.select("vector").mapInArrow(
            sum_second_moments, "key long, sum array<double>"
        )
    )
    return np.linalg.eigh(
        np.array(list(moments.values())) if moments else np.eye(dimension)
    )[1][:, ::-1].copy()


def _replicate_to_tile_pairs(
    nodes: DataFrame, matcher: _CosineMatcher, num_tiles: int
) -> DataFrame:
    """Replicate each node to every pair (`low`, `high`) of its own `tile` and a tile within its search radius."""
    first_axis = matcher.axes[:, 0]
    radius = sqrt(max(0.0, 2 - 2 * matcher.threshold)) + 4 * _JITTER

    def project_onto_first_axis(vectors: pa.Array, ids: pa.Array) -> pa.Array:
        """Return the first principal coordinate, jittered so that tile boundaries can split tied values."""
        projection = (
            normalise_rows(to_matrix(pa.table({"vector": vectors}), len(first_axis)))
            @ first_axis
        )
        return pa.array(
            projection
            + _JITTER * (splitmix64_hash(ids.to_numpy().view(np.uint64)) / 2.0**64)
        )

    coordinates = nodes.select(
        arrow_udf(project_onto_first_axis, "double")("vector", "node").alias("leading")
    )
    quantiles = [tile / num_tiles for tile in range(1, num_tiles)]
    boundaries = np.array(
        coordinates.approxQuantile("leading", quantiles, 0.05 / num_tiles)
        if quantiles
        else []
    )

    @arrow_udf("first long, own long, last long")
    def find_tile_range(vectors: pa.Array, ids: pa.Array) -> pa.Array:
        projection = project_onto_first_axis(vectors, ids).to_numpy()
        tile_ids = [
            np.searchsorted(boundaries, projection + shift)
            for shift in (-radius, 0, radius)
        ]
        return pa.StructArray.from_arrays(tile_ids, ["first", "own", "last"])

    tiled = nodes.withColumn("tiles", find_tile_range("vector", "node"))
    other_tile = explode(sequence("tiles.first", "tiles.last")).alias("other")
    paired = tiled.select(
        "node", "copies", "vector", col("tiles.own").alias("tile"), other_tile
    )
    return paired.withColumns(
        {"low": least("tile", "other"), "high": greatest("tile", "other")}
    ).drop("other")


@dataclass(frozen=True)
class _RowBlock:
    """A block of a tile's rows. `suffix_norms[:, s]` is the norm of the rotated vectors (`turned`) past stage `s`."""

    rows: np.ndarray
    units: np.ndarray
    turned: np.ndarray
    suffix_norms: np.ndarray


class _CosineMatcher:
    def __init__(self, axes: np.ndarray, threshold: float) -> None:
        self.axes, self.threshold = axes, threshold
        self._stage_ends = np.unique(
            np.ceil(np.arange(1, _NUM_STAGES + 1) * len(axes) / _NUM_STAGES).astype(int)
        )

    def links_in_cell(self, key: tuple, table: pa.Table) -> pa.Table:
        """Return each matched node `a` in a tile pair with its local root `b` and its matching row count `links`."""
        unit_vectors = normalise_rows(to_matrix(table, len(self.axes)))
        nodes, copies, tile_ids = (
            table[name].to_numpy() for name in ("node", "copies", "tile")
        )
        low_blocks, high_blocks = (
            self._strips(unit_vectors, np.flatnonzero(tile_ids == tile.as_py()))
            for tile in key
        )
        same_tile = key[0] == key[1]

        link_counts = np.zeros(len(table), np.int64)
        labels = np.arange(len(table))
        for block_index, low_block in enumerate(low_blocks):
            for high_block in low_blocks[block_index:] if same_tile else high_blocks:
                a, b = self._similar_pairs(low_block, high_block)
                if low_block is high_block:
                    a, b = a[a < b], b[a < b]
                np.add.at(link_counts, a, copies[b])
                np.add.at(link_counts, b, copies[a])
                labels = merge_labels(labels, a, b)
        return pa.table({"a": nodes, "b": nodes[labels], "links": link_counts}).filter(
            link_counts > 0
        )

    def _strips(
        self, unit_vectors: np.ndarray, row_indices: np.ndarray
    ) -> list[_RowBlock]:
        blocks = []
        for start in range(0, len(row_indices), _ROW_BLOCK_SIZE):
            block_rows = row_indices[start : start + _ROW_BLOCK_SIZE]
            rotated = (unit_vectors[block_rows] @ self.axes).astype(np.float32)
            suffix_norms = np.column_stack(
                [np.linalg.norm(rotated[:, end:], axis=1) for end in self._stage_ends]
            )
            blocks.append(
                _RowBlock(block_rows, unit_vectors[block_rows], rotated, suffix_norms)
            )
        return blocks

    def _similar_pairs(
        self, left: _RowBlock, right: _RowBlock
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of all pairs whose cosine similarity meets the threshold."""
        cutoff = self.threshold - _BOUND_TOLERANCE

        def get_candidate_mask(stage: int, rows: slice) -> np.ndarray:
            end = self._stage_ends[stage]
            augmented = [
                np.column_stack([block.turned[:, :end], block.suffix_norms[:, stage]])
                for block in (left, right)
            ]
            return augmented[0][rows] @ augmented[1].T >= cutoff

        # Sample rows to find the first stage at which the bound is selective enough to apply to the full matrix.
        for stage in range(len(self._stage_ends)):
            if (
                get_candidate_mask(stage, slice(None, None, 64)).mean()
                < _SPARSE_DENSITY_THRESHOLD
            ):
                candidates = np.flatnonzero(get_candidate_mask(stage, slice(None)))
                if len(candidates) < 4 * _SPARSE_DENSITY_THRESHOLD * len(
                    left.rows
                ) * len(right.rows):
                    break
        else:
            a, b = np.nonzero(left.units @ right.units.T >= self.threshold)
            return left.rows[a], right.rows[b]

        a, b = np.divmod(candidates, len(right.rows))
        partial_dot = np.zeros(len(a), np.float32)
        start = 0
        for next_stage, end in enumerate(self._stage_ends[stage + 1 :], stage + 1):
            partial_dot += np.einsum(
                "ij,ij->i", left.turned[a, start:end], right.turned[b, start:end]
            )
            is_candidate = (
                partial_dot
                + left.suffix_norms[a, next_stage] * right.suffix_norms[b, next_stage]
                >= cutoff
            )
            a = a[is_candidate]
            b = b[is_candidate]
            partial_dot = partial_dot[is_candidate]
            start = end
        is_similar = (
            np.einsum("ij,ij->i", left.units[a], right.units[b]) >= self.threshold
        )
        return left.rows[a[is_similar]], right.rows[b[is_similar]]
