"""Connected components of linked rows."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from nightgate.operators.components import connected_components
from nightgate.operators.keyed import lookup
from nightgate.session import materialize, ship_library

EDGES_PER_TASK = 1_000_000


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return `labels` after adding edges between indices `a` and `b`. Each label is its component's minimum index."""
    labels = labels.copy()
    while (unmerged := labels[a] != labels[b]).any():
        a, b = labels[a[unmerged]], labels[b[unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
    return labels


def find_connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return one (`node`, `component`) row per node in the materialized edge list `links` (`a`, `b`).

    A component is identified by one of its nodes. Each task reduces a bounded partition of the edges to star
    graphs. If there are multiple partitions, the stars are merged by distributed contraction.
    """
    ship_library(links.sparkSession)
    num_partitions = max(1, ceil(links.count() / links_per_task))
    partitioned_df = links.select(
        "a", "b", pmod(xxhash64("a", "b"), lit(num_partitions)).alias("share")
    )
    stars_df = partitioned_df.groupBy("share").applyInArrow(
        _to_star_edges, "a long, b long"
    )
    return materialize(
        (
            connected_components(stars_df)
            if num_partitions > 1
            else stars_df.toDF("node", "component")
        ),
        "classes",
    )


def with_component(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`. An isolated node is its own component."""
    return lookup(df, components_df, ["node"]).withColumn(
        "component", coalesce("component", "node")
    )


def with_component_id(nodes_df: DataFrame) -> DataFrame:
    """Add `component_id`, the minimum `first_id` within each `component`."""
    return lookup(
        nodes_df,
        nodes_df.groupBy("component").agg(F.min("first_id").alias("component_id")),
        ["component"],
    )


def _to_star_edges(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.stack([links["a"].to_numpy(), links["b"].to_numpy()]), return_inverse=True
    )
    return pa.table(
        {
            "a": nodes,
            "b": nodes[merge_labels(np.arange(len(nodes)), *endpoints.reshape(2, -1))],
        }
    )
