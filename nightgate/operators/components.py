"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from nightgate.operators.keyed import lookup
from nightgate.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), return one (`node`, `component`) row per node connected to another node.

    `component` is an arbitrary representative node. Each iteration maps every node to the node with the
    lowest hash among itself and its neighbours, then relabels the edges. This shrinks a component by a
    constant factor regardless of topology, so the iteration count is logarithmic in the size of the largest
    component, and fully contracted components add no further cost. Each iteration is materialised in the
    shared work directory.
    """
    edges = materialize(_normalise_edges(edges), "edges")
    mappings = []
    while not edges.isEmpty():
        mapping = materialize(_find_min_neighbours(edges, seed=len(mappings)), "moves")
        mappings.append(mapping)
        edges = materialize(
            _normalise_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
            ),
            "edges",
        )

    components = edges.select(col("a").alias("node"), col("b").alias("component"))
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, "component", components)
    return components


def _normalise_edges(edges: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(lit(seed), name).alias("hash"), col(name).alias("node"))
        for name in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component from `mapping`, leaving unmapped nodes unchanged."""
    targets = mapping.select(
        col("node").alias(column), col("component").alias("_target")
    )
    return (
        lookup(df, targets, [column])
        .withColumn(column, coalesce("_target", column))
        .drop("_target")
    )
