"""Detection of losses lodged under multiple claim IDs, which the per-batch duplicate control cannot catch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trim

from nightgate.functions.claims import claim_key
from nightgate.operators.components import connected_components
from nightgate.operators.keyed import lookup
from nightgate.session import materialize

_LOSS_KEY = ["customer_id", "loss_date"]


def claim_clusters(snapshot: DataFrame) -> DataFrame:
    """Cluster claim keys that are transitively linked by a shared (customer, loss date), omitting singletons.

    Each claim key is linked to the minimum key for its loss rather than to every other key, so the
    number of edges grows linearly with the number of claims sharing a loss.
    """
    claims = (
        snapshot.filter(trim("customer_id") != "")
        .select(*_LOSS_KEY, claim_key().alias("key"))
        .dropna()
    )
    losses = claims.groupBy(*_LOSS_KEY).agg(
        F.min("key").alias("least_key"), F.max("key").alias("greatest_key")
    )
    shared_losses = materialize(
        losses.filter("least_key <> greatest_key").drop("greatest_key"), "shared_losses"
    )
    edges = lookup(claims, shared_losses, _LOSS_KEY).selectExpr(
        "key AS a", "least_key AS b"
    )

    members = materialize(connected_components(edges), "members")
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    clustered = lookup(members, clusters, ["component"])
    return clustered.select(
        col("node").alias("claim_key"), "cluster_id", "cluster_size"
    )
