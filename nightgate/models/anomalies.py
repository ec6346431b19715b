"""Anomaly detection for claim rows and state changes that pass every data quality control.

The model is a histogram of each signal within a peer group. A state's score is the sum of its
buckets' log rarity relative to the most frequent bucket (Goldstein and Dengel, "Histogram-based
Outlier Score", 2012). Training only requires counts, both categorical and numeric signals are
supported, and each score can be attributed to the signal that contributed most.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    datediff,
    desc,
    greatest,
    isnotnull,
    log,
    when,
    zeroifnull,
)

from nightgate.controls.register import (
    NON_NEGATIVE,
    PRIVACY_DOMAIN,
    RULE_LIBRARY,
    UNIQUE_CLAIM,
)
from nightgate.controls.table_checks import repeated_keys
from nightgate.functions.claims import claim_key
from nightgate.monitoring.event_checks import with_payments_since
from nightgate.operators.keyed import latest_per_key, lookup
from nightgate.operators.ranking import magnitude_band, rank_overall
from nightgate.schemas import CLAIM_STATUSES
from nightgate.session import materialize


class Signal(NamedTuple):
    """A peer group column and a SQL expression that derives the `bucket` from the current and `previous` state."""

    peers: str
    bucket: str


def _log2_bucket_sql(expr: str) -> str:
    return f"signum({expr}) * ceil(log2(1 + abs({expr})))"


def _cap_sql(limit: int, expr: str) -> str:
    """Return SQL that caps `expr` at `limit`. Unlike `least`, it preserves nulls."""
    return f"if({expr} > {limit}, {limit}, {expr})"


SIGNALS = {
    "cost": Signal("kind", _log2_bucket_sql("incurred")),
    "report_delay": Signal("lodgement_channel", _log2_bucket_sql("delay")),
    "paid_share": Signal(
        "claim_status", _cap_sql(10, "floor(5 * paid / (1 + incurred))")
    ),
    "status_move": Signal(
        "claim_status", f"array_position(array{CLAIM_STATUSES}, previous.claim_status)"
    ),
    "cost_move": Signal(
        "claim_status",
        _log2_bucket_sql(
            "10 * (incurred - previous.incurred) / (1 + previous.incurred)"
        ),
    ),
    "paid_move": Signal(
        "claim_status", _log2_bucket_sql("10 * (paid - previous.paid) / (1 + incurred)")
    ),
    "unexplained_payment": Signal(
        "source_system",
        _log2_bucket_sql("rint(paid - previous.paid - payment_sum) / 100"),
    ),
    "payment_burst": Signal("source_system", _log2_bucket_sql("payment_count")),
}
_PEER_COLUMNS = list(dict.fromkeys(signal.peers for signal in SIGNALS.values()))


def unusual_claims(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """Fit the model, score the same rows it was fitted on, and rank the claims for review."""
    observations = materialize(extract_signals(snapshot, events), "observations")
    return build_review_queue(
        score(observations, materialize(learn(observations), "anomaly_model"))
    )


def extract_signals(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """Compute signal buckets for snapshot rows that pass all row rules and have a unique claim key in their batch."""
    violation_sql = " OR ".join(
        f"({rule.sql_text})" for rule in (NON_NEGATIVE, PRIVACY_DOMAIN, *RULE_LIBRARY)
    )
    valid_rows = snapshot.filter(f"({violation_sql}) IS NOT TRUE").select(
        "claim_id",
        "batch_date",
        claim_key().alias("key"),
        "claim_status",
        "lodgement_channel",
        "source_system",
        concat_ws("/", "claim_type", "injury_severity").alias("kind"),
        datediff("report_date", "loss_date").alias("delay"),
        col("claim_amount_incurred").cast("double").alias("incurred"),
        col("paid_amount_to_date").cast("double").alias("paid"),
    )
    duplicate_keys = materialize(
        repeated_keys(snapshot, UNIQUE_CLAIM), "repeated_claims"
    )
    states = (
        valid_rows.dropna(subset=["batch_date", "key"])
        .join(duplicate_keys, ["batch_date", "key"], "left_anti")
        .drop("key")
    )
    transitions = with_payments_since(
        states, events, ["claim_status", "incurred", "paid"]
    )
    bucket_exprs = [
        f"int({signal.bucket}) AS {name}" for name, signal in SIGNALS.items()
    ]
    return transitions.selectExpr(
        "claim_id", "batch_date", *_PEER_COLUMNS, *bucket_exprs
    )


def learn(observations: DataFrame) -> DataFrame:
    """Fit the histograms, returning the `rarity` of each `bucket` per `signal` and peer group."""
    signal_structs = [
        f"struct('{name}' AS signal, {signal.peers} AS peers, {name} AS bucket)"
        for name, signal in SIGNALS.items()
    ]
    unpivoted = observations.selectExpr(
        f"inline(array({', '.join(signal_structs)}))"
    ).filter(isnotnull("bucket"))
    counts = unpivoted.groupBy("signal", "peers", "bucket").count()
    max_counts = counts.groupBy("signal", "peers").agg(
        F.max("count").alias("commonest")
    )
    return lookup(counts, max_counts, ["signal", "peers"]).select(
        "signal",
        "peers",
        "bucket",
        log(col("commonest") / col("count")).alias("rarity"),
    )


def score(observations: DataFrame, model: DataFrame) -> DataFrame:
    """Return each observation's `anomaly_score` and top contributor, `main_signal` (null if the score is 0)."""
    scored = observations
    for name, signal in SIGNALS.items():
        rarities = (
            model.filter(col("signal") == name)
            .drop("signal")
            .toDF(signal.peers, name, "rarity")
        )
        scored = (
            lookup(scored, rarities, [signal.peers, name])
            .withColumn(name, zeroifnull("rarity"))
            .drop("rarity")
        )
    max_rarity = greatest(*SIGNALS)
    main_signal = coalesce(
        *[when((col(name) == max_rarity) & (max_rarity > 0), name) for name in SIGNALS]
    )
    anomaly_score = sum(map(col, SIGNALS))
    return scored.select(
        "claim_id",
        "batch_date",
        anomaly_score.alias("anomaly_score"),
        main_signal.alias("main_signal"),
    )


def build_review_queue(scored: DataFrame) -> DataFrame:
    """Return each claim's highest-scoring state with a `review_rank`, where 1 is the most anomalous claim."""
    top_scoring_states = materialize(
        latest_per_key(scored, ["claim_id"], ["anomaly_score", "batch_date"]),
        "worst_states",
    )
    return rank_overall(
        top_scoring_states, "review_rank", {"anomaly_score": desc}, magnitude_band
    )
