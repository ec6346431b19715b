"""Ridge regression that predicts a claim's final cost, trained on the log cost of settled claims.

The target is log-transformed because costs are skewed and feature effects are multiplicative. This
also keeps every prediction positive.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    lit,
    log,
    percentile_approx,
    when,
)

from nightgate.curation.conform import get_current_claims
from nightgate.models.training import ClaimModel, data_split, fit_linear_model

FEATURE_COLUMNS = (
    "claim_type",
    "lodgement_channel",
    "jurisdiction",
    "injury_code",
    "injury_severity",
)
SETTLED_STATUSES = ("PAID", "CLOSED")

# Halves the coefficient of a category seen in about this many claims, which limits overfitting on rare injury codes.
_SHRINKAGE = 5.0


def costed_claims(snapshot: DataFrame, test_from: date) -> DataFrame:
    """Return one row per claim with its features, `final_cost` (if settled) and `data_split`."""
    claims = get_current_claims(
        snapshot, [*FEATURE_COLUMNS, "claim_status", "claim_amount_incurred"]
    )
    incurred = col("claim_amount_incurred")
    final_cost = when(
        col("claim_status").isin(*SETTLED_STATUSES) & (incurred > 0), incurred
    )
    split = data_split("final_cost", test_from).alias("data_split")
    return claims.withColumn("final_cost", final_cost).select(
        "claim_id", split, "final_cost", *FEATURE_COLUMNS
    )


def fit(known: DataFrame) -> PipelineModel | None:
    """Fit the model on settled claims. Return None if there are none."""
    claim_count = known.count()
    if not claim_count:
        return None
    examples = known.groupBy(*FEATURE_COLUMNS).agg(
        avg(log("final_cost")).alias("label"), count("*").alias("weight")
    )
    estimator = LinearRegression(
        regParam=_SHRINKAGE / claim_count,
        standardization=False,
        solver="l-bfgs",
        tol=1e-4,
    )
    return fit_linear_model(estimator, examples, FEATURE_COLUMNS)


def score(claims: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return each claim with its `predicted_cost`, which is null if `model` is None."""
    predicted_cost = exp("prediction") if model else lit(None).cast("double")
    scored = model.transform(claims) if model else claims
    return scored.select(
        "claim_id", "data_split", "final_cost", predicted_cost.alias("predicted_cost")
    )


def quality(scored: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute log error on the test split for the model and a median training cost baseline."""
    (median,) = (
        scored.filter(col("data_split") == "train")
        .agg(percentile_approx("final_cost", 0.5))
        .first()
    )
    predictions = {
        "mean_log_error": col("predicted_cost"),
        "mean_log_error_of_median": lit(median).cast("double"),
    }
    metrics = scored.filter(col("data_split") == "test").agg(
        count("*").alias("test_claims"),
        *[
            avg(F.abs(log(prediction) - log("final_cost"))).alias(name)
            for name, prediction in predictions.items()
        ],
    )
    return metrics.first().asDict()


INCURRED_MODEL = ClaimModel(costed_claims, fit, score, quality)
