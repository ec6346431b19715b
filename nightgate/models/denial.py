"""Logistic regression that predicts a claim's denial probability from features available at lodgement."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    floor,
    lit,
    log1p,
    when,
)

from nightgate.curation.conform import get_current_claims
from nightgate.models.training import ClaimModel, data_split, fit_linear_model

CATEGORICAL_FEATURES = (
    "claim_type",
    "lodgement_channel",
    "jurisdiction",
    "injury_severity",
)
_FEATURE_COLUMNS = (*CATEGORICAL_FEATURES, "log_delay", "delay_band")

# L2 regularisation strength: shrinks each coefficient towards zero with roughly the weight of this many claims.
_SHRINKAGE = 2.0


def labelled_claims(snapshot: DataFrame, test_from: date) -> DataFrame:
    """Return one row per claim with its features, `label` (1 refused, 0 admitted) and `data_split`."""
    claims = get_current_claims(
        snapshot,
        [*CATEGORICAL_FEATURES, "loss_date", "report_date", "liability_decision"],
    )
    decision = col("liability_decision")
    delay = datediff("report_date", "loss_date")
    log_delay = log1p(when(delay < 0, 0).otherwise(delay))
    label = (
        when(decision == "REFUSED", 1).when(decision == "ADMITTED", 0).cast("bigint")
    )
    return claims.withColumn("label", label).select(
        "claim_id",
        data_split("label", test_from).alias("data_split"),
        "label",
        *CATEGORICAL_FEATURES,
        log_delay.alias("log_delay"),
        coalesce(floor(log_delay).cast("string"), lit("unknown")).alias("delay_band"),
    )


def _count_labels(claims: DataFrame) -> dict[int, int]:
    return dict(claims.groupBy("label").count().collect())


def fit(known: DataFrame) -> PipelineModel | None:
    """Fit the model on labelled claims. Return None unless both classes are present."""
    label_counts = _count_labels(known)
    if len(label_counts) < 2:
        return None
    estimator = LogisticRegression(
        regParam=_SHRINKAGE / sum(label_counts.values()),
        standardization=False,
        tol=1e-4,
    )
    return fit_linear_model(
        estimator,
        known.groupBy(*_FEATURE_COLUMNS, "label").agg(count("*").alias("weight")),
        _FEATURE_COLUMNS,
    )


def score(claims: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return each claim with its `denial_probability`, which is null if `model` is None."""
    probability = (
        vector_to_array("probability")[1] if model else lit(None).cast("double")
    )
    scored = model.transform(claims) if model else claims
    return scored.select(
        "claim_id", "data_split", "label", probability.alias("denial_probability")
    )


def quality(scored: DataFrame) -> dict[str, float | None]:
    """Return the test split's claim count and ROC AUC. The AUC is None unless both classes are present."""
    test_claims = scored.filter(col("data_split") == "test")
    label_counts = _count_labels(test_claims)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="denial_probability")
    auc = evaluator.evaluate(test_claims) if len(label_counts) == 2 else None
    return {"test_claims": sum(label_counts.values()), "area_under_roc": auc}


DENIAL_MODEL = ClaimModel(labelled_claims, fit, score, quality)
