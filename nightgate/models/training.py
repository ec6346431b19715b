"""Shared utilities for the claim models: time-based train/test split, feature encoding and model persistence."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel, Predictor
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when

from nightgate.functions.values import date_literal
from nightgate.session import run_concurrently, materialize
from nightgate.sources.filesystem import Folder

log = logging.getLogger(__name__)

_NUM_HASHED_FEATURES = 1 << 16


@dataclass(frozen=True)
class ClaimModel:
    """The training and scoring steps of a claim model.

    `prepare` builds one row per claim from a snapshot and splits the rows at a cutoff date. `fit`
    trains on the train split, or returns None if there is too little data. `score` generates a
    prediction for every claim, and `quality` evaluates those predictions on the test split.
    """

    prepare: Callable[[DataFrame, date], DataFrame]
    fit: Callable[[DataFrame], PipelineModel | None]
    score: Callable[[DataFrame, PipelineModel | None], DataFrame]
    quality: Callable[[DataFrame], dict[str, float | None]]


def train_and_save(
    model: ClaimModel, snapshot: DataFrame, test_from: date, path: str
) -> DataFrame:
    """Train `model`, save it in the new folder `path` with its `quality.json`, and return every claim's score."""
    spark = snapshot.sparkSession
    claims = materialize(model.prepare(snapshot, test_from), "claims")
    fitted_model = model.fit(claims.filter(col("data_split") == "train"))
    scored = model.score(claims, fitted_model)
    if fitted_model is None:
        log.warning(
            "There are too few claims before %s to learn from; no model is saved.",
            test_from,
        )
        return scored
    metrics, _ = run_concurrently(
        spark,
        [lambda: model.quality(scored), lambda: fitted_model.save(f"{path}/model")],
    )
    Folder(spark, path).publish("quality.json", json.dumps(metrics).encode())
    log.info("Saved a model to %s; on the test claims: %s", path, metrics)
    return scored


def score_with_saved(model: ClaimModel, snapshot: DataFrame, path: str) -> DataFrame:
    """Score claims from later batches using the model that `train_and_save` wrote to `path`."""
    return model.score(
        model.prepare(snapshot, date.min), PipelineModel.load(f"{path}/model")
    ).drop("data_split")


def data_split(target_column: str, test_from: date) -> Column:
    """Assign `score` where `target_column` is null; otherwise `train` before `test_from` and `test` from then on.

    A time-based split mirrors production use, where the model scores claims that arrive after training.
    """
    is_before_cutoff = col("batch_date") < date_literal(test_from)
    return (
        when(isnull(target_column), "score")
        .when(is_before_cutoff, "train")
        .otherwise("test")
    )


def fit_linear_model(
    estimator: Predictor, examples: DataFrame, feature_columns: Sequence[str]
) -> PipelineModel:
    """Fit `estimator` to pre-aggregated `examples` with `feature_columns`, a `label` and a claim count `weight`.

    Pre-aggregation lets the solver iterate over distinct examples rather than all claims. Feature hashing
    needs no category vocabulary, regardless of cardinality, and null or unseen values have no effect.
    """
    hasher = FeatureHasher(
        inputCols=list(feature_columns),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    return Pipeline(stages=[hasher, estimator.setWeightCol("weight")]).fit(
        materialize(examples, "examples")
    )
