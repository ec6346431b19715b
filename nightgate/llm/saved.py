"""Persist fitted models as JSON on any Spark-accessible filesystem so later jobs can reuse them."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from nightgate.sources.filesystem import Folder

_MODEL_FILE = "model.json"


def save_model_fields(
    spark: SparkSession, path: str, fields: Mapping[str, Any]
) -> None:
    """Write `fields` atomically, serialising NumPy arrays as lists. Fail if `path` already contains a model."""
    Folder(spark, path).publish(
        _MODEL_FILE, json.dumps(fields, default=lambda values: values.tolist()).encode()
    )


def load_model_fields(spark: SparkSession, path: str) -> dict[str, Any]:
    return json.loads(Folder(spark, path).read_text(_MODEL_FILE))
