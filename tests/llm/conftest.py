from __future__ import annotations

import pytest


@pytest.fixture(autouse=True)
def few_partitions(spark_settings) -> None:
    spark_settings({"spark.sql.shuffle.partitions": 3})


@pytest.fixture
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")
