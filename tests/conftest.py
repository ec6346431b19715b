from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from nightgate.session import SETTINGS
from nightgate.sources.drop_folder import DropFolder
from nightgate.sources.warehouse import Warehouse
from tests.support.awkward_tables import write_awkward_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a Spark session in a time zone with DST, since results must not depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Australia/Sydney")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.driver.memory", "4g")
        .config(map=SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sf0.01", "odd", "awkward", "empty"])
def tables_dir(request, data_root, tmp_path_factory) -> str:
    """Return a directory of exported tables: a supplied dataset, small edge-case tables or empty tables."""
    builders = {"awkward": write_awkward_tables, "empty": write_empty_tables}
    if request.param in builders:
        output_dir = tmp_path_factory.mktemp(request.param)
        builders[request.param](output_dir)
        return str(output_dir)
    if request.param == "odd" and not (data_root / "odd").exists():
        pytest.skip("this data set has no odd tables")
    return str(data_root / request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def drop_path(tmp_path) -> Path:
    return tmp_path / "drop"


@pytest.fixture
def open_drop(spark, drop_path):
    """Return a factory that creates a DropFolder with a fresh file listing."""
    return lambda: DropFolder(spark, str(drop_path))


@pytest.fixture
def spark_settings(spark):
    """Yield a function that overrides Spark configuration for a single test."""
    original_conf = {}

    def set_conf(options: dict[str, object]) -> None:
        for name, value in options.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
