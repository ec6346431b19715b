from __future__ import annotations

from pathlib import Path

import pytest

from nightgate.session import (
    run_concurrently,
    materialize,
    scratch_space,
    create_scratch_path,
)


@pytest.fixture
def shared_folder(spark, monkeypatch):
    """Return a function that mocks or unsets the checkpoint directory. The real config is fixed once Spark starts."""
    original_get = spark.conf.get

    def set_checkpoint_dir(checkpoint_dir: str | None) -> None:
        def mock_get(_, key, *default):
            return (
                checkpoint_dir
                if key == "spark.checkpoint.dir"
                else original_get(key, *default)
            )

        monkeypatch.setattr(type(spark.conf), "get", mock_get)

    return set_checkpoint_dir


def test_materialize_writes_to_configured_checkpoint_dir(
    spark, tmp_path, shared_folder
):
    shared_folder(str(tmp_path))
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(str(tmp_path) in path for path in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster(
    spark, monkeypatch, shared_folder
):
    shared_folder(None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_path(spark, "anything")


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, [spark.range(size).count for size in range(12)]
    ) == list(range(12))
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


def test_scratch_space_cleans_up_only_its_own_directories(spark):
    def write_scratch_file() -> Path:
        return Path(
            materialize(spark.range(1), "rows").inputFiles()[0].removeprefix("file:")
        )

    existing_path = write_scratch_file()
    with scratch_space(spark):
        scoped_paths = [
            write_scratch_file(),
            *run_concurrently(spark, [write_scratch_file]),
        ]
    assert (
        existing_path.exists()
        and write_scratch_file().exists()
        and not any(path.exists() for path in scoped_paths)
    )
