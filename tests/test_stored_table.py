from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, substring

from nightgate.schemas import BIGINT, TEXT, layout
from nightgate.session import create_local_df
from nightgate.sources.filesystem import Folder
from nightgate.sources.merged_table import (
    MERGES_PER_COMPACTION,
    MergedTable,
    upsert_by_keys,
)
from nightgate.sources.stored_table import Partition, StoredTable
from tests.support.rows import SimulatedCrash, stopping_before, values

SCHEMA = layout(key=TEXT, value=BIGINT)
INITIAL_PARTITION = Partition("initial", TEXT, lambda _: substring("key", 1, 1))


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_local_df(
        spark, [{"key": key, "value": value} for key, value in pairs], SCHEMA
    )


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(
        spark, str(tmp_path / "a [b]*" / "pairs"), SCHEMA, [INITIAL_PARTITION]
    )


def test_append_conforms_to_table_schema(table, rows):
    assert not table.exists() and table.read().schema == SCHEMA
    table.append(rows(("a", 1)).drop("value").withColumn("other", lit(1)))
    assert table.read().schema == SCHEMA and values(table, "key", "value") == [
        ("a", None)
    ]


@pytest.fixture
def merged(spark, tmp_path) -> MergedTable:
    return MergedTable(spark, str(tmp_path / "pairs"), SCHEMA, upsert_by_keys("key"))


def test_merge_upserts_by_key_and_never_matches_null_keys(merged, rows):
    merged.append(rows(("a", 1), ("b", 2), (None, 3)))
    pre_merge_df = merged.read()
    merged.merge(rows(("b", None), ("c", 5), (None, 6)))
    assert values(merged, "key", "value") == [
        (None, 3),
        (None, 6),
        ("a", 1),
        ("b", None),
        ("c", 5),
    ]
    assert (
        values(pre_merge_df, "value") == [1, 2, 3] and not merged.superseded_folders()
    )


def test_small_merges_are_compacted_without_rewriting_large_base(spark, merged, rows):
    merged.merge(
        spark.range(20_000).selectExpr("md5(string(id)) AS key", "0L AS value")
    )
    (base_location,) = merged.locations()
    for value in range(1, MERGES_PER_COMPACTION + 3):
        merged.merge(rows(("again", value), (None, 100)).coalesce(1))
    assert base_location in merged.locations() and len(merged.locations()) == 4
    expected = [MERGES_PER_COMPACTION + 2] + [100] * (MERGES_PER_COMPACTION + 2)
    assert values(merged.read().filter("value > 0"), "value") == expected
    merged.compact()
    assert (
        len(merged.locations()) == 1
        and values(merged.versions().filter("value > 0"), "value") == expected
    )


def test_interrupted_merge_leaves_table_unchanged(merged, rows):
    merged.merge(rows(("a", 1)), {"first": True})
    with stopping_before("pairs"), pytest.raises(SimulatedCrash):
        merged.merge(rows(("a", 2)), {"first": None})
    assert values(merged, "key", "value") == [("a", 1)] and merged.receipts == {
        "first": True
    }


def test_append_new_inserts_only_new_keys(table, rows):
    table.append(rows(("a", 1)))
    assert values(table.append_new(rows(("a", 2), ("b", 3)), ["key"]), "key") == ["b"]
    assert values(table, "value") == [1, 3]


@pytest.mark.parametrize("write", [StoredTable.append, StoredTable.overwrite])
def test_failed_or_interrupted_write_leaves_table_unchanged(spark, table, rows, write):
    table.append(rows(("a", 1)), {"first": True})
    failing_df = spark.range(9, numPartitions=3).selectExpr(
        "'a' AS key", "if(id < 8, id, raise_error('boom')) AS value"
    )
    with pytest.raises(PySparkException):
        write(table, failing_df)
    with stopping_before("pairs"), pytest.raises(SimulatedCrash):
        write(table, rows(("a", 2)))
    reopened = StoredTable(spark, table.folder.path, partitions=[INITIAL_PARTITION])
    assert values(reopened, "key", "value") == [("a", 1)] and reopened.receipts == {
        "first": True
    }
    assert reopened.superseded_folders() and not set(
        reopened.superseded_folders()
    ) & set(reopened.locations())


def test_read_prunes_unselected_partitions(table, rows):
    table.append(rows(("ax", 1), ("bx", 2), (None, 3)))
    pruned_df = table.read(initial=["a", None])
    assert values(pruned_df, "value") == [1, 3]
    assert not any("initial=b" in path for path in pruned_df.inputFiles())


def test_staged_write_can_be_partially_published_to_overwrite_partitions(table, rows):
    table.append(rows(("ax", 1), ("bx", 2)))
    to_publish, to_discard = table.stage(rows(("ay", 3), ("cy", 4))).split(
        initial=["a"]
    )
    assert values(table, "value") == [1, 2]
    table.publish([to_publish], initial=["a"])
    to_discard.discard()
    assert values(table, "value") == [2, 3]
    assert [folder.rpartition("/")[2] for folder in table.superseded_folders()] == [
        "initial=a"
    ]


def test_external_files_are_never_modified(tmp_path, table, rows):
    export_dir = tmp_path / "export"
    rows(("ax", 1), ("bx", 2)).write.parquet(str(export_dir))
    original_files = {path: path.read_bytes() for path in export_dir.iterdir()}
    table.adopt(str(export_dir))
    table.append(rows(("ay", 3)))
    assert values(table.read(initial=["a"]), "value") == [1, 3]
    table.publish([table.stage(rows(("az", 4)))], initial=["a"])
    assert values(table, "value") == [2, 4]
    table.truncate()
    assert (
        table.read().isEmpty()
        and {path: path.read_bytes() for path in export_dir.iterdir()} == original_files
    )


def test_compaction_preserves_rows_and_commit_metadata(table, rows):
    for value in range(3):
        table.append(rows(("a", value)), {f"write {value}": value})
    table.compact()
    assert (
        len(table.locations()) == 1
        and len(table.receipts) == 3
        and values(table, "value") == [0, 1, 2]
    )


def test_overwrite_fails_on_concurrent_append_without_losing_rows(
    spark, table, rows, monkeypatch
):
    other_writer = StoredTable(spark, table.folder.path, SCHEMA, [INITIAL_PARTITION])
    original_stage = table.stage

    def stage_with_concurrent_append(df):
        other_writer.append(rows(("b", 2)))
        return original_stage(df)

    monkeypatch.setattr(table, "stage", stage_with_concurrent_append)
    with pytest.raises(FileExistsError):
        table.overwrite(rows(("a", 1)))
    assert values(table, "key") == ["b"]


def test_folder_deletes_only_paths_it_generated(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    generated_name = folder.new_name("scratch-")
    (tmp_path / generated_name).mkdir()
    (tmp_path / "theirs").mkdir()
    for name in ("theirs", "", f"{generated_name}/../theirs"):
        with pytest.raises(PermissionError):
            folder.discard(name)
    folder.discard(generated_name)
    assert list(tmp_path.iterdir()) == [tmp_path / "theirs"]
