"""Test the CSV reader against a character-by-character reference parser, using arbitrary split boundaries."""

from __future__ import annotations

import re
from collections import defaultdict
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from nightgate.functions.csv_text import split_fields
from nightgate.sources import csv_records
from nightgate.sources.drop_folder import DropFolder
from tests.support.awkward_tables import NOTES
from tests.support.compare import get_final_plan
from tests.support.deliveries import csv_line

NUM_COLUMNS = 4


def parse_csv_reference(text: str) -> tuple[list[list[str]], bool]:
    """Return the fields of each complete data record (quotes preserved) and whether an unterminated record follows."""
    header, _, body = (text if text.endswith("\n") else text + "\n").partition("\n")
    records, fields, state = [], [""], "start"
    for char in body:
        if char in ",\n" and state != "quoted":
            state = "start"
            if char == ",":
                fields.append("")
            else:
                fields[-1] = fields[-1].removesuffix(
                    "\r" if header.endswith("\r") else ""
                )
                records += [fields] if fields != [""] else []
                fields = [""]
            continue
        fields[-1] += char
        if char == '"':
            state = {
                "start": "quoted",
                "quoted": "closed",
                "closed": "quoted",
                "plain": "plain",
            }[state]
        elif state != "quoted":
            state = "plain"
    return records, state == "quoted"


def unquote(field: str) -> str:
    return (
        field[1:-1].replace('""', '"')
        if field.startswith('"') and field.endswith('"')
        else field
    )


def create_drop_folder(
    spark, folder: Path, *contents: str, name: str = "events"
) -> DropFolder:
    for i, content in enumerate(contents):
        (folder / f"claims_{name}{i:04d}_20260301.csv").write_bytes(content.encode())
    return DropFolder(spark, str(folder))


@pytest.fixture
def split_at(spark, spark_settings, monkeypatch):
    """Return a split size setter. Split summaries stay in memory, or Spark would read them in equally tiny splits."""
    monkeypatch.setattr(
        csv_records, "materialize", lambda df, _: spark.createDataFrame(df.toArrow())
    )
    spark_settings({"spark.sql.files.maxPartitionNum": 5})
    return lambda size: spark_settings({"spark.sql.files.maxPartitionBytes": size})


@pytest.mark.parametrize("split_bytes", [1, 7, 25])
def test_random_input_matches_reference_parser_across_split_sizes(
    spark, tmp_path, spark_settings, split_at, split_bytes
):
    split_at(split_bytes)
    spark_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 11})
    spark_settings({"spark.sql.sources.parallelPartitionDiscovery.threshold": 1000})
    rng = Random(split_bytes)
    texts = [
        "".join(rng.choices('a,,"""\n\né\\\r', k=rng.randrange(60))) for _ in range(200)
    ]
    drop_folder = create_drop_folder(spark, tmp_path, *texts)
    records_by_file = defaultdict(list)
    for file_name, *record in (
        drop_folder.records(NUM_COLUMNS).drop("fits_header").collect()
    ):
        records_by_file[file_name].append(tuple(record))

    for text, (file_name, index) in zip(
        texts, drop_folder.indexes().items(), strict=True
    ):
        records, has_unclosed_quote = parse_csv_reference(text)
        expected = [
            (
                record_no,
                *[*map(unquote, fields), *[None] * NUM_COLUMNS][:NUM_COLUMNS],
                ",".join(fields),
            )
            for record_no, fields in enumerate(records, start=1)
        ]
        assert sorted(records_by_file[file_name])[: len(records)] == expected
        assert (
            index.row_count
            == len(records_by_file[file_name])
            == len(records) + has_unclosed_quote
        )
        assert index.open_quote_at == (index.row_count if has_unclosed_quote else None)


@pytest.mark.parametrize("split_bytes", [7, 64, 10_000])
def test_fields_round_trip_unchanged(spark, tmp_path, split_at, split_bytes):
    split_at(split_bytes)
    expected = [
        (first, second)
        for first in NOTES
        for second in ["x" * 90 + "\n" * 30, *NOTES[:4]]
    ]
    drop_folder = create_drop_folder(
        spark,
        tmp_path,
        "\n".join(["one,two", *map(csv_line, expected)]),
        name="a b%20+[é]",
    )
    rows = sorted(drop_folder.records(2).collect())
    assert [(row.col_1, row.col_2) for row in rows] == expected
    assert [row.record_no for row in rows] == list(range(1, len(expected) + 1))
    assert {(row.file_name, row.fits_header) for row in rows} == {
        (drop_folder.names[0], True)
    }


def test_lookup_by_name_distinguishes_empty_from_missing_fields(spark, tmp_path):
    rows = (
        create_drop_folder(spark, tmp_path, 'a,"b",a\n1,,3\n4\n')
        .records(names=["a", "b", "c"])
        .sort("record_no")
        .collect()
    )
    assert [(*row.by_name, row.fits_header) for row in rows] == [
        ("3", "", None, True),
        (None, None, None, False),
    ]
    assert rows[0].absent_names == ["c"]


@pytest.mark.parametrize(
    ("note", "shuffles"),
    [("one line, padded to some length", 0), ("two\nlines, also padded", 1)],
)
def test_large_file_is_read_in_parallel_and_shuffles_only_records_spanning_splits(
    spark, tmp_path, split_at, note, shuffles
):
    split_at(1 << 20)
    row_count = 150_000
    drop_folder = create_drop_folder(
        spark,
        tmp_path,
        "n,note\n"
        + "".join(f'{record_no},"{note}"\n' for record_no in range(1, row_count + 1)),
    )
    records_df = drop_folder.records(1)
    misnumbered_df = records_df.filter(col("col_1").cast("bigint") != col("record_no"))
    plan = get_final_plan(misnumbered_df)
    assert (
        len(re.findall("- Exchange ", plan)) == shuffles
        and "FileScan text" in plan
        and misnumbered_df.isEmpty()
    )
    assert (
        records_df.count() == drop_folder.record_counts().first().row_count == row_count
    )
    assert (
        drop_folder.indexes()[drop_folder.names[0]].split_count
        >= 4
        <= records_df.rdd.getNumPartitions()
    )


def test_crlf_and_lf_files_in_same_folder_parse_identically(spark, tmp_path):
    drop_folder = create_drop_folder(
        spark,
        tmp_path,
        'a,b\r\n1,"x\ny\r\nz"\r\n\r\n2,z\r\n',
        'a,b\n1,"x\ny\r\nz"\n\n2,z\n',
    )
    assert sorted(
        drop_folder.headers().select("header_line", "line_ending").collect()
    ) == [("a,b", "CRLF"), ("a,b", "LF")]
    actual = sorted(
        tuple(row.by_name) for row in drop_folder.records(names=["a", "b"]).collect()
    )
    assert actual == [("1", "x\ny\r\nz")] * 2 + [("2", "z")] * 2


def test_fingerprints_depend_only_on_content(spark, tmp_path, split_at):
    fingerprints = create_drop_folder(
        spark, tmp_path, "h\n1\n2\n", "h\n1\n2\n", "h\n2\n1\n", "H\n1\n2\n", ""
    ).fingerprints()
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == 4
    split_at(2)
    assert DropFolder(spark, str(tmp_path)).fingerprints() == fingerprints


def test_file_modified_between_passes_fails_job(spark, tmp_path):
    records_df = create_drop_folder(spark, tmp_path, "h\n1\n").records()
    create_drop_folder(spark, tmp_path, "h\n2\n")
    with pytest.raises(PySparkException, match="changed while it was being read"):
        records_df.collect()


def test_headers_use_same_csv_dialect_as_records(spark):
    lines = [csv_line(NOTES), csv_line(NOTES, quote_all=True)]
    fields_df = spark.createDataFrame(
        [(line,) for line in lines], "line string"
    ).select(split_fields(col("line")))
    assert [row[0] for row in fields_df.collect()] == [NOTES, NOTES]
