"""The landing directory where source systems deliver CSV files."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterable, Sequence
from copy import copy
from dataclasses import dataclass
from datetime import date
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat, isnotnull, lit

from nightgate.functions.file_names import (
    NIGHTLY_DATASETS,
    extract_dataset,
    extract_file_date,
)
from nightgate.schemas import BIGINT, DATE, TEXT, TIME, layout
from nightgate.session import JOB_ERRORS, create_local_df, ship_library
from nightgate.sources.csv_records import (
    CsvFile,
    FileIndex,
    index_files,
    read_records,
    get_split_summaries,
)
from nightgate.sources.filesystem import FileInfo, Folder, resolve_arrow_path

# Cap header reads so a file without line feeds is never read in full. No valid header is this long.
_MAX_HEADER_BYTES = 1 << 20
_LISTING_SCHEMA = layout(file_name=TEXT, size_bytes=BIGINT, arrived_at=TIME)
_CLAIM_FILES_SCHEMA = layout(_LISTING_SCHEMA, dataset=TEXT, file_date=DATE)


@dataclass(frozen=True)
class ClaimFile(FileInfo):
    dataset: str
    file_date: date


def filter_claim_files(files_df: DataFrame) -> DataFrame:
    """Keep rows whose `file_name` matches `claims_<dataset>_<YYYYMMDD>.csv`, adding `dataset` and `file_date`."""
    file_name = col("file_name")
    return files_df.withColumns(
        {
            "dataset": extract_dataset(file_name),
            "file_date": extract_file_date(file_name),
        }
    ).filter(isnotnull("file_date"))


def filter_nightly_files(files_df: DataFrame) -> DataFrame:
    """Keep the claim files that the nightly job loads: snapshots and events."""
    return filter_claim_files(files_df).filter(col("dataset").isin(*NIGHTLY_DATASETS))


class DropFolder:
    """A point-in-time listing of the claim files in a directory, or a subset of that listing.

    Only the listing, a couple of entries per day, is held in driver memory. Records stay in Spark.
    Line endings (LF or CRLF) are detected from each file's header.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        listing_df = filter_claim_files(
            create_local_df(spark, map(vars, self.folder.files()), _LISTING_SCHEMA)
        )
        self.entries = [ClaimFile(*row) for row in sorted(listing_df.collect())]
        # All subsets share these caches, so a file is opened and indexed once however many jobs read it.
        self._csv_files: dict[str, CsvFile] = {}
        self._indexes: dict[str, FileIndex] = {}
        self._indexing = Lock()

    def named(self, names: Collection[str]) -> DropFolder:
        """Return the subset of delivered files whose names are in `names`."""
        subset = copy(self)
        subset.entries = [entry for entry in self.entries if entry.file_name in names]
        return subset

    def nightly(
        self, dataset: str | None = None, dates: Iterable[date] | None = None
    ) -> DropFolder:
        """Return the nightly files, optionally filtered by dataset and file date."""
        datasets = NIGHTLY_DATASETS if dataset is None else [dataset]
        file_dates = set(self.dates if dates is None else dates)
        matching_entries = [
            entry
            for entry in self.entries
            if entry.dataset in datasets and entry.file_date in file_dates
        ]
        return self.named({entry.file_name for entry in matching_entries})

    @property
    def names(self) -> list[str]:
        return [entry.file_name for entry in self.entries]

    @property
    def dates(self) -> list[date]:
        return sorted({entry.file_date for entry in self.entries})

    def files(self) -> DataFrame:
        """Return one row per file: `file_name`, `size_bytes`, `arrived_at`, `dataset` and `file_date`."""
        return create_local_df(self.spark, map(vars, self.entries), _CLAIM_FILES_SCHEMA)

    def header_lines(self) -> dict[str, str]:
        """Map each file name to its first line, or to an empty string if it has none."""
        return {name: self._csv_file(name).header_line for name in self.names}

    def headers(self) -> DataFrame:
        """Return `files` with `header_line` and `line_ending` (LF, CRLF, or null for an empty file)."""
        rows = []
        for entry in self.entries:
            csv_file = self._csv_file(entry.file_name)
            line_ending = (
                "CRLF" if csv_file.crlf else "LF" if entry.size_bytes else None
            )
            rows.append(
                {
                    **vars(entry),
                    "header_line": csv_file.header_line,
                    "line_ending": line_ending,
                }
            )
        return create_local_df(
            self.spark,
            rows,
            layout(_CLAIM_FILES_SCHEMA, header_line=TEXT, line_ending=TEXT),
        )

    def indexes(self) -> dict[str, FileIndex]:
        """Map each file name to its index: record count, fingerprint and corruption details."""
        with self._indexing:
            if unindexed_files := [
                self._csv_file(name) for name in self.names if name not in self._indexes
            ]:
                self._indexes.update(
                    {
                        index.file.file_name: index
                        for index in index_files(self.spark, unindexed_files)
                    }
                )
        return {name: self._indexes[name] for name in self.names}

    def fingerprints(self) -> list[str | None]:
        """Return the fingerprint of each entry, with None for unreadable files."""
        try:
            indexes = self.indexes()
        except JOB_ERRORS:
            indexes = self.named(set(self.names) - set(self.read_errors())).indexes()
        return [
            indexes[name].fingerprint if name in indexes else None
            for name in self.names
        ]

    def records(self, num_fields: int = 0, names: Sequence[str] = ()) -> DataFrame:
        """Read each record's first `num_fields` fields and those listed in `names`; see `csv_records.read_records`."""
        return read_records(
            self.spark, list(self.indexes().values()), num_fields, names
        )

    def record_counts(self) -> DataFrame:
        """Return `file_name` and `row_count` for each file, excluding the header from the count."""
        counts_df = self.files().select(
            "file_name", lit(0).cast("bigint").alias("records")
        )
        if self.entries:
            counts_df = counts_df.union(
                get_split_summaries(list(self.indexes().values())).select(
                    "file_name", "records"
                )
            )
        return counts_df.groupBy("file_name").agg(F.sum("records").alias("row_count"))

    def checksums(self) -> DataFrame:
        """Return `file_name` and `sha256` for each file, streaming its bytes in constant memory.

        SHA-256 is inherently sequential, so this is the only operation that cannot split a file. The
        nightly load doesn't wait for it, because it identifies files by fingerprint.
        """
        ship_library(self.spark)
        path = concat(lit(self.folder.path_of("")), "file_name")
        num_partitions = (
            min(len(self.entries), self.spark.sparkContext.defaultParallelism) or 1
        )
        return (
            self.files()
            .repartition(num_partitions)
            .select(
                "file_name",
                arrow_udf(_compute_file_digests, TEXT)(path).alias("sha256"),
            )
        )

    def read_errors(self) -> dict[str, str]:
        """Read each file separately and return the errors by file name, to diagnose a failed job."""
        errors = {}
        for name in self.names:
            try:
                self.named([name]).records(1).write.format("noop").mode("append").save()
            except JOB_ERRORS as error:
                errors[name] = " ".join(str(error).splitlines()[:2])
        return errors

    def _csv_file(self, name: str) -> CsvFile:
        if name not in self._csv_files:
            line = self.folder.first_line(name, _MAX_HEADER_BYTES)
            path = self.folder.path_of(name)
            header = line.removesuffix("\r")
            self._csv_files[name] = CsvFile(
                name, self.folder.escaped(name), path, header, crlf=header != line
            )
        return self._csv_files[name]


def _compute_file_digests(paths: pa.Array) -> pa.Array:
    def compute_sha256(path: str) -> str:
        filesystem, location = resolve_arrow_path(path)
        with filesystem.open_input_stream(location, compression=None) as stream:
            return hashlib.file_digest(stream, "sha256").hexdigest()

    return pa.array(map(compute_sha256, paths.to_pylist()), pa.string())
