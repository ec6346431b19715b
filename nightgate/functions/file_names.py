"""Format and parse the names of delivered files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    translate,
)

from nightgate.functions.parsing import parse_compact_date

NIGHTLY_DATASETS = ("snapshot", "events")

_CLAIM_FILE_PATTERN = r"(?s)\Aclaims_(.*)_(\d{8})\.csv\z"


def format_nightly_name(dataset: str, batch_date: date) -> str:
    """Return the dataset's nightly file name for `batch_date`."""
    return f"claims_{dataset}_{batch_date.isoformat().replace('-', '')}.csv"


def format_nightly_name_column(dataset: str, batch_date: Column) -> Column:
    """Build the same file name as `format_nightly_name` from a date column."""
    return concat(
        lit(f"claims_{dataset}_"),
        translate(batch_date.cast("string"), "-", ""),
        lit(".csv"),
    )


def extract_dataset(file_name: Column) -> Column:
    """Extract the dataset from a file name matching `claims_<dataset>_<YYYYMMDD>.csv`."""
    return regexp_extract(file_name, _CLAIM_FILE_PATTERN, 1)


def extract_file_date(file_name: Column) -> Column:
    """Extract the date from a claim file name, or null if the name does not match or the date is invalid."""
    return parse_compact_date(regexp_extract(file_name, _CLAIM_FILE_PATTERN, 2))


def normalize_staged_name(staged_name: Column) -> Column:
    """Lowercase a RAW source file name and strip any directory or `.gz` suffix added during staging."""
    return regexp_replace(lower(substring_index(staged_name, "/", -1)), r"\.gz\z", "")


def extract_nightly_names(staged_name: Column, dataset: str) -> Column:
    """Extract the distinct nightly file names for `dataset` from a source file name (case-insensitive)."""
    return array_distinct(
        regexp_extract_all(
            lower(staged_name), lit(rf"claims_{dataset}_\d{{8}}\.csv"), 0
        )
    )


def extract_staged_date(staged_name: Column) -> Column:
    """Parse the first eight consecutive digits of a source file name as a date."""
    return parse_compact_date(regexp_extract(staged_name, r"\d{8}", 0))
