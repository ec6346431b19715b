"""Validation of delivered records, with fields resolved by header name.

Checks run on the raw text, before empty fields and the literal NULL are converted to nulls. `line_no`
numbers a file's records from 2 to account for the header, matching what the sender sees in the file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    length,
    lit,
)

from nightgate.functions.parsing import is_number, parse_number
from nightgate.functions.values import string_array_literal, build_conditional_array
from nightgate.ingest.feeds import FEEDS, SNAPSHOT, Feed, FieldRule, RowContract
from nightgate.operators.keyed import union_all
from nightgate.schemas import AMOUNTS
from nightgate.sources.drop_folder import DropFolder
from nightgate.sources.warehouse import Warehouse


def contract_violations(
    drop_folder: DropFolder, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return one row per record, column and violated keyword in the nightly files of `feeds`."""

    def find_feed_violations(feed: Feed) -> DataFrame:
        records_df = drop_folder.nightly(feed.dataset).records(
            names=feed.contract.names
        )
        return list_violations(
            records_df.withColumn("broken_rules", broken_rules(feed.contract))
        )

    return union_all(map(find_feed_violations, feeds))


def record_violations(
    warehouse: Warehouse, drop_folder: DropFolder, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Append the folder's contract violations to the warehouse, outside any pipeline run, and return them."""
    violations_df = contract_violations(drop_folder, feeds)
    return (
        warehouse["contract_violations"]
        .append(violations_df)
        .select(*violations_df.columns)
    )


def find_missing_values(
    drop_folder: DropFolder, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Run the lightweight validation: return one row per record and required column that is empty or absent."""

    def find_missing_in_feed(feed: Feed) -> DataFrame:
        required_columns = feed.contract.required
        missing = build_conditional_array(
            (_is_empty(_field(name)), name) for name in required_columns
        )
        records_df = (
            drop_folder.nightly(feed.dataset)
            .records(names=required_columns)
            .withColumn("missing", missing)
        )
        return records_df.select(
            "file_name", _line_no(), explode("missing").alias("column_name")
        )

    return union_all(map(find_missing_in_feed, feeds))


def compute_amount_totals(
    drop_folder: DropFolder, feed: Feed = SNAPSHOT, columns: Sequence[str] = AMOUNTS
) -> DataFrame:
    """Return the blank, numeric and non-numeric counts and the control total per file and amount column."""
    nightly_files = drop_folder.nightly(feed.dataset)
    values_df = (
        nightly_files.records(names=columns)
        .select("file_name", "by_name.*")
        .unpivot("file_name", None, "column_name", "text")
        .withColumns(
            {"is_blank": _is_empty(col("text")), "number": parse_number(col("text"))}
        )
    )
    # Placeholder rows don't affect the aggregates, but ensure that files without records report zero counts.
    placeholder_df = nightly_files.files().select(
        "file_name", explode(string_array_literal(columns)).alias("column_name")
    )
    return (
        union_all([values_df, placeholder_df])
        .groupBy("file_name", "column_name")
        .agg(
            count_if("is_blank").alias("blank_count"),
            count("number").alias("number_count"),
            count_if(~col("is_blank") & isnull("number")).alias("text_count"),
            F.sum("number").alias("number_sum"),
        )
    )


def broken_rules(contract: RowContract) -> Column:
    """Return the [column, keyword] pairs that a record violates. Records must be read with `contract.names`."""
    return build_conditional_array(
        (is_violated, string_array_literal([rule.name, keyword]))
        for rule in contract.rules
        for keyword, is_violated in _build_keyword_checks(rule).items()
    )


def list_violations(records_df: DataFrame) -> DataFrame:
    """Explode the `broken_rules` column into one row per record and violation."""
    exploded_df = records_df.select(
        "file_name", _line_no(), explode("broken_rules").alias("pair")
    )
    return exploded_df.selectExpr(
        "file_name", "line_no", "pair[0] AS column_name", "pair[1] AS keyword"
    )


def _build_keyword_checks(rule: FieldRule) -> dict[str, Column]:
    """Map each keyword of `rule` to a condition that is true when a record violates it."""
    text = _field(rule.name)
    not_in_header = array_contains("absent_names", rule.name)
    nullable = "null" in rule.types
    is_truncated = lit(False) if nullable else text.isNull() & ~not_in_header
    checks = {}
    if "string" in rule.types:
        checks["type"] = is_truncated
        if rule.required:
            checks["required"] = not_in_header
    else:
        # A missing amount is a type violation, whether it is absent from the header or from the record.
        checks["type"] = coalesce(
            ~is_number(text),
            lit(True) if rule.required and not nullable else is_truncated,
        )
    if rule.pattern is not None:
        checks["pattern"] = ~text.rlike(rule.pattern)
    if rule.min_length is not None:
        checks["minLength"] = length(text) < rule.min_length
    if rule.max_length is not None:
        checks["maxLength"] = length(text) > rule.max_length
    if rule.enum is not None:
        checks["enum"] = is_truncated | ~array_contains(
            string_array_literal(rule.enum), text
        )
    return checks


def _field(name: str) -> Column:
    return col("by_name")[name]


def _is_empty(text: Column) -> Column:
    return text.isNull() | (text == "")


def _line_no() -> Column:
    return (col("record_no") + 1).alias("line_no")
