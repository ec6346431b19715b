"""Read numbered CSV records from files of any size using Spark's text source.

Spark's CSV reader accepts line breaks in fields only with `multiLine`, which reads each file in one
task. It also provides no record numbers and can't distinguish an empty field from one missing in a short
record. Files are therefore read as lines, using the splits Spark plans, in two passes, as in Ge et al.,
"Speculative Distributed CSV Data Parsing for Big Data Analytics" (SIGMOD 2019):

1. Summarize each split for both possible initial states: outside or inside a quoted field. A window over
   these summaries resolves each split's actual initial state and the number of preceding records.
2. Join the summaries back to the lines. Only lines that belong to multiline records are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    arrow_udf,
    bool_or,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    left,
    length,
    max_by,
    reverse,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from nightgate.functions.csv_text import ends_inside_quotes, split_fields
from nightgate.functions.values import is_one_of, sql_literal, string_array_literal
from nightgate.operators.keyed import broadcast_if_small, union_all
from nightgate.schemas import BOOLEAN, TEXT, layout
from nightgate.session import create_local_df, materialize, ship_library
from nightgate.sources.filesystem import escape_glob_path

_FILES_SCHEMA = layout(file_name=TEXT, scan_name=TEXT, header_line=TEXT, crlf=BOOLEAN)
_RUNNING_STAT_TYPES = {
    "line_no": "long",
    "hash_sum": "long",
    "checksum": "long",
    "continues_if_outside": "boolean",
    "records_if_outside": "long",
    "continues_if_inside": "boolean",
    "records_if_inside": "long",
}
_INITIAL_QUOTE_STATES = ("outside", "inside")
_SECOND_PASS_COLUMNS = [
    "split",
    "lines",
    "expected",
    "begins_inside",
    "records_before",
    "file_name",
    "crlf",
]


@dataclass(frozen=True)
class CsvFile:
    """A CSV file's path and header line. `scan_name` is the URL-encoded file name reported by Spark's file scans."""

    file_name: str
    scan_name: str
    path: str
    header_line: str
    crlf: bool


@dataclass(frozen=True)
class FileIndex:
    """File metadata computed by the first pass. Files with identical content have the same `fingerprint`.

    `bad_encoding_at` is the first record with invalid UTF-8 (0 for the header). `open_quote_at` is the record with
    an unclosed quote at end of file. `splits` holds the materialized split summaries and may include other files.
    """

    file: CsvFile
    splits: DataFrame
    split_count: int = 0
    row_count: int = 0
    fingerprint: str = "empty"
    has_line_breaks: bool = False
    bad_encoding_at: int | None = None
    open_quote_at: int | None = None


def index_files(spark: SparkSession, files: Sequence[CsvFile]) -> list[FileIndex]:
    """Run the first pass: materialize one row per split and collect only one row per file to the driver."""
    files_df = broadcast(
        create_local_df(spark, map(vars, files), _FILES_SCHEMA).coalesce(1)
    )
    stat_columns = [
        "split_count",
        "row_count",
        "fingerprint",
        "has_line_breaks",
        "bad_encoding_at",
        "open_quote_at",
    ]
    splits_df = _resolve_split_states(
        _summarize_splits(_read_lines(spark, files))
    ).join(files_df, "scan_name")
    splits_df = materialize(
        splits_df.select(
            *_SECOND_PASS_COLUMNS, "start", "records", "header_line", *stat_columns
        ),
        "splits",
    )
    stats_by_file = {
        name: stats
        for name, *stats in splits_df.filter("start = 0")
        .select("file_name", *stat_columns)
        .collect()
    }
    return [
        FileIndex(file, splits_df, *stats_by_file.get(file.file_name, ()))
        for file in files
    ]


def get_split_summaries(indexes: Sequence[FileIndex]) -> DataFrame:
    """Return one summary row per split of the indexed files. `indexes` must not be empty.

    Columns include `file_name` and `records`, the number of records that start in the split.
    """
    unique_split_dfs = {id(index.splits): index.splits for index in indexes}
    return union_all(unique_split_dfs.values()).filter(
        is_one_of("file_name", [index.file.file_name for index in indexes])
    )


def read_records(
    spark: SparkSession,
    indexes: Sequence[FileIndex],
    width: int = 0,
    names: Sequence[str] = (),
) -> DataFrame:
    """Run the second pass: return one row per record, skipping headers and blank lines.

    - Always: `file_name`, a 1-based `record_no`, and `fits_header`, true if the field count matches the header's.
    - With `width`: the first `width` fields as `col_1`, `col_2` and so on, and the unparsed `record_text`.
    - With `names`: a `by_name` struct of fields looked up by header name (the last occurrence if a name is
      duplicated), and `absent_names`, the names missing from the header.

    Missing fields are null; empty fields are not. If the header ends in CRLF, records may too. A record with an
    unclosed quote would span the rest of the file, so only its first line is returned.
    """
    columns = ["file_name", "record_no", "size(fields) = header_width AS fits_header"]
    if width:
        columns += [
            *(
                f"get(fields, {position}) AS col_{position + 1}"
                for position in range(width)
            ),
            "record_text",
        ]
    if names:
        struct_args = ", ".join(
            f"{sql_literal(name)}, get(fields, places[{i}])"
            for i, name in enumerate(names)
        )
        columns += [f"named_struct({struct_args}) AS by_name", "absent_names"]
    # Use a generator to split the fields once; Spark would re-evaluate a plain expression in every pushed-down filter.
    fields = explode(array(split_fields(col("record_text"))))
    return (
        _read_record_texts(spark, indexes, names)
        .withColumn("fields", fields)
        .selectExpr(*columns)
    )


def _read_lines(spark: SparkSession, files: Sequence[CsvFile]) -> DataFrame:
    """Read each `line` with its `split` ID, quote state flags and running statistics within the split."""
    ship_library(spark)
    # If unset, this depends on the number of live executors, so the two passes could get different splits.
    if spark.conf.get("spark.sql.files.minPartitionNum", None) is None:
        spark.conf.set(
            "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
        )
    lines_df = spark.read.text(
        [escape_glob_path(file.path) for file in files], lineSep="\n"
    ).selectExpr(
        "value AS line",
        "_metadata.file_name AS scan_name",
        "_metadata.file_block_start AS start",
    )
    line = col("line")
    is_crlf = is_one_of("scan_name", [file.scan_name for file in files if file.crlf])
    flagged_df = lines_df.withColumns(
        {
            "split": xxhash64("scan_name", "start"),
            "opens": ends_inside_quotes(line, begins_inside=False),
            "stays_open": ends_inside_quotes(line, begins_inside=True),
            "is_filled": (line != "") & ~((line == "\r") & is_crlf),
        }
    )
    stats_schema = ", ".join(map(" ".join, _RUNNING_STAT_TYPES.items()))
    stats_udf = arrow_udf(_compute_running_stats, stats_schema).asNondeterministic()
    running_stats = stats_udf(
        "split", col("start") == 0, "opens", "stays_open", "is_filled", xxhash64(line)
    )
    non_header_flags = {
        flag: F.expr(f"{flag} AND (start > 0 OR line_no > 1)")
        for flag in ("opens", "is_filled")
    }
    return (
        flagged_df.withColumn("running", running_stats)
        .select(*flagged_df.columns, "running.*")
        .withColumns(non_header_flags)
    )


def _compute_running_stats(
    batches: Iterator[tuple[pa.Array, ...]],
) -> Iterator[pa.Array]:
    """Compute running statistics over each split's lines in scan order. A window would shuffle all the text.

    For both initial quote states, tracks whether a line continues a record and how many records have started.
    `hash_sum` and `checksum` form a Fletcher checksum over the line hashes.
    """
    current_split = None
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch]
        chunks = []
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(columns[0])) + 1, len(columns[0])]
        ):
            split_ids, is_first_split, opens, stays_open, is_non_empty, hashes = (
                column[start:end] for column in columns
            )
            if split_ids[0] != current_split:
                current_split = split_ids[0]
                in_quotes = {"outside": False, "inside": True}
                prev_stats = dict.fromkeys(_RUNNING_STAT_TYPES, 0)
            stats = {
                "line_no": prev_stats["line_no"] + np.arange(1, len(split_ids) + 1)
            }
            stats["hash_sum"] = prev_stats["hash_sum"] + hashes.cumsum()
            stats["checksum"] = prev_stats["checksum"] + stats["hash_sum"].cumsum()
            is_header = is_first_split & (stats["line_no"] == 1)
            for initial_state in _INITIAL_QUOTE_STATES:
                quote_states = _compute_quote_states(
                    in_quotes[initial_state], opens & ~is_header, stays_open
                )
                stats[f"continues_if_{initial_state}"], in_quotes[initial_state] = (
                    quote_states[:-1],
                    quote_states[-1],
                )
                begins_record = is_non_empty & ~is_header & ~quote_states[:-1]
                stats[f"records_if_{initial_state}"] = (
                    prev_stats[f"records_if_{initial_state}"] + begins_record.cumsum()
                )
            prev_stats = {name: values[-1] for name, values in stats.items()}
            chunks.append(pa.record_batch(stats).to_struct_array())
        yield pa.concat_arrays(chunks)


def _compute_quote_states(
    begins_inside: bool, opens: np.ndarray, stays_open: np.ndarray
) -> np.ndarray:
    """Return whether a quote is open before the first line and after each line.

    Each line sets the state to a fixed value, leaves it unchanged or toggles it.
    """
    toggle_parity = np.append(False, np.logical_xor.accumulate(opens & ~stays_open))
    last_reset_index = np.maximum.accumulate(
        np.arange(len(toggle_parity)) * np.append(True, opens == stays_open)
    )
    return (np.append(begins_inside, opens) ^ toggle_parity)[
        last_reset_index
    ] ^ toggle_parity


def _summarize_splits(lines_df: DataFrame) -> DataFrame:
    agg_exprs = [
        "count(*) AS lines",
        "max_by(hash_sum, line_no) AS hash_total",
        "max_by(checksum, line_no) AS expected",
    ]
    for initial_state in _INITIAL_QUOTE_STATES:
        ends_in_quotes = f"if(continues_if_{initial_state}, stays_open, opens)"
        agg_exprs += [
            f"max(records_if_{initial_state}) AS count_if_{initial_state}",
            f"max_by({ends_in_quotes}, line_no) AS ends_open_if_{initial_state}",
            f"bool_or({ends_in_quotes}) AS breaks_if_{initial_state}",
            f"min(if(is_valid_utf8(line), NULL, records_if_{initial_state})) AS invalid_if_{initial_state}",
        ]
    return lines_df.groupBy("scan_name", "start", "split").agg(*map(F.expr, agg_exprs))


def _resolve_split_states(summaries_df: DataFrame) -> DataFrame:
    """Add each split's initial quote state, preceding record count and file-level totals.

    Quote state propagates across splits the same way it does across lines.
    """
    over_ordered = "OVER (PARTITION BY scan_name ORDER BY start)"
    over_file = "OVER (PARTITION BY scan_name)"
    wrap_uint64 = "pmod({}, 18446744073709551616BD)".format
    resets_state = "ends_open_if_outside = ends_open_if_inside"
    last_reset = f"last(if({resets_state}, ends_open_if_inside != flipped, NULL), true) {over_ordered}"
    steps = [
        {
            "flipped": f"count_if(ends_open_if_outside AND NOT ends_open_if_inside) {over_ordered} % 2 = 1"
        },
        {
            "ends_open": f"coalesce({last_reset}, false) != flipped",
            "lines_so_far": f"sum(lines) {over_ordered}",
        },
        {
            "begins_inside": f"lag(ends_open, 1, false) {over_ordered}",
            "all_lines": f"sum(lines) {over_file}",
        },
        {
            "records": _resolved_stat_expr("count"),
            "records_before": f"sum({_resolved_stat_expr('count')}) {over_ordered} - {_resolved_stat_expr('count')}",
            "share": wrap_uint64(
                "expected + CAST(hash_total AS decimal(19)) * (all_lines - lines_so_far)"
            ),
        },
    ]
    for step in steps:
        summaries_df = summaries_df.withColumns(
            {name: F.expr(expr) for name, expr in step.items()}
        )
    file_window = Window.partitionBy("scan_name")
    checksum_parts = [
        F.expr(wrap_uint64(f"sum(CAST({name} AS decimal(20))) {over_file}"))
        for name in ("hash_total", "share")
    ]
    return summaries_df.withColumns(
        {
            "split_count": count("*").over(file_window),
            "row_count": F.sum("records").over(file_window),
            "fingerprint": sha2(concat_ws(" ", "all_lines", *checksum_parts), 256),
            "has_line_breaks": bool_or(F.expr(_resolved_stat_expr("breaks"))).over(
                file_window
            ),
            "bad_encoding_at": F.min(
                F.expr(f"records_before + {_resolved_stat_expr('invalid')}")
            ).over(file_window),
            "open_quote_at": when(
                max_by("ends_open", "start").over(file_window),
                F.sum("records").over(file_window),
            ),
        }
    )


def _resolved_stat_expr(stat_name: str) -> str:
    return f"if(begins_inside, {stat_name}_if_inside, {stat_name}_if_outside)"


def _read_record_texts(
    spark: SparkSession, indexes: Sequence[FileIndex], names: Sequence[str]
) -> DataFrame:
    """Read each `record_text` with its `file_name`, `record_no` and the header metadata used to look up `names`."""
    header = split_fields(col("header_line"))
    requested_names = string_array_literal(names)
    header_metadata = {
        "header_width": size(header),
        "places": transform(
            requested_names, lambda name: _last_header_index(header, name)
        ),
        "absent_names": array_except(requested_names, header),
    }
    record_columns = ["file_name", "record_no", "crlf", *header_metadata]
    if not (indexes := [index for index in indexes if index.row_count]):
        empty_query = "SELECT '' AS file_name, 0L AS record_no, '' AS header_line, '' AS record_text WHERE false"
        return spark.sql(empty_query).withColumns(header_metadata)

    splits_df = (
        get_split_summaries(indexes)
        .withColumns(header_metadata)
        .select(*_SECOND_PASS_COLUMNS, "open_quote_at", *header_metadata)
    )
    splits_df = broadcast_if_small(
        splits_df, sum(index.split_count for index in indexes)
    )
    has_unclosed_quote = "record_no <=> open_quote_at"

    lines_df = _assign_record_numbers(
        _read_lines(spark, [index.file for index in indexes]), splits_df
    )
    records_df = lines_df.filter(
        f"NOT continues AND is_filled AND (NOT opens OR {has_unclosed_quote})"
    ).select(*record_columns, "line")
    if multiline_files := [index.file for index in indexes if index.has_line_breaks]:
        fragments_df = _assign_record_numbers(
            _read_lines(spark, multiline_files), splits_df
        ).filter(f"(continues OR opens) AND NOT {has_unclosed_quote}")
        multiline_text = array_join(
            sort_array(collect_list(struct("start", "line_no", "line")))["line"], "\n"
        )
        records_df = records_df.union(
            fragments_df.groupBy(*record_columns).agg(multiline_text)
        )
    line = col("line")
    without_trailing_cr = when(
        col("crlf") & line.endswith("\r"), left(line, length(line) - 1)
    ).otherwise(line)
    return records_df.withColumn("record_text", without_trailing_cr)


def _assign_record_numbers(lines_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Add each line's `record_no` and whether it `continues` a record. Fails if a file changed between passes."""
    is_unchanged = "line_no < lines OR line_no = lines AND checksum = expected"
    error = "raise_error(concat(scan_name, ' changed while it was being read.'))"
    continues = (
        f"if({is_unchanged}, {_resolved_stat_expr('continues')}, {error}) AS continues"
    )
    record_no = f"records_before + {_resolved_stat_expr('records')} AS record_no"
    return lines_df.join(splits_df, "split", "left").selectExpr(
        "*", continues, record_no
    )


def _last_header_index(header: Column, name: Column) -> Column:
    position_from_end = array_position(reverse(header), name)
    return when(position_from_end > 0, size(header) - position_from_end).cast("int")
