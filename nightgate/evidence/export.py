"""Export evidence for offline audit as one JSON document per run: {"run_id": ..., "results": [...], "audit": [...]}.

Each document is stored in part files named after the date in its run ID, such as `2026-02-08.a000000.json`, or
`undated` if the ID has no date. Concatenating a date's part files in name order yields its documents in sequence,
readable with `cat 2026-02-08.*.json | jq`. Each entry is on its own line, so a date or document of any size can be
written and read in parallel. Exports alternate between slots `a` and `b`; the `_current` file names the active slot.
"""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    from_json,
    inline,
    lag,
    lit,
    nullif,
    regexp_extract,
    rtrim,
    struct,
    substr,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from nightgate.functions.values import coalesce_to_zero
from nightgate.operators.keyed import lookup
from nightgate.schemas import CONTROL_RESULT, RUN_AUDIT
from nightgate.session import run_concurrently
from nightgate.sources.filesystem import Folder, escape_glob_path
from nightgate.sources.stored_table import align_to_schema

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_UNDATED = "undated"
_RESULTS, _AUDIT, _END = range(3)
# Spark writes only milliseconds by default. Reads omit the format: the default parses any ISO timestamp and is faster.
_WRITE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class EvidenceExport:
    """Reader and writer for the JSON evidence documents under `path`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def write(self, results: DataFrame, audit: DataFrame) -> None:
        """Write a document for every run that has results, replacing any previous export.

        `_current` is switched atomically once all part files are in place, so after an interruption it points to a
        complete export, old or new. Files in the previous manifest that receive no new lines are left empty.
        """
        staging_dir = self.folder.new_name("_draft-")
        slot = "b" if self._current() == "a" else "a"
        lines = _build_document_lines(results, audit)
        lines.write.option("maxRecordsPerFile", 0).partitionBy("stem").text(
            self.folder.path_of(staging_dir), "none"
        )
        staged_files = self._parts(staging_dir, slot)
        manifest_files = sorted({*self._listed(), *staged_files})
        slot_files = {name for name in manifest_files if f".{slot}" in name}

        def publish_file(name: str, content: str = "") -> None:
            source = staged_files.get(name, f"{staging_dir}/{name}")
            if name not in staged_files:
                self.folder.publish(source, content.encode())
            self.folder.put_in_place(source, name)

        publish_file("_files", "\n".join(manifest_files))
        run_concurrently(
            self.spark, [partial(publish_file, name) for name in slot_files]
        )
        publish_file("_current", slot)
        run_concurrently(
            self.spark,
            [
                partial(publish_file, name)
                for name in manifest_files
                if name not in slot_files
            ],
        )
        self.folder.discard(staging_dir)

    def results(self, run_id: str | None = None) -> DataFrame:
        """Read the exported results with each run's `audit_rows` count, optionally filtered to `run_id`."""
        audit_counts = self.audit(run_id).groupBy("run_id").count()
        results_with_counts = lookup(
            self._entries("result", CONTROL_RESULT, run_id), audit_counts, ["run_id"]
        )
        return results_with_counts.withColumn(
            "audit_rows", coalesce_to_zero("count")
        ).drop("count")

    def audit(self, run_id: str | None = None) -> DataFrame:
        """Read the exported audit rows. If `run_id` is given, filter to that run and scan only its date's files."""
        return self._entries("audit", RUN_AUDIT, run_id)

    def _parts(self, staging_dir: str, slot: str) -> dict[str, str]:
        """Map final part file names, numbered in task order, to their paths in `staging_dir`."""
        parts = {}
        for partition_dir in (
            name for name in self.folder.names(staging_dir) if name.startswith("stem=")
        ):
            file_names = sorted(
                self.folder.names(f"{staging_dir}/{partition_dir}"),
                key=lambda name: int(name.split("-")[1]),
            )
            for index, name in enumerate(file_names):
                parts[
                    f"{partition_dir.removeprefix('stem=')}.{slot}{index:06d}.json"
                ] = f"{staging_dir}/{partition_dir}/{name}"
        return parts

    def _current(self) -> str | None:
        return (
            self.folder.read_text("_current")
            if self.folder.exists("_current")
            else None
        )

    def _listed(self) -> list[str]:
        manifest = (
            self.folder.read_text("_files") if self.folder.exists("_files") else ""
        )
        return re.findall(
            rf"(?:{_DATE_PATTERN}|{_UNDATED})(?:\.[ab][0-9]+)?\.json", manifest
        )

    def _entries(self, kind: str, schema: StructType, run_id: str | None) -> DataFrame:
        stem_glob = (
            f"{{????-??-??,{_UNDATED}}}" if run_id is None else get_file_stem(run_id)
        )
        # The legacy export layout has one file per date and no slot letter.
        file_glob = (
            f"{stem_glob}.{slot}*.json"
            if (slot := self._current())
            else f"{stem_glob}.json"
        )
        lines = self.spark.read.text(
            escape_glob_path(self.folder.path), pathGlobFilter=file_glob
        )
        entry_json = substr("value", lit(2))
        matching_lines = lines.filter(entry_json.startswith(f'{{"kind":"{kind}"'))
        entries = matching_lines.select(
            inline(array(from_json(entry_json, schema, {"mode": "FAILFAST"})))
        )
        return entries if run_id is None else entries.filter(col("run_id") == run_id)


def get_file_stem(run_id: str) -> str:
    """Return the name prefix of the part files that contain a run's document."""
    match = re.search(_DATE_PATTERN, run_id)
    return match[0] if match else _UNDATED


def _build_document_lines(results: DataFrame, audit: DataFrame) -> DataFrame:
    """Return the `stem` and `text` of each output line, globally sorted. A document may span partitions."""

    def serialize_entries(
        df: DataFrame, schema: StructType, kind: str, section: int
    ) -> DataFrame:
        entry_json = to_json(
            struct(lit(kind).alias("kind"), *schema.names), _WRITE_OPTIONS
        )
        return df.select(
            "run_id", lit(section).alias("section"), entry_json.alias("entry")
        )

    results = align_to_schema(results, CONTROL_RESULT)
    audit = align_to_schema(audit, RUN_AUDIT)
    exported_runs = results.select(col("run_id").alias("exported")).distinct()
    audit = audit.join(
        exported_runs, col("run_id").eqNullSafe(col("exported")), "left_semi"
    )
    entries = serialize_entries(results, CONTROL_RESULT, "result", _RESULTS).union(
        serialize_entries(audit, RUN_AUDIT, "audit", _AUDIT)
    )
    stem = coalesce(
        nullif(regexp_extract("run_id", _DATE_PATTERN, 0), lit("")), lit(_UNDATED)
    )
    lines = entries.unionByName(
        _build_bracket_lines(entries), allowMissingColumns=True
    ).withColumn("stem", stem)

    sort_keys = ["stem", "run_id", "section", "entry"]
    follows_bracket = (
        lag("bracket")
        .over(Window.partitionBy(*sort_keys).orderBy(desc("bracket")))
        .isNotNull()
    )
    text = coalesce(
        "bracket", concat(when(follows_bracket, " ").otherwise(","), "entry")
    )
    return lines.repartitionByRange(*sort_keys).select("stem", text.alias("text"))


def _build_bracket_lines(entries: DataFrame) -> DataFrame:
    """Build the lines that open and close each run's JSON arrays.

    An opening line shares its sort key with the array's first `entry`, which gets no leading comma.
    """

    def build_line(section: int, text: Column) -> Column:
        first_entry = F.min(when(col("section") == section, col("entry")))
        return struct(
            lit(section).alias("section"),
            first_entry.alias("entry"),
            text.alias("bracket"),
        )

    document_prefix = rtrim(
        to_json(struct("run_id"), {"ignoreNullFields": "false"}), lit("}")
    )
    opening_line = build_line(_RESULTS, concat(document_prefix, lit(',"results":[')))
    lines = array(
        opening_line,
        build_line(_AUDIT, lit('],"audit":[')),
        build_line(_END, lit("]}")),
    )
    return (
        entries.groupBy("run_id")
        .agg(lines.alias("lines"))
        .select("run_id", inline("lines"))
    )
