"""Load a control register from a version-controlled JSON or YAML file.

The file contains a list of entries, at the top level or under the `controls` key. Entry keys match the
register table's columns; `id`, `type` and `query` are aliases for `control_id`, `control_type` and
`sql_text`. An entry may reference files in the register's folder or its subfolders: a SQL
statement via `sql_path`, and a row contract via a `<dataset>_schema` parameter.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from nightgate.controls.register import build_register_table

_KEY_ALIASES = {"id": "control_id", "type": "control_type", "query": "sql_text"}


def read_register_file(spark: SparkSession, path: Path) -> DataFrame:
    """Read a JSON or YAML file into a register table. YAML requires the `pyyaml` package."""
    text = path.read_text("utf-8")
    if path.suffix == ".json":
        document = json.loads(text)
    else:
        import yaml

        document = yaml.safe_load(text)
    entries = document["controls"] if isinstance(document, Mapping) else document
    return build_register_table(
        spark, [_normalize_entry(entry, path.resolve().parent) for entry in entries]
    )


def _normalize_entry(raw_entry: Mapping[str, Any], folder: Path) -> dict[str, Any]:
    entry = {_KEY_ALIASES.get(key, key): value for key, value in raw_entry.items()}
    if entry.get("sql_path") and not entry.get("sql_text"):
        entry["sql_text"] = _read_file_in_folder(folder, entry["sql_path"])
    if isinstance(params := entry.get("params"), dict):
        for name, value in params.items():
            if name.endswith("_schema") and isinstance(value, str):
                params[name] = json.loads(_read_file_in_folder(folder, value))
    return entry


def _read_file_in_folder(folder: Path, relative_path: str) -> str:
    path = (folder / relative_path).resolve()
    if not path.is_relative_to(folder):
        raise ValueError(f"{relative_path} lies outside the register's folder.")
    return path.read_text("utf-8")
