"""Pure-Python reference implementation of the control register, using DuckDB to run SQL controls."""

from __future__ import annotations

import hashlib
import json
import re
from datetime import date, timedelta

import duckdb

from tests.support.compare import connect_duckdb
from tests.support.plain_model import read_table_rows

BROKEN = {"status": "ERROR", "fail_count": 1}


def entries(tables_dir: str) -> list[dict]:
    controls = []
    for row in sorted(
        read_table_rows(tables_dir, "control_register"), key=lambda row: row["entry_no"]
    ):
        config = {name: value for name, value in row.items() if value is not None}
        severity = config.get("severity", "BLOCK").strip(" ").upper()
        entry = {
            "enabled": True,
            "blocking": severity == "BLOCK",
            "threshold": 0.0,
        } | config
        entry["control_id"] = config.get("control_id", "").strip(" ")
        entry["control_type"] = config.get("control_type", "sql").strip(" ").lower()
        if entry["control_id"]:
            controls.append(
                entry
                | {
                    "severity": severity,
                    "params": json.loads(config.get("params", "{}")),
                }
            )
    return controls


def evaluate_sql_control(
    entry: dict, tables_dir: str, day: date, **extra_params: str
) -> dict:
    sql = entry.get("sql_text")
    if sql is None:
        return BROKEN
    params = {
        "batch_date": str(day),
        "prev_batch_date": str(day - timedelta(1)),
        "run_id": f"run_{day}_021500",
    }
    params |= {"threshold": entry["threshold"], **extra_params, **entry["params"]}
    try:
        with connect_duckdb(tables_dir) as connection:
            bind_params = {name: params[name] for name in re.findall(r":(\w+)", sql)}
            rows = connection.execute(
                re.sub(r":(\w+)", r"$\1", sql), bind_params
            ).fetchall()
            column_names = [column[0].lower() for column in connection.description]
    except duckdb.Error:
        return BROKEN
    if not rows:
        return BROKEN
    row = dict(zip(column_names, rows[0], strict=True))
    fail_count = next(
        (
            int(count)
            for count in (row.get("fail_count"), row.get("control_value"))
            if count
        ),
        0,
    )
    status = (row.get("status") or "").strip(" ").upper()
    if status not in ("PASS", "FAIL", "ERROR", "SKIP"):
        status = "FAIL" if fail_count > entry["threshold"] else "PASS"
    return {
        "status": status,
        "total_count": row.get("total_count"),
        "fail_count": fail_count,
        "variance": None if row.get("variance") is None else float(row["variance"]),
        "executed_sql_hash": hashlib.sha256(sql.encode()).hexdigest(),
    }
