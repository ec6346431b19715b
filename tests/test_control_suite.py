from __future__ import annotations

import hashlib
import json
from dataclasses import replace
from datetime import time, timedelta

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from nightgate.controls import register
from nightgate.controls.queries import register_recheck
from nightgate.controls.register import (
    NON_NEGATIVE,
    PROMOTION_GATE,
    RULE_LIBRARY,
    Control,
)
from nightgate.controls.register_file import read_register_file
from nightgate.controls.severity import run_sign_procedure
from nightgate.controls.trials import recheck_history
from nightgate.evidence.audit import Run
from nightgate.schemas import CONTROL_RESULT
from nightgate.session import create_local_df
from tests.support import plain_register
from tests.support.compare import assert_same_rows
from tests.support.deliveries import make_claim_record
from tests.support.rows import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    make_claim_row,
    make_event_row,
    create_events_df,
    create_snapshot_df,
    values,
)

SOUND_RUN, FAULTY_RUN, EMPTY_RUN = map(Run.scheduled, (DAY_1, DAY_2, DAY_3))


@pytest.fixture
def loaded(spark, warehouse):
    """Load a valid batch and an invalid one with negative amounts, a duplicate claim and an unapproved event type."""
    valid_rows = [
        make_claim_row(DAY_1, "A", (None, 0, 0), pii_class=None),
        make_claim_row(DAY_1, " "),
        make_claim_row(DAY_1, " "),
    ]
    invalid_rows = [
        make_claim_row(DAY_2, "A", (-5, 0, -5)),
        make_claim_row(DAY_2, "B"),
        make_claim_row(DAY_2, " b ", (100, 40, 60.02)),
    ]
    warehouse["raw_snapshot"].append(
        create_snapshot_df(spark, *valid_rows, *invalid_rows)
    )
    events = [
        make_event_row(DAY_1, "A"),
        make_event_row(DAY_2, "A", event_type="ADJUSTMENT"),
    ]
    warehouse["raw_events"].append(create_events_df(spark, *events))
    return warehouse


def make_sql_control(sql_text: str, **overrides) -> Control:
    return Control("WRITTEN", "sql", sql_text=sql_text, **overrides)


def test_sign_procedure_blocks_on_severity_and_ignores_errors(spark, loaded):
    existing_results = [
        {
            "run_id": SOUND_RUN.run_id,
            "status": "FAIL",
            "severity": "BLOCK",
            "blocking_flag": False,
        },
        {
            "run_id": EMPTY_RUN.run_id,
            "status": "ERROR",
            "severity": "BLOCK",
            "blocking_flag": True,
        },
    ]
    loaded["control_result"].append(
        create_local_df(spark, existing_results, CONTROL_RESULT)
    )
    verdicts_df = run_sign_procedure(loaded, [SOUND_RUN, FAULTY_RUN, EMPTY_RUN])
    assert values(verdicts_df, "batch_date", "sign_status", "verdict") == [
        (DAY_1, "PASS", "FAIL"),
        (DAY_2, "FAIL", "FAIL"),
        (DAY_3, "PASS", "PASS"),
    ]
    assert loaded["control_result"].read().count() == 5 and values(
        loaded["control_exceptions"], "claim_id"
    ) == ["A"]


@pytest.mark.parametrize(
    "entry", [{"id": "X", "sql_path": "../outside.sql"}, {"id": "X", "treshold": 1}]
)
def test_register_file_rejects_path_traversal_and_unknown_keys(spark, tmp_path, entry):
    (tmp_path / "controls.json").write_text(json.dumps([entry]))
    with pytest.raises(ValueError, match="outside|unknown keys"):
        read_register_file(spark, tmp_path / "controls.json")


def test_recheck_compares_with_previous_batch_across_date_gaps(spark, loaded):
    loaded["raw_snapshot"].append(create_snapshot_df(spark, make_claim_row(DAY_4, "A")))
    row_decrease_expr = (
        "count_if(batch_date = :prev_batch_date) - count_if(batch_date = :batch_date)"
    )
    row_count_control = Control(
        "U1",
        "sql",
        sql_text=f"SELECT greatest({row_decrease_expr}, 0) AS fail_count FROM raw_snapshot",
    )
    report_df = recheck_history(loaded, [row_count_control], time(12))
    comparisons = values(report_df, "batch_date", "prev_batch_date", "status")
    assert comparisons[1:] == [(DAY_2, DAY_1, "PASS"), (DAY_4, DAY_2, "FAIL")]
    expected_exception_row = (
        "run_2026-03-05_120000",
        "batch_exception_2",
        '{"previous": "2026-03-03", "rows": null}',
        "BLOCK",
    )
    assert values(
        loaded["control_exceptions"], "run_id", "claim_id", "error_message", "severity"
    ) == [expected_exception_row]
    assert loaded["control_result"].read().count() == 3


def test_register_recheck_matches_duckdb(spark, data_root, tmp_path):
    snapshot = pq.read_table(data_root / "sf0.001/raw_snapshot.parquet")
    batch_dates = sorted(set(snapshot["batch_date"].drop_null().to_pylist()))[1::12]
    pq.write_table(
        snapshot.filter(pc.field("batch_date").isin(batch_dates)),
        tmp_path / "raw_snapshot.parquet",
    )
    for name in ("raw_events.parquet", "control_register.parquet"):
        (tmp_path / name).symlink_to(data_root / "sf0.001" / name)

    expected = []
    result_columns = ["status", "total_count", "fail_count", "variance"]
    for prev_batch_date, batch_date in zip(
        [batch_dates[0] - timedelta(1), *batch_dates], batch_dates
    ):
        for entry in plain_register.entries(str(tmp_path)):
            if entry["enabled"] and entry["control_type"] == "sql":
                result = plain_register.evaluate_sql_control(
                    entry,
                    str(tmp_path),
                    batch_date,
                    prev_batch_date=str(prev_batch_date),
                )
                expected.append(
                    (
                        batch_date,
                        entry["entry_no"],
                        prev_batch_date,
                        *map(result.get, result_columns),
                    )
                )
    recheck_df = register_recheck(spark, str(tmp_path))
    assert_same_rows(
        recheck_df.select("batch_date", "entry_no", "prev_batch_date", *result_columns),
        expected,
    )
