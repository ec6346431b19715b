"""End-to-end tests for the nightly and backfill jobs, from source files to KPIs, including crash recovery."""

from __future__ import annotations

from datetime import datetime

import pytest

from nightgate.controls.register import CLOSED_HAS_DATE, DEFAULT_CONTROLS, Control
from nightgate.evidence.audit import scheduled_start
from nightgate.marts.daily import kpi_view_name
from nightgate.plans.derived import extend_derived_tables
from nightgate.plans.layers import reset_data_layers
from nightgate.plans.nightly import run_backfill, run_nightly
from nightgate.plans.resume import finish_stopped_runs
from nightgate.schemas import EVENT_FIELDS, FILE_LINEAGE, TEXT, TIME, layout
from nightgate.session import create_local_df
from nightgate.sources.warehouse import Warehouse
from tests.support.awkward_tables import TABLE_SCHEMAS, write_awkward_tables
from tests.support.compare import assert_same_rows
from tests.support.deliveries import (
    FIELD_NAMES,
    make_claim_record,
    event,
    write_file,
    write_nightly_files,
)
from tests.support.plain_model import ReferenceWarehouse, read_logged_files, write_files
from tests.support.rows import (
    DAY_1,
    DAY_2,
    DAY_3,
    SimulatedCrash,
    stopping_before,
    values,
)


@pytest.fixture
def sound_night(drop_path):
    """Write a batch that passes with a warning. Its null-ID row would be duplicated if it were merged twice."""
    claims = [
        make_claim_record(DAY_1, "A", claim_status="PAID"),
        make_claim_record(DAY_1, "NULL"),
    ]
    write_nightly_files(
        drop_path, DAY_1, claims, [event(DAY_1, "A", event_type="ADJUSTMENT")]
    )


def assert_promoted_once(warehouse: Warehouse) -> None:
    ((run_id, status, record_count),) = values(
        warehouse["run_audit"], "run_id", "status", "record_count"
    )
    assert (status, record_count) == ("PASSED", 2)
    assert values(warehouse["promotion_history"], "run_id", "status") == [
        (run_id, "PROMOTED")
    ]
    assert (
        values(warehouse["control_result"], "run_id", "status")
        == [(run_id, "FAIL")] + [(run_id, "PASS")] * 7
    )
    assert values(warehouse["control_exceptions"], "control_id") == ["C5_EVENT_DOMAIN"]
    assert values(warehouse["load_log"], "status") == ["LOADED", "LOADED"]
    assert values(warehouse["raw_events"], "col_2") == ["A"]
    assert values(warehouse["raw_snapshot"], "claim_id") == [None, "A"]
    assert values(warehouse["curated_claims"], "claim_id") == [None, "A"]
    assert values(
        warehouse.spark.table(kpi_view_name(warehouse, "rtw_rate")),
        "batch_date",
        "rtw_rate",
    ) == [(DAY_1, 0.5)]


def test_valid_batch_is_promoted_once_and_changed_file_is_blocked(
    warehouse, drop_path, open_drop, sound_night
):
    for _ in range(2):
        assert run_nightly(warehouse, open_drop(), DAY_1)
    assert_promoted_once(warehouse)

    write_file(drop_path, "snapshot", DAY_1, [make_claim_record(DAY_1, "B")])
    assert not run_nightly(warehouse, open_drop(), DAY_1)
    row_count_results = (
        warehouse["control_result"].read().filter("control_id = 'C3_RECON_ROWCOUNT'")
    )
    assert values(row_count_results, "status", "variance") == [
        ("FAIL", 2.0),
        ("PASS", 0.0),
    ]
    assert values(warehouse["curated_claims"], "claim_id") == [None, "A"]


def test_writes_are_applied_exactly_once_after_crash_at_each_step(
    spark, warehouse, open_drop, sound_night
):
    initial_writes = [
        "run_audit",
        "raw_snapshot",
        "raw_events",
        "load_log",
        "control_exceptions",
        "control_result",
    ]
    for table in [
        *initial_writes,
        "curated_claims",
        "daily_mart",
        "promotion_history",
        "run_audit",
    ]:
        with stopping_before(table), pytest.raises(SimulatedCrash):
            run_nightly(Warehouse(spark, warehouse.root), open_drop(), DAY_1)
    assert run_nightly(warehouse, open_drop(), DAY_1)
    assert_promoted_once(warehouse)


def test_interrupted_run_resumes_without_source_files(
    warehouse, open_drop, sound_night
):
    with stopping_before("curated_claims"), pytest.raises(SimulatedCrash):
        run_nightly(warehouse, open_drop(), DAY_1)
    with stopping_before("run_audit"), pytest.raises(SimulatedCrash):
        finish_stopped_runs(warehouse)
    resumed_runs = finish_stopped_runs(warehouse)
    assert values(resumed_runs, "file_checks_passed", "status", "record_count") == [
        (True, "PASSED", 2)
    ]
    assert_promoted_once(warehouse)
    assert finish_stopped_runs(warehouse).isEmpty()


def test_negative_amount_and_blank_id_block_batch_and_record_evidence(
    warehouse, drop_path, open_drop
):
    negative_claim = make_claim_record(
        DAY_1, "B", claim_amount_incurred="-500", reserve_amount="-500"
    )
    write_nightly_files(
        drop_path,
        DAY_1,
        [make_claim_record(DAY_1, "A"), negative_claim, make_claim_record(DAY_1, "")],
    )
    assert not run_nightly(warehouse, open_drop(), DAY_1)

    results = warehouse["control_result"].read()
    assert results.count() == 8
    assert values(
        results.filter("status <> 'PASS'"), "control_id", "total_count", "fail_count"
    ) == [
        ("C1_SCHEMA", 2, 1),
        ("C2_DQ_NON_NEGATIVE", 3, 1),
        ("C7_PROMOTION_GATE", 6, 2),
    ]
    assert values(
        warehouse["control_exceptions"], "claim_id", "src_file_row_number"
    ) == [("B", 2)]
    violations = values(
        warehouse["contract_violations"], "line_no", "column_name", "keyword"
    )
    assert violations == [(4, "claim_id", "minLength")]
    assert values(warehouse["run_audit"], "status", "record_count") == [("FAILED", 0)]
    assert warehouse["raw_snapshot"].read().count() == 3
    assert not any(
        warehouse[name].exists()
        for name in ("curated_claims", "daily_mart", "promotion_history")
    )


def test_missing_column_fails_load_and_corrected_file_starts_new_run(
    warehouse, drop_path, open_drop
):
    write_nightly_files(drop_path, DAY_1, [])
    header = [name for name in FIELD_NAMES["snapshot"] if name != "policy_id"]
    write_file(drop_path, "snapshot", DAY_1, [make_claim_record(DAY_1, "A")], header)
    assert not run_nightly(
        warehouse, open_drop(), DAY_1, started_at=datetime(2026, 3, 3, 2, 15)
    )
    assert (
        not warehouse["raw_snapshot"].exists() and not warehouse["raw_events"].exists()
    )
    assert values(warehouse["control_result"], "status") == ["FAIL"] + ["SKIP"] * 8

    write_file(drop_path, "snapshot", DAY_1, [make_claim_record(DAY_1, "A")])
    assert run_nightly(
        warehouse, open_drop(), DAY_1, started_at=datetime(2026, 3, 4, 2, 15)
    )
    (first_id, first_status), (second_id, second_status) = values(
        warehouse["run_audit"], "run_id", "status"
    )
    assert (first_status, second_status) == (
        "FAILED",
        "PASSED",
    ) and first_id != second_id


def test_backfill_matches_sequential_nightly_runs(
    spark, tmp_path, drop_path, open_drop
):
    write_awkward_tables(tmp_path, seed=3)
    files = read_logged_files(str(tmp_path))
    reference = ReferenceWarehouse.of(str(tmp_path))
    write_files(drop_path, files)
    warehouse = Warehouse.sandbox(
        spark, str(tmp_path), "raw_snapshot", "raw_events", "curated_claims"
    )
    outcomes = run_backfill(
        warehouse, open_drop(), clock=scheduled_start, days_per_step=10
    )
    assert_same_rows(outcomes, reference.backfill(files))
    assert set(values(outcomes, "outcome")) == {
        "MISSING_FILES",
        "LOAD_FAILED",
        "BLOCKED",
        "PROMOTED",
    }
    assert_same_rows(warehouse["curated_claims"].read(), reference.curated_rows())


def test_restarted_backfill_resumes_and_retries_failed_dates_on_request(
    warehouse, drop_path, open_drop
):
    for day in (DAY_1, DAY_3):
        write_nightly_files(
            drop_path,
            day,
            [make_claim_record(day, f"OF_{day.day}"), make_claim_record(day, "NULL")],
        )
    with stopping_before("curated_claims", write_no=2), pytest.raises(SimulatedCrash):
        run_backfill(warehouse, open_drop(), clock=scheduled_start, days_per_step=2)
    assert values(warehouse["run_audit"], "batch_date", "status") == [
        (DAY_1, "PASSED"),
        (DAY_2, "FAILED"),
        (DAY_3, "STARTED"),
    ]

    write_nightly_files(drop_path, DAY_2, [make_claim_record(DAY_2, "OF_3")])
    outcomes = run_backfill(
        warehouse, open_drop(), clock=scheduled_start, rerun=["FAILED"]
    )
    assert values(outcomes, "outcome", "snapshot_rows") == [
        ("PROMOTED", 1),
        ("PROMOTED", 2),
        ("PROMOTED", 2),
    ]
    assert values(warehouse["run_audit"], "status") == [
        "FAILED",
        "PASSED",
        "PASSED",
        "PASSED",
    ]
    for table in ("raw_snapshot", "curated_claims"):
        assert values(warehouse[table], "claim_id") == [
            None,
            None,
            "OF_2",
            "OF_3",
            "OF_4",
        ]


def test_rebuild_after_reset_reloads_files_and_preserves_audit_history(
    warehouse, open_drop, sound_night
):
    run_nightly(warehouse, open_drop(), DAY_1)
    reset_data_layers(warehouse)
    assert not extend_derived_tables(warehouse, DAY_1)

    outcomes = run_backfill(warehouse, open_drop(), rerun=["PASSED"])
    assert values(outcomes, "outcome", "snapshot_rows", "record_count") == [
        ("PROMOTED", 2, 2)
    ]
    assert values(warehouse["run_audit"], "status") == ["PASSED", "PASSED"]
    for _ in range(2):
        assert extend_derived_tables(warehouse, DAY_1)
    derived_tables = [
        "curated_events",
        "dim_policy",
        "dim_customer",
        "claim_status_history",
        "policy_mart",
        "batch_sketches",
    ]
    assert [warehouse[name].read().count() for name in derived_tables] == [
        1,
        1,
        1,
        1,
        1,
        3,
    ]


@pytest.mark.parametrize("days_per_step", [1, 31])
def test_curated_claims_control_sees_earlier_batches_for_any_step_size(
    warehouse, drop_path, open_drop, days_per_step
):
    for day in (DAY_1, DAY_2):
        write_nightly_files(drop_path, day, [make_claim_record(day, "A")])
    empty_table_control = Control(
        "U1", "sql", sql_text="SELECT count(*) AS fail_count FROM curated_claims"
    )
    warehouse["curated_claims"].create()
    outcomes = run_backfill(
        warehouse,
        open_drop(),
        controls=[empty_table_control],
        days_per_step=days_per_step,
    )
    assert values(outcomes, "batch_date", "outcome") == [
        (DAY_1, "PROMOTED"),
        (DAY_2, "BLOCKED"),
    ]


def test_resume_does_not_promote_run_blocked_before_crash(
    warehouse, drop_path, open_drop
):
    write_nightly_files(
        drop_path, DAY_1, [make_claim_record(DAY_1, "A", claim_status="CLOSED")]
    )
    with stopping_before("run_audit", write_no=2), pytest.raises(SimulatedCrash):
        run_nightly(warehouse, open_drop(), DAY_1, [*DEFAULT_CONTROLS, CLOSED_HAS_DATE])
    assert values(finish_stopped_runs(warehouse), "file_checks_passed", "status") == [
        (True, "FAILED")
    ]
    results = warehouse["control_result"].read()
    assert results.count() == 9 and values(
        results.filter("control_id = 'C7_PROMOTION_GATE'"), "status"
    ) == ["FAIL"]
    assert not warehouse["curated_claims"].exists()


def test_nightly_run_loads_alternate_schemas_by_position(
    spark, warehouse, drop_path, open_drop
):
    schemas = {
        "raw_snapshot": TABLE_SCHEMAS["raw_snapshot_legacy"],
        "raw_events": layout(
            layout(**dict.fromkeys(EVENT_FIELDS.names, TEXT)),
            FILE_LINEAGE,
            loaded_at=TIME,
        ),
        "control_result": TABLE_SCHEMAS["control_result_legacy"],
    }
    for name, schema in schemas.items():
        warehouse[name].overwrite(create_local_df(spark, [], schema))
    write_nightly_files(
        drop_path,
        DAY_1,
        [make_claim_record(DAY_1, "A", close_date="soon")],
        [event(DAY_1, "A")],
    )
    assert run_nightly(warehouse, open_drop(), DAY_1)
    assert values(warehouse["raw_snapshot"], "col_3", "col_17", "col_24") == [
        ("A", "soon", "100.00")
    ]
    assert values(
        warehouse["raw_events"].read(batch_date=[DAY_1]), "batch_date", "claim_id"
    ) == [(str(DAY_1), "A")]
    assert values(warehouse["curated_claims"], "claim_id", "claim_amount_incurred") == [
        ("A", 100)
    ]
    assert values(warehouse["control_result"], "status") == ["PASS"] * 8
    assert all(
        warehouse[name].read().schema == schema for name, schema in schemas.items()
    )
