"""Tests for correcting, rolling back, retrying and salvaging batches after their nightly run."""

from __future__ import annotations

from datetime import datetime

import pytest

from nightgate.curation.claims import merge_dates, get_promoted_dates
from nightgate.curation.dimensions import add_new_keys
from nightgate.evidence.audit import Run, open_runs
from nightgate.marts.daily import refresh_mart
from nightgate.plans import duckdb_sql, queries
from nightgate.plans.corrections import apply_corrections
from nightgate.plans.derived import extend_derived_tables
from nightgate.plans.nightly import run_nightly
from nightgate.plans.replay import retry_batches, salvage_date
from nightgate.plans.rollback import roll_back_dates
from tests.support.compare import assert_matches_sql
from tests.support.deliveries import make_claim_record, write_nightly_files
from tests.support.rows import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    SimulatedCrash,
    make_claim_row,
    make_event_row,
    create_events_df,
    create_snapshot_df,
    stopping_before,
    values,
)


def test_corrected_file_unblocks_batch_exactly_once_despite_crashes(
    warehouse, drop_path, open_drop
):
    write_nightly_files(
        drop_path,
        DAY_1,
        [
            make_claim_record(DAY_1, "A"),
            make_claim_record(DAY_1, "B", reserve_amount="-1"),
        ],
    )
    assert not run_nightly(warehouse, open_drop(), DAY_1)
    write_nightly_files(drop_path, DAY_1, [make_claim_record(DAY_1, "B")])
    write_nightly_files(drop_path, DAY_2, [make_claim_record(DAY_2, "NEVER_LOADED")])
    drop_folder = open_drop()
    for table, expected_raw_ids in [
        ("raw_snapshot", ["A", "B"]),
        ("raw_events", ["B"]),
        ("daily_mart", ["B"]),
    ]:
        with stopping_before(table), pytest.raises(SimulatedCrash):
            apply_corrections(warehouse, drop_folder)
        assert values(warehouse["raw_snapshot"], "claim_id") == expected_raw_ids

    for _ in range(2):
        assert apply_corrections(warehouse, drop_folder).collect() == [
            (DAY_1, False, "PROMOTED", 2, 1, 1, 1, [], 1, 100)
        ]
    assert values(
        warehouse["replaced_snapshot"], "claim_id", "src_file_row_number"
    ) == [("A", 1), ("B", 2)]
    assert values(warehouse["run_audit"], "status") == ["FAILED", "PASSED"]
    assert (
        values(warehouse["curated_claims"], "claim_id") == ["B"]
        and warehouse["control_result"].read().count() == 16
    )


def test_rejected_correction_leaves_data_unchanged(
    spark, warehouse, drop_path, open_drop
):
    existing_row = make_claim_row(
        DAY_1, "A", src_filename="stage/CLAIMS_SNAPSHOT_20260302.csv.gz"
    )
    warehouse["raw_snapshot"].append(create_snapshot_df(spark, existing_row))
    write_nightly_files(
        drop_path, DAY_1, [make_claim_record(DAY_1, "B", loss_date="never")]
    )
    assert apply_corrections(warehouse, open_drop()).collect() == [
        (DAY_1, True, "LOAD_FAILED", 0, 0, 0, 0, [], 0, 0)
    ]
    assert values(warehouse["raw_snapshot"], "claim_id") == ["A"]


@pytest.mark.parametrize(
    "calls", [[[DAY_2, DAY_3]] * 2, [[DAY_2], [DAY_3]], [[DAY_3], [DAY_2]]]
)
def test_rollback_is_idempotent_and_order_independent(spark, warehouse, calls):
    curated = warehouse["curated_claims"]
    baseline = curated.append(
        create_snapshot_df(
            spark,
            make_claim_row(DAY_4, "OLD"),
            make_claim_row(DAY_2, None, claim_status="PAID"),
        )
    )
    ids_by_date = {
        DAY_1: ["A", None],
        DAY_2: ["A", "OLD", "NEW", "LATER", None],
        DAY_3: ["A", "NEW"],
        DAY_4: ["LATER"],
    }
    raw_df = create_snapshot_df(
        spark,
        *(
            make_claim_row(day, claim_id)
            for day, ids in ids_by_date.items()
            for claim_id in ids
        ),
    )
    merge_dates(curated, warehouse["raw_snapshot"].append(raw_df), ids_by_date)
    refresh_mart(warehouse)

    for dates in calls:
        roll_back_dates(warehouse, dates, baseline)
    expected = [
        (None, DAY_1),
        (None, DAY_2),
        ("A", DAY_1),
        ("LATER", DAY_4),
        ("OLD", DAY_4),
    ]
    assert values(curated, "claim_id", "batch_date") == expected and get_promoted_dates(
        curated
    ) == {DAY_1, DAY_4}
    mart_rows = values(
        warehouse["daily_mart"], "batch_date", "claim_count", "paid_claim_count"
    )
    assert mart_rows == [(DAY_1, 2, 0), (DAY_2, 1, 1), (DAY_4, 2, 0)]
    assert values(warehouse["promotion_history"], "status") == ["WITHDRAWN"] * 2


def test_rollback_removes_date_from_derived_tables_despite_crash(spark, warehouse):
    load_times = {day: datetime(2026, 3, day.day, 23) for day in (DAY_1, DAY_2, DAY_3)}
    states = [(DAY_1, "A", "OPEN"), (DAY_2, "A", "DENIED"), (DAY_3, "A", "OPEN")]
    states += [(DAY_2, "BAD", "OPEN"), (DAY_2, "B", "OPEN"), (DAY_3, "B", "OPEN")]
    rows = [
        make_claim_row(
            day,
            key,
            claim_status=status,
            policy_id=key,
            customer_id=key,
            loaded_at=load_times[day],
        )
        for day, key, status in states
    ]
    payments = [
        (DAY_1, "A", "10"),
        (DAY_2, "A", "99"),
        (DAY_2, "BAD", "5"),
        (DAY_2, "B", "1"),
        (DAY_3, "B", "2"),
    ]
    events = [
        make_event_row(day, key, event_ts="2026-03-01 09:00:00", amount_delta=amount)
        for day, key, amount in payments
    ]
    warehouse["raw_events"].append(create_events_df(spark, *events))
    merge_dates(
        warehouse["curated_claims"],
        warehouse["raw_snapshot"].append(create_snapshot_df(spark, *rows)),
        load_times,
    )
    prior_load_time = datetime(2025, 1, 1)
    add_new_keys(
        warehouse,
        "customer",
        create_snapshot_df(spark, {"customer_id": "BAD", "loaded_at": prior_load_time}),
    )
    assert all(extend_derived_tables(warehouse, day) for day in load_times)

    with stopping_before("dim_policy"), pytest.raises(SimulatedCrash):
        roll_back_dates(warehouse, [DAY_2])
    roll_back_dates(warehouse, [DAY_2])
    first_seen = [("A", load_times[DAY_1]), ("B", load_times[DAY_3])]
    assert values(warehouse["dim_policy"], "policy_id", "first_seen_at") == first_seen
    assert values(warehouse["dim_customer"], "customer_id", "first_seen_at") == [
        *first_seen,
        ("BAD", prior_load_time),
    ]
    assert values(warehouse["curated_events"], "claim_id", "amount_delta") == [
        ("A", 10),
        ("B", 2),
    ]
    periods = values(
        warehouse["claim_status_history"],
        "claim_id",
        "claim_status",
        "valid_from",
        "nights",
    )
    assert periods == [("A", "OPEN", DAY_1, 2), ("B", "OPEN", DAY_3, 1)]
    assert set(values(warehouse["batch_sketches"], "batch_date")) == {DAY_1, DAY_3}
    assert values(warehouse["policy_mart"], "policy_id") == ["A", "B"]
    assert not extend_derived_tables(warehouse, DAY_2)

    roll_back_dates(warehouse, [DAY_1, DAY_3])
    emptied_tables = [
        "curated_events",
        "dim_policy",
        "claim_status_history",
        "batch_sketches",
        "policy_mart",
    ]
    assert all(warehouse[name].read().isEmpty() for name in emptied_tables)


def test_retry_gets_unique_run_id_and_leaves_earlier_runs_unchanged(spark, warehouse):
    retry_time = datetime(2026, 3, 9, 2, 15)
    warehouse["raw_snapshot"].append(
        create_snapshot_df(
            spark, make_claim_row(DAY_1, "A"), make_claim_row(DAY_2, "A", (-1, 0, 0))
        )
    )
    open_runs(warehouse, [Run.scheduled(DAY_1)])
    with stopping_before("curated_claims"), pytest.raises(SimulatedCrash):
        retry_batches(warehouse, retry_time)
    retry_batches(warehouse, retry_time)
    assert values(warehouse["run_audit"], "run_id", "status", "record_count") == [
        ("run_2026-03-02_021500", "STARTED", 0),
        ("run_2026-03-02_021501", "STARTED", 0),
        ("run_2026-03-02_021502", "PASSED", 1),
        ("run_2026-03-03_021500", "STARTED", 0),
        ("run_2026-03-03_021501", "FAILED", 0),
    ]


def test_audit_after_retrying_all_batches_matches_reference_sql(spark, tables_dir):
    audit_df = queries.run_audit(spark, tables_dir)
    assert_matches_sql(
        audit_df.drop("end_ts", "created_at"),
        duckdb_sql.RUN_AUDIT_WITHOUT_CLOCK_TIMES,
        tables_dir,
    )
    assert (
        spark.read.parquet(f"{tables_dir}/run_audit.parquet")
        .exceptAll(audit_df)
        .isEmpty()
    )


def test_salvaged_batch_is_audited_and_marked_promoted(spark, warehouse):
    warehouse["raw_snapshot"].append(
        create_snapshot_df(
            spark, make_claim_row(DAY_1, "A"), make_claim_row(DAY_1, "B", (-1, 0, 0))
        )
    )
    assert values(salvage_date(warehouse, DAY_1), "disposition") == [
        "NEGATIVE_AMOUNT",
        "PROMOTED",
    ]
    assert values(warehouse["run_audit"], "status", "record_count") == [("PASSED", 1)]
    assert values(warehouse["promotion_history"], "status") == [
        "PROMOTED"
    ] and extend_derived_tables(warehouse, DAY_1)


def test_quarantined_rows_are_excluded_from_derived_tables_and_not_restored_by_rollback(
    spark, warehouse
):
    valid_row = make_claim_row(DAY_1, "A", policy_id="P")
    negative_row = make_claim_row(DAY_1, "B", (-1, 0, 0), policy_id="Q")
    raw_df = warehouse["raw_snapshot"].append(
        create_snapshot_df(
            spark, valid_row, valid_row, negative_row, make_claim_row(DAY_2, "B")
        )
    )
    salvage_date(warehouse, DAY_1)
    merge_dates(warehouse["curated_claims"], raw_df, [DAY_2])
    assert values(roll_back_dates(warehouse, [DAY_2]), "claim_id", "action") == [
        ("B", "REMOVED")
    ]

    assert extend_derived_tables(warehouse, DAY_1)
    assert values(warehouse["claim_status_history"], "claim_id") == ["A"]
    assert values(warehouse["dim_policy"], "policy_id") == ["P"]
