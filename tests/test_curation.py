"""Test table state across multiple merges, which a single comparison with reference SQL cannot cover."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from nightgate.curation.claims import collect_batch_dates, promote_dates
from nightgate.curation.classification import (
    COLUMN_CLASSES,
    get_column_classes,
    publish_extracts,
    tag_columns,
)
from nightgate.curation.dimensions import add_new_keys
from nightgate.curation.events import merge_events
from nightgate.curation.quarantine import quarantine_and_promote
from nightgate.curation.status_history import (
    extend_status_history,
    build_status_periods,
)
from nightgate.marts.daily import kpi_view_name, refresh_mart
from nightgate.plans import layers
from nightgate.sources.warehouse import CORE_TABLES
from tests.support.awkward_tables import write_awkward_tables
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    DAY_1,
    DAY_2,
    DAY_3,
    LOADED_AT,
    make_claim_row,
    make_event_row,
    create_events_df,
    create_snapshot_df,
    values,
)


def test_promotion_matches_ids_exactly_and_replaying_old_batch_reverts_claims(
    spark, warehouse
):
    initial_rows = [
        make_claim_row(DAY_1, "A"),
        make_claim_row(DAY_1, "a"),
        make_claim_row(DAY_1, None),
        make_claim_row(DAY_1, None),
    ]
    raw_df = create_snapshot_df(spark, *initial_rows, make_claim_row(DAY_2, "A"))
    table = warehouse["curated_claims"]
    assert promote_dates(table, raw_df, [DAY_1, DAY_2]) == {DAY_1: 2, DAY_2: 1}
    assert values(table, "claim_id", "batch_date") == [
        (None, DAY_1),
        ("A", DAY_2),
        ("a", DAY_1),
    ]
    promote_dates(table, raw_df, [DAY_1])
    assert values(table, "claim_id", "batch_date") == [
        (None, DAY_1),
        (None, DAY_1),
        ("A", DAY_1),
        ("a", DAY_1),
    ]


def test_mart_refresh_updates_views_and_retains_rows_for_dates_without_claims(
    spark, warehouse
):
    raw_df = create_snapshot_df(
        spark,
        make_claim_row(DAY_1, "A"),
        make_claim_row(DAY_2, "A", claim_status="DENIED"),
    )
    layers.set_up_warehouse(warehouse)
    refresh_times = [datetime(2026, 3, 3), datetime(2026, 3, 4)]
    for batch_date, refresh_ts in zip([DAY_1, DAY_2], refresh_times, strict=True):
        promote_dates(warehouse["curated_claims"], raw_df, [batch_date])
        refresh_mart(warehouse, refresh_ts)
    assert values(warehouse["daily_mart"], "claim_count", "refresh_ts") == [
        (1, refresh_times[0]),
        (1, refresh_times[1]),
    ]
    assert_same_rows(
        spark.table(kpi_view_name(warehouse, "denial_rate")),
        [(DAY_1, 0.0), (DAY_2, 1.0)],
    )


def test_event_merge_is_idempotent_and_applies_corrections_without_rewriting_files(
    spark, warehouse
):
    january_date = date(2026, 1, 5)
    payment_fields = {"event_ts": "2026-01-04 10:00:00", "event_type": "PAYMENT"}
    initial_rows = [
        make_event_row(january_date, "OLD"),
        make_event_row(DAY_1, "A", **payment_fields, amount_delta="1"),
        make_event_row(DAY_1, None),
    ]
    table = warehouse["curated_events"]
    merge_events(warehouse, create_events_df(spark, *initial_rows))
    initial_locations = table.locations()

    merge_events(
        warehouse,
        create_events_df(
            spark,
            make_event_row(date(2026, 3, 9), "A", **payment_fields, amount_delta="2"),
        ),
    )
    assert initial_locations and set(initial_locations) < set(table.locations())

    merge_events(warehouse, create_events_df(spark, *initial_rows))
    assert values(table, "claim_id", "amount_delta") == [
        ("A", Decimal(2)),
        ("OLD", None),
    ]
    assert values(warehouse["quarantined_events"], "reason") == [
        "Missing or unreadable: claim_id"
    ]


def test_dimension_load_does_not_update_existing_keys(spark, warehouse):
    add_new_keys(
        warehouse,
        "policy",
        create_snapshot_df(spark, make_claim_row(DAY_1, "A", policy_id="P")),
    )
    earlier_ts = datetime(2020, 1, 1)
    snapshot_df = create_snapshot_df(
        spark,
        *[
            make_claim_row(DAY_1, "A", policy_id=key, loaded_at=earlier_ts)
            for key in ("P", "Q", None)
        ],
    )
    assert values(add_new_keys(warehouse, "policy", snapshot_df), "policy_id") == ["Q"]
    assert add_new_keys(warehouse, "policy", snapshot_df).isEmpty()
    assert_same_rows(
        warehouse["dim_policy"].read(), [("P", LOADED_AT), ("Q", earlier_ts)]
    )


def test_incremental_status_history_matches_full_rebuild(spark, warehouse, tmp_path):
    write_awkward_tables(tmp_path)
    raw_df = spark.read.parquet(str(tmp_path / "raw_snapshot.parquet"))
    table = warehouse["claim_status_history"]
    batch_dates = collect_batch_dates(raw_df)
    for dates_to_load in (
        batch_dates[:2],
        batch_dates[2:3],
        batch_dates[2:3],
        batch_dates[5:],
        batch_dates[3:5],
    ):
        extend_status_history(table, raw_df, dates_to_load)
    assert_same_rows(table.read(), build_status_periods(raw_df))


def test_late_arriving_batch_splits_existing_status_period(spark, warehouse):
    raw_df = create_snapshot_df(
        spark,
        make_claim_row(DAY_1, "A"),
        make_claim_row(DAY_2, "A", claim_status="DENIED"),
        make_claim_row(DAY_3, "A"),
    )
    for batch_date in (DAY_1, DAY_3, DAY_2):
        extend_status_history(warehouse["claim_status_history"], raw_df, [batch_date])
    periods = values(
        warehouse["claim_status_history"], "period_no", "claim_status", "valid_to"
    )
    assert periods == [(1, "OPEN", DAY_2), (2, "DENIED", DAY_3), (3, "OPEN", None)]


def test_quarantine_and_promote_is_idempotent_and_preserves_other_batches(
    spark, warehouse
):
    quarantine_and_promote(
        warehouse,
        create_snapshot_df(spark, make_claim_row(DAY_1, "OLD", pii_class="?")),
    )
    rows = [
        make_claim_row(DAY_2, "A"),
        make_claim_row(DAY_2, "A"),
        make_claim_row(DAY_2, "B", (-1, 0, 0)),
        make_claim_row(None, "C"),
    ]
    for _ in range(2):
        summary_df = quarantine_and_promote(warehouse, create_snapshot_df(spark, *rows))
    assert values(summary_df, "disposition") == [
        "DUPLICATE",
        "NEGATIVE_AMOUNT",
        "NO_KEY",
        "PROMOTED",
    ]
    assert values(warehouse["quarantined_claims"], "claim_id") == ["A", "B", "C", "OLD"]
    assert values(warehouse["curated_claims"], "claim_id") == ["A"]


def test_column_classes_persist_in_parquet_metadata(spark, warehouse):
    table = warehouse["classified_snapshot"]
    table.overwrite(tag_columns(create_snapshot_df(spark, make_claim_row(DAY_1, "A"))))
    assert get_column_classes(spark.read.parquet(*table.locations())) == COLUMN_CLASSES


def test_extract_partition_excludes_data_above_its_clearance(spark, tmp_path):
    rows = [
        make_claim_row(DAY_1, str(level), customer_id="U", pii_class=level)
        for level in ("NONE", "LOW", "HIGH", None)
    ]
    publish_extracts(create_snapshot_df(spark, *rows), str(tmp_path / "out"))
    low_clearance_df = spark.read.parquet(str(tmp_path / "out" / "clearance=LOW"))
    assert values(low_clearance_df, "claim_id", "customer_id") == [
        ("LOW", None),
        ("NONE", None),
    ]


def test_setup_preserves_rows_and_reset_leaves_tables_writable(spark, warehouse):
    layers.reset_data_layers(warehouse)
    assert not any(warehouse[name].exists() for name in CORE_TABLES)
    layers.set_up_warehouse(warehouse)
    raw_table = warehouse["raw_snapshot"]
    raw_table.append(
        create_snapshot_df(spark, make_claim_row(DAY_1, "A")), {"some file": "some run"}
    )
    layers.set_up_warehouse(warehouse)
    assert values(raw_table, "claim_id") == ["A"]

    layers.reset_data_layers(warehouse)
    assert (
        raw_table.schema == CORE_TABLES["raw_snapshot"].schema
        and not raw_table.receipts
    )
    raw_table.append(create_snapshot_df(spark, make_claim_row(DAY_1, "B")))
    assert (
        values(raw_table, "claim_id") == ["B"]
        and spark.table(kpi_view_name(warehouse, "rtw_rate")).isEmpty()
    )
