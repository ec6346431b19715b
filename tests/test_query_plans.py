"""Test the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest

from nightgate.controls import register
from nightgate.controls.table_checks import check_batches
from nightgate.curation import claims
from nightgate.evidence import queries as evidence
from nightgate.marts import queries as marts
from nightgate.monitoring import queries as monitoring
from nightgate.sources.tables import read_table
from tests.support.compare import get_final_plan


@pytest.fixture
def tables(data_root) -> str:
    return str(data_root / "sf0.001")


def shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def test_row_rules_share_one_scan_and_uniqueness_check_adds_one_shuffle(spark, tables):
    snapshot_df = read_table(spark, tables, "raw_snapshot")
    rules = [register.NON_NEGATIVE, *register.RULE_LIBRARY]
    plans = [
        get_final_plan(check_batches(snapshot_df, controls))
        for controls in (rules, [*rules, register.UNIQUE_CLAIM])
    ]
    assert [(plan.count("FileScan"), shuffles(plan)) for plan in plans] == [
        (1, 1),
        (1, 2),
    ]
    assert "injury_code" not in plans[1]


@pytest.mark.parametrize(
    ("reduce", "step"),
    [(claims.last_loaded_rows, "partial_max"), (claims.final_rows, "WindowGroupLimit")],
)
def test_claims_are_deduplicated_map_side_before_single_shuffle(
    spark, tables, reduce, step
):
    plan = get_final_plan(reduce(read_table(spark, tables, "raw_snapshot")))
    assert shuffles(plan) == 1 and step in plan.partition("- Exchange ")[2]


def test_claims_mart_scan_is_pruned_to_three_columns(spark, tables):
    (columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]", get_final_plan(marts.claims_mart(spark, tables))
    )
    assert (
        re.sub(r"#\d+", "", columns) == "batch_date,claim_amount_incurred,claim_status"
    )


def test_recent_run_filter_is_pushed_down_to_evidence_scans(spark, tables):
    scans = re.findall(
        r"FileScan .*", get_final_plan(evidence.evidence_recent(spark, tables))
    )
    assert scans and all(
        re.search(r"PushedFilters: \[[^\]]*In\(run_id", scan) for scan in scans
    )


@pytest.mark.parametrize(
    "query",
    [
        evidence.control_log,
        evidence.run_history,
        evidence.evidence_triage,
        monitoring.payment_reconciliation,
        monitoring.events_as_of_snapshot,
        monitoring.status_chain_breaks,
    ],
)
def test_ranks_and_temporal_joins_avoid_single_partition_cross_joins_and_python_udfs(
    spark, tables, query
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|Arrow",
        get_final_plan(query(spark, tables)),
    )
