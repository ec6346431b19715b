"""CLI tests against a warehouse with one promoted and one blocked nightly batch."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from pathlib import Path

import pytest

from nightgate.cli import main
from nightgate.reports import REPORTS
from nightgate.sources.warehouse import Warehouse
from tests.support.awkward_tables import write_awkward_tables
from tests.support.deliveries import make_claim_record, write_nightly_files
from tests.support.rows import DAY_1, DAY_2, make_claim_row, create_snapshot_df, values


@dataclass
class CliHarness:
    folder: Path
    exit_codes: list[int]

    def run(self, command: str, *arguments) -> int:
        return main(
            [command, "--warehouse", str(self.folder / "site"), *map(str, arguments)]
        )


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory) -> CliHarness:
    harness = CliHarness(tmp_path_factory.mktemp("cli"), [])
    write_nightly_files(
        harness.folder / "drop",
        DAY_1,
        [
            make_claim_record(DAY_1, "A"),
            make_claim_record(DAY_1, "B", claim_status="PAID"),
        ],
    )
    write_nightly_files(
        harness.folder / "drop",
        DAY_2,
        [
            make_claim_record(DAY_2, "A"),
            make_claim_record(DAY_2, "", reserve_amount="-1"),
        ],
    )
    for batch_date in (DAY_1, DAY_2):
        harness.exit_codes.append(
            harness.run(
                "nightly", "--batch-date", batch_date, "--drop", harness.folder / "drop"
            )
        )
        harness.exit_codes.append(harness.run("derive", "--batch-date", batch_date))
    return harness


def test_exit_code_reflects_batch_status(site):
    assert site.exit_codes == [0, 0, 1, 1]
    assert site.run("check-signs", "--batch-date", DAY_1) == 0
    assert site.run("check-signs", "--batch-date", DAY_2, "--run-id", "by hand") == 1


@pytest.mark.parametrize(
    ("arguments", "shown"),
    [
        (["dashboard"], "Blocked by C1_SCHEMA, C2_DQ_NON_NEGATIVE"),
        (["refresh"], "|0.5 "),
        (["sql", "SELECT concat(count(*), ' events') FROM curated_events"], "1 events"),
        (["arrivals", "--drop", "drop"], "|2026-03-03|true "),
        (["manifest", "--drop", "drop"], "|claims_snapshot_20260302.csv|2 "),
        (["rejects", "--drop", "drop"], "|raw_value|"),
        (["violations", "--drop", "drop"], "|minLength|"),
        (["backfill", "--drop", "drop"], "|2026-03-03|BLOCKED "),
        (
            ["check", "--drop", "drop", "--batch-date", DAY_1],
            "0 audit records, 1 needed",
        ),
        (["resume"], "|file_checks_passed|"),
        (["screen", "--drop", "drop"], "|LF         |LOADED "),
        (["trial", "--drop", "drop"], "|2026-03-03|1 C1_SCHEMA        |FAIL "),
        (["backtest", "--thresholds", 5], "|is_latest|"),
        (["evidence", "by hand"], "|control_rank|"),
        (["recheck"], "|batch_exception_1|"),
        (["archive-evidence", "--age-days", 30], "|DECIDING "),
        (["superseded"], "/ctrl/run_audit/write="),
    ],
    ids=lambda value: value[0] if isinstance(value, list) else "",
)
def test_commands_print_expected_output(site, capsys, arguments, shown):
    assert (
        site.run(*[site.folder / "drop" if arg == "drop" else arg for arg in arguments])
        == 0
    )
    assert shown in capsys.readouterr().out


def test_dashboard_filters_apply_only_to_controls_section(site, capsys):
    site.run("dashboard", "--status", "pass", "--severity", "WARN")
    controls, _, failures = capsys.readouterr().out.partition("Failures")
    assert "C5_EVENT_DOMAIN" in controls and "C6_RUN_AUDIT" not in controls
    assert "C2_DQ_NON_NEGATIVE" in failures and "C2_DQ_NON_NEGATIVE" not in controls


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_can_be_saved(spark, site, tmp_path, name):
    assert site.run("report", name, "--save", tmp_path / "report") == 0
    assert spark.read.parquet(str(tmp_path / "report")).columns


def test_warehouse_from_exported_tables_can_be_repaired_compacted_and_reset(
    spark, tmp_path
):
    write_awkward_tables(tmp_path)
    harness = CliHarness(tmp_path, [])
    warehouse = Warehouse(spark, str(tmp_path / "site"))
    harness.run("setup", "--adopt", tmp_path)
    initial_result_count = warehouse["control_result"].read().count()

    create_snapshot_df(spark, make_claim_row(DAY_1, "ARCHIVED")).write.parquet(
        str(tmp_path / "archive")
    )
    harness.run("replay", "--source", tmp_path / "archive")
    harness.run("follow", "control-counts", "--source", tmp_path / "archive")
    harness.run("salvage-batch", "--batch-date", "2026-02-02")
    assert "ARCHIVED" in values(warehouse["curated_claims"], "claim_id")
    assert values(warehouse["batch_status"], "gate_status") == ["PASS"]
    assert set(values(warehouse["quarantined_claims"], "batch_date")) == {
        date(2026, 2, 2)
    }

    harness.run(
        "withdraw",
        "--dates",
        "2026-02-02",
        "--baseline",
        tmp_path / "curated_claims.parquet",
    )
    assert values(warehouse["promotion_history"], "status") == ["PROMOTED", "WITHDRAWN"]

    for command in (["upgrade-evidence"], ["compact", "daily_mart"], ["reset"]):
        harness.run(*command)
    assert (
        warehouse["curated_claims"].read().isEmpty()
        and warehouse["control_result"].read().count() == initial_result_count + 4
    )
