from __future__ import annotations

import json
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from nightgate.controls import register
from nightgate.evidence import dashboard
from nightgate.evidence.audit import record_promotions
from nightgate.evidence.export import EvidenceExport, get_file_stem
from nightgate.evidence.results import append_results, upgrade_results, with_register
from nightgate.evidence.retention import archive_old_runs
from nightgate.reports import run_report
from nightgate.schemas import CONTROL_RESULT, RUN_AUDIT
from nightgate.session import create_local_df
from tests.support.awkward_tables import TABLE_SCHEMAS
from tests.support.compare import assert_same_rows
from tests.support.rows import DAY_1, DAY_2, SimulatedCrash, stopping_before, values

THEN = datetime(2025, 10, 5, 2, 30, 0, 1)


@pytest.fixture
def results(spark):
    return lambda *run_ids: create_local_df(
        spark,
        [{"run_id": run_id, "status": "PASS"} for run_id in run_ids],
        CONTROL_RESULT,
    )


@pytest.fixture
def audit(spark):
    return lambda *run_ids: create_local_df(
        spark, [{"run_id": run_id, "status": "PASSED"} for run_id in run_ids], RUN_AUDIT
    )


def test_legacy_table_accepts_results_before_and_after_schema_migration(
    spark, warehouse, results
):
    legacy_schema = TABLE_SCHEMAS["control_result_legacy"]
    table = warehouse["control_result"]
    table.overwrite(
        create_local_df(
            spark,
            [{"run_id": "old", "control_value": 3, "executed_ts": THEN}],
            legacy_schema,
        )
    )
    append_results(table, results("between"))
    with stopping_before("control_result"), pytest.raises(SimulatedCrash):
        upgrade_results(table)
    assert table.schema == legacy_schema and values(table, "run_id") == [
        "between",
        "old",
    ]

    upgrade_results(table)
    migrated_df = table.read().filter("run_id = 'old'")
    assert values(migrated_df, "control_value", "total_count", "executed_at") == [
        (3, None, THEN)
    ]
    table.append(
        create_local_df(
            spark,
            [{"executed_at": THEN, "executed_ts": datetime(2030, 1, 1)}],
            CONTROL_RESULT,
        )
    )
    before_df = table.read()
    upgrade_results(table)
    assert_same_rows(table.read(), before_df)


def test_promotion_history_appends_only_new_runs(warehouse, audit):
    record_promotions(warehouse, audit("a", "a"))
    record_promotions(warehouse, audit("a", "b"))
    assert values(warehouse["promotion_history"], "run_id") == ["a", "b"]


def read_json_documents(folder: Path) -> list[dict]:
    """Recursively read all documents under `folder` with the standard library JSON parser."""
    documents = []
    for stem in sorted(
        {path.name.partition(".")[0] for path in folder.rglob("*.json")}
    ):
        remaining_text = "".join(
            path.read_text("utf-8") for path in sorted(folder.rglob(f"{stem}*.json"))
        )
        while remaining_text:
            document, end = json.JSONDecoder().raw_decode(remaining_text)
            assert stem == get_file_stem(document["run_id"])
            documents.append(document)
            remaining_text = remaining_text[end:].lstrip()
    return documents


def test_export_overwrites_previous_export_and_supports_lookup_by_run_id(
    spark, tmp_path, results, audit
):
    export = EvidenceExport(spark, str(tmp_path))
    dated_run_id = "run_2026-03-02_021500"
    export.write(results("run_2026-03-01_021500", dated_run_id), audit())
    export.write(results('a/"é}', 'a/"é}', dated_run_id), audit('a/"é}', "no results"))
    row_counts = [
        (document["run_id"], len(document["results"]), len(document["audit"]))
        for document in read_json_documents(tmp_path)
    ]
    assert row_counts == [(dated_run_id, 1, 0), ('a/"é}', 2, 1)]
    assert values(export.results('a/"é}'), "status", "audit_rows") == [("PASS", 1)] * 2
    assert [
        path.rpartition("/")[2] for path in export.audit(dated_run_id).inputFiles()
    ] == ["2026-03-02.b000000.json"]


def test_run_with_50_000_results_exports_as_single_document(
    spark, tmp_path, results, audit
):
    export = EvidenceExport(spark, str(tmp_path))
    export.write(results(*["hot"] * 50_000), audit("hot", "hot"))
    (document,) = read_json_documents(tmp_path)
    assert (len(document["results"]), len(document["audit"])) == (
        50_000,
        2,
    ) and export.results().count() == 50_000


def test_large_run_is_written_in_parallel_and_overwritten_by_smaller_export(
    spark, spark_settings, tmp_path, results, audit
):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    export = EvidenceExport(spark, str(tmp_path))
    export.write(
        spark.range(4000).selectExpr("'hot' AS run_id", "id div 2 AS total_count"),
        audit("hot", "hot"),
    )
    file_sizes = [path.stat().st_size for path in tmp_path.glob("*.json")]
    assert max(file_sizes) < sum(file_sizes) / 4
    (document,) = read_json_documents(tmp_path)
    assert sorted(result["total_count"] for result in document["results"]) == [
        i // 2 for i in range(4000)
    ]
    assert len(document["audit"]) == 2 and export.results("hot").count() == 4000
    for _ in range(2):
        export.write(results("hot"), audit())
        assert (
            [len(doc["results"]) for doc in read_json_documents(tmp_path)]
            == [1]
            == [export.results().count()]
        )


def test_interrupted_export_preserves_previous_export(
    spark, tmp_path, monkeypatch, results, audit
):
    export = EvidenceExport(spark, str(tmp_path))
    export.write(results("old"), audit())
    original_put_in_place = export.folder.put_in_place

    def crash_before_commit(staging_file: str, name: str) -> None:
        if name == "_current":
            raise SimulatedCrash
        original_put_in_place(staging_file, name)

    monkeypatch.setattr(export.folder, "put_in_place", crash_before_commit)
    with pytest.raises(SimulatedCrash):
        export.write(results("new"), audit())
    assert values(export.results(), "run_id") == ["old"]


def test_run_lookup_orders_by_control_and_fills_missing_dates_from_audit(spark):
    rows = [
        ("r", "C2", None),
        ("r", "C10", DAY_1),
        ("r", "C2", None),
        ("r", "c1", None),
        ("other", "A", None),
    ]
    columns = ["run_id", "control_id", "batch_date"]
    results_df = create_local_df(
        spark, [dict(zip(columns, row)) for row in rows], CONTROL_RESULT
    )
    audit_df = create_local_df(
        spark,
        [{"run_id": "r", "batch_date": batch_date} for batch_date in (DAY_1, DAY_2)],
        RUN_AUDIT,
    )
    ranked_df = dashboard.rank_by_control(results_df, audit_df, "r").select(
        "control_rank", "control_id", "batch_date"
    )
    assert ranked_df.collect() == [
        (1, "C10", DAY_1),
        (2, "C2", DAY_2),
        (2, "C2", DAY_2),
        (4, "c1", DAY_2),
    ]
    assert dashboard.rank_by_control(results_df, audit_df, "unknown").isEmpty()


def test_archiving_recovers_from_crashes_and_appends_incrementally(
    spark, warehouse, results
):
    start_times = {
        "old": datetime(2026, 1, 1),
        "newer": datetime(2026, 2, 1),
        "deciding": datetime(2026, 2, 2),
    }
    audit_rows = [
        {"run_id": run_id, "batch_date": DAY_1, "start_ts": start_ts}
        for run_id, start_ts in start_times.items()
    ]
    warehouse["run_audit"].append(create_local_df(spark, audit_rows, RUN_AUDIT))
    warehouse["control_result"].append(
        results("old", "old", "newer", "deciding", "timeless")
    )
    for table_name, write_no in [("archived_control_result", 2), ("control_result", 1)]:
        with stopping_before(table_name, write_no), pytest.raises(SimulatedCrash):
            archive_old_runs(warehouse, date(2026, 2, 11), age_days=10)
    archive_old_runs(warehouse, date(2026, 2, 11), age_days=10)
    assert values(warehouse["archived_control_result"], "run_id") == ["old", "old"]

    archive_old_runs(warehouse, date(2027, 1, 1), age_days=10)
    assert values(warehouse["archived_control_result"], "run_id") == [
        "newer",
        "old",
        "old",
    ]
    assert values(warehouse["archived_run_audit"], "run_id") == ["newer", "old"]
    assert values(warehouse["control_result"], "run_id") == ["deciding", "timeless"]


def test_reports_support_legacy_result_schema(spark, warehouse):
    legacy_df = create_local_df(
        spark,
        [{"run_id": "old", "status": "fail"}],
        TABLE_SCHEMAS["control_result_legacy"],
    )
    warehouse["control_result"].overwrite(legacy_df)
    counts_df = run_report(
        warehouse, "status-counts", register.build_register_table(spark, [])
    )
    assert values(counts_df, "total", "failed") == [(1, 1)]


def test_search_with_empty_filter_returns_no_rows(spark, results):
    register_df = register.deduplicate_register(
        register.build_register_table(spark, [{"control_id": "C"}])
    )
    enriched_df = with_register(
        results("a").withColumn("control_id", lit("C")), register_df
    )
    assert dashboard.search(enriched_df, ["BLOCK"], ["PASS"], ["C"]).count() == 1
    assert dashboard.search(enriched_df, ["BLOCK"], [], ["C"]).isEmpty()
