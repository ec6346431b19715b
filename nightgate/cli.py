"""Command-line interface: `python -m nightgate <command> --warehouse PATH ...`.

Each command returns a DataFrame to print, a success flag, or None. The exit code is 1 if it returns False.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from nightgate.controls import register
from nightgate.controls.register_file import read_register_file
from nightgate.controls.severity import run_sign_procedure
from nightgate.controls.suite import check_run
from nightgate.controls.trials import recheck_history, dry_run_prechecks
from nightgate.curation.classification import publish_extracts
from nightgate.curation.conform import to_typed_snapshot
from nightgate.evidence.audit import Run
from nightgate.evidence.backtest import Setting, find_changed_outcomes
from nightgate.evidence.dashboard import rank_by_control
from nightgate.evidence.export import EvidenceExport
from nightgate.evidence.results import conform_results, upgrade_results, with_register
from nightgate.evidence.retention import archive_old_runs
from nightgate.ingest.deliveries import check_completeness, record_manifest
from nightgate.ingest.rejects import record_rejects
from nightgate.ingest.screening import screen_and_load
from nightgate.ingest.validation import record_violations
from nightgate.marts.daily import refresh_mart, with_rates
from nightgate.models.denial import DENIAL_MODEL
from nightgate.models.incurred import INCURRED_MODEL
from nightgate.models.training import score_with_saved, train_and_save
from nightgate.plans import layers
from nightgate.plans.corrections import apply_corrections
from nightgate.plans.derived import extend_derived_tables
from nightgate.plans.nightly import run_backfill, run_nightly
from nightgate.plans.replay import replay_batches, retry_batches, salvage_date
from nightgate.plans.resume import finish_stopped_runs
from nightgate.plans.rollback import roll_back_dates
from nightgate.reports import REPORTS, build_dashboard_panels, run_report
from nightgate.schemas import RAW_EVENTS, RAW_SNAPSHOT
from nightgate.session import build_session, scratch_space, utc_now
from nightgate.sources.drop_folder import DropFolder
from nightgate.sources.filesystem import Folder
from nightgate.sources.warehouse import TABLES, Warehouse
from nightgate.streaming.control_counts import follow_control_counts
from nightgate.streaming.drop_watcher import watch_drop_folder
from nightgate.streaming.events import (
    follow_claim_states,
    follow_events,
    follow_payment_days,
)
from nightgate.streaming.increments import parquet_stream

log = logging.getLogger(__name__)

type Arguments = argparse.Namespace
type Command = Callable[[Warehouse, Arguments], DataFrame | bool | None]

_MODELS = {"denial": DENIAL_MODEL, "incurred": INCURRED_MODEL}
_STREAMS = {
    "events": (follow_events, RAW_EVENTS),
    "claim-states": (follow_claim_states, RAW_EVENTS),
    "payment-days": (follow_payment_days, RAW_EVENTS),
    "control-counts": (follow_control_counts, RAW_SNAPSHOT),
}

_OPTIONS = {
    "--batch-date": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the batch, as YYYY-MM-DD",
    },
    "--drop": {"required": True, "help": "the folder that the files are delivered to"},
    "--prev-batch-date": {
        "type": date.fromisoformat,
        "help": "the batch to compare with; by default the day before",
    },
    "--dates": {
        "nargs": "+",
        "type": date.fromisoformat,
        "required": True,
        "help": "the batches, as YYYY-MM-DD",
    },
    "--baseline": {
        "help": "Parquet files with the curated claims from before the first batch in RAW"
    },
    "--age-days": {
        "type": int,
        "required": True,
        "help": "archive the runs that have been idle for longer",
    },
    "--thresholds": {
        "nargs": "+",
        "type": int,
        "default": [0],
        "help": "the thresholds to try as blocking",
    },
    "--register": {
        "type": Path,
        "help": "a JSON or YAML register, instead of the default controls",
    },
    "--fail-on-warning": {
        "action": "store_true",
        "help": "let every failed control block",
    },
    "--first": {
        "type": date.fromisoformat,
        "help": "the first day; by default the earliest delivered",
    },
    "--last": {
        "type": date.fromisoformat,
        "help": "the last day; by default the latest delivered",
    },
    "--rerun": {
        "nargs": "+",
        "default": (),
        "choices": ("FAILED", "PASSED"),
        "help": "repeat days that ended so",
    },
    "--every": {
        "help": "keep running at this interval, such as '5 minutes'; by default stop when caught up"
    },
    "--adopt": {"help": "a folder of <table>.parquet exports to start the tables from"},
    "--run-id": {
        "help": "an existing run; by default the latest for a dashboard, and a new id for a check"
    },
    "--severity": {
        "nargs": "+",
        "type": str.upper,
        "help": "list only controls of these severities",
    },
    "--status": {
        "nargs": "+",
        "type": str.upper,
        "help": "list only results of these statuses",
    },
    "--control": {"nargs": "+", "help": "list only these controls"},
    "--source": {"required": True, "help": "a folder of Parquet files in a RAW layout"},
    "--to": {"required": True, "help": "the folder to write to"},
    "--model-dir": {"required": True, "help": "the folder of the saved model"},
    "--test-from": {
        "type": date.fromisoformat,
        "required": True,
        "help": "hold out the claims from this batch on",
    },
    "report": {"choices": REPORTS, "metavar": "report", "help": ", ".join(REPORTS)},
    "run": {"help": "a run id"},
    "stream": {"choices": _STREAMS},
    "model": {"choices": _MODELS},
    "table": {"choices": TABLES, "metavar": "table"},
    "query": {"help": "a query that names warehouse tables, such as run_audit"},
}
_CONTROL_OPTIONS = ("--register", "--fail-on-warning")
_PIPELINE_OPTIONS = ("--drop", *_CONTROL_OPTIONS)

_COMMANDS: dict[Command, Sequence[str]] = {}


def _command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand named after it, using its docstring as the help text."""

    def decorator(command: Command) -> Command:
        _COMMANDS[command] = options
        return command

    return decorator


@_command("--adopt")
def setup(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Create the layers, tables and KPI views that don't exist yet."""
    layers.set_up_warehouse(warehouse, args.adopt)
    return layers.count_table_rows(warehouse)


@_command("--batch-date", "--prev-batch-date", *_PIPELINE_OPTIONS)
def nightly(warehouse: Warehouse, args: Arguments) -> bool:
    """Load, validate and promote one batch date; exit with 1 if it is not promoted."""
    drop_folder = _get_drop_folder(warehouse, args)
    controls = _resolve_controls(warehouse, args)
    return run_nightly(
        warehouse,
        drop_folder,
        args.batch_date,
        controls,
        prev_batch_date=args.prev_batch_date,
    )


@_command("--first", "--last", "--rerun", *_PIPELINE_OPTIONS)
def backfill(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Run the nightly job for a range of dates."""
    drop_folder = _get_drop_folder(warehouse, args)
    controls = _resolve_controls(warehouse, args)
    return run_backfill(
        warehouse, drop_folder, args.first, args.last, controls, rerun=args.rerun
    ).sort("batch_date")


@_command("--every", *_PIPELINE_OPTIONS)
def watch(warehouse: Warehouse, args: Arguments) -> None:
    """Watch the drop folder and run each batch through the promotion gate once both of its files arrive."""
    controls = _resolve_controls(warehouse, args)
    watch_drop_folder(
        warehouse, args.drop, controls, every=args.every
    ).awaitTermination()


@_command(*_CONTROL_OPTIONS)
def resume(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Resume runs that were interrupted after the load step; blocked runs stay blocked."""
    return finish_stopped_runs(warehouse, _resolve_controls(warehouse, args))


@_command("--dates", *_PIPELINE_OPTIONS)
def correct(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Replace earlier deliveries with corrected files for the given dates, and revalidate those batches."""
    files = _get_drop_folder(warehouse, args).nightly(dates=args.dates)
    return apply_corrections(warehouse, files, _resolve_controls(warehouse, args)).sort(
        "batch_date"
    )


@_command("--dates", "--baseline")
def withdraw(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Roll back promoted batches and list the changed claims."""
    return roll_back_dates(
        warehouse,
        args.dates,
        args.baseline and warehouse.spark.read.parquet(args.baseline),
    )


@_command()
def retry(warehouse: Warehouse, _: Arguments) -> None:
    """Rerun the table controls on every batch in RAW, each in a new run, and promote those that pass."""
    retry_batches(warehouse, utc_now())


@_command("--register")
def recheck(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Evaluate the register's table controls on every past batch, and record an exception for each failure."""
    controls = register.load_controls(_load_register(warehouse, args))
    table_controls = [
        c for c in controls if c.enabled and c.control_type not in ("precheck", "gate")
    ]
    return recheck_history(warehouse, table_controls, utc_now().time())


@_command("--drop", "--register")
def trial(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Dry-run the register's prechecks on every delivered date without storing anything."""
    prechecks = [
        c
        for c in register.load_controls(_load_register(warehouse, args))
        if c.control_type == "precheck"
    ]
    prechecks_by_label = {f"{c.entry_no} {c.control_id}": c for c in prechecks}
    return dry_run_prechecks(
        warehouse, _get_drop_folder(warehouse, args), prechecks_by_label
    ).sort("batch_date", "trial")


@_command("--thresholds", "--register")
def backtest(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """List past runs whose outcome would change if one control were non-blocking, or blocking at other thresholds."""
    entries = register.deduplicate_register(_load_register(warehouse, args))
    results = with_register(
        conform_results(warehouse["control_result"].read()), entries
    )
    settings = [
        Setting(False, 0),
        *(Setting(True, threshold) for threshold in args.thresholds),
    ]
    return find_changed_outcomes(warehouse["run_audit"].read(), results, settings)


@_command("--batch-date", "--prev-batch-date", "--run-id", *_PIPELINE_OPTIONS)
def check(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Evaluate the register's controls on a batch already in RAW, without loading or promoting it."""
    run = replace(_build_run(args), prev_batch_date=args.prev_batch_date)
    results = check_run(
        warehouse,
        run,
        _resolve_controls(warehouse, args),
        _get_drop_folder(warehouse, args),
    )
    return results.select(
        "run_id",
        "control_id",
        "blocking_flag",
        "status",
        "total_count",
        "fail_count",
        "details",
    )


@_command("--batch-date", "--run-id")
def check_signs(warehouse: Warehouse, args: Arguments) -> bool:
    """Check a batch for negative amounts on demand; exit with 1 if the run has any failure of severity BLOCK."""
    return run_sign_procedure(warehouse, [_build_run(args)]).first().verdict == "PASS"


@_command("--batch-date")
def salvage_batch(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Quarantine the invalid rows of a blocked batch and promote the rest."""
    return salvage_date(warehouse, args.batch_date)


@_command("--source")
def replay(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Replay archived snapshot batches through the promotion gate and list the changed claims."""
    return replay_batches(warehouse, warehouse.spark.read.parquet(args.source))


@_command("--batch-date")
def derive(warehouse: Warehouse, args: Arguments) -> bool:
    """Add a promoted batch to the events, dimensions, status history, sketches and policy mart."""
    return extend_derived_tables(warehouse, args.batch_date)


@_command()
def refresh(warehouse: Warehouse, _: Arguments) -> DataFrame:
    """Refresh the daily mart and the KPI views from the curated claims."""
    refresh_mart(warehouse)
    return with_rates(warehouse["daily_mart"].read()).sort(desc("batch_date"))


@_command("stream", "--source", "--every")
def follow(warehouse: Warehouse, args: Arguments) -> None:
    """Incrementally update a table by streaming RAW rows from Parquet files."""
    start_query, schema = _STREAMS[args.stream]
    start_query(
        warehouse, parquet_stream(warehouse.spark, args.source, schema), args.every
    ).awaitTermination()


@_command("--drop")
def arrivals(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Show which of the two expected files are missing for each batch date."""
    return check_completeness(_get_drop_folder(warehouse, args).files()).sort(
        desc("batch_date")
    )


@_command("--drop")
def manifest(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Store the record count and checksum of every delivered file."""
    return record_manifest(warehouse, _get_drop_folder(warehouse, args)).sort(
        "file_name"
    )


@_command("--drop")
def rejects(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Record every error that would cause the load to reject a file."""
    return record_rejects(warehouse, _get_drop_folder(warehouse, args)).sort(
        "file_name", "record_no"
    )


@_command("--drop")
def violations(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Record every row contract violation in the delivered files."""
    return record_violations(warehouse, _get_drop_folder(warehouse, args)).sort(
        "file_name", "line_no"
    )


@_command("--drop")
def screen(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Load every well-formed file without running controls, and show each file's line ending and any corruption."""
    return screen_and_load(warehouse, _get_drop_folder(warehouse, args)).sort(
        "file_name"
    )


@_command("run")
def evidence(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """List the stored results of one run in control order."""
    return rank_by_control(
        warehouse["control_result"].read(), warehouse["run_audit"].read(), args.run
    )


@_command("--run-id", "--register", "--severity", "--status", "--control")
def dashboard(warehouse: Warehouse, args: Arguments) -> None:
    """Show a run's summary, results and failures, and the recent trends."""
    filters = {
        "severities": args.severity,
        "statuses": args.status,
        "control_ids": args.control,
    }
    for title, panel in build_dashboard_panels(
        warehouse, _load_register(warehouse, args), args.run_id, **filters
    ).items():
        print(title)
        panel.show(args.rows, truncate=False)


@_command("report", "--register")
def report(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Run one of the read-only reports."""
    return run_report(warehouse, args.report, _load_register(warehouse, args))


@_command("query")
def sql(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Run a read-only query over the warehouse."""
    return warehouse.sql(args.query)


@_command("model", "--model-dir", "--test-from")
def train(warehouse: Warehouse, args: Arguments) -> bool:
    """Train a model on RAW and save it with its evaluation metrics; exit with 1 if training data is insufficient."""
    snapshot = to_typed_snapshot(warehouse["raw_snapshot"].read())
    train_and_save(_MODELS[args.model], snapshot, args.test_from, args.model_dir)
    return Folder(warehouse.spark, args.model_dir).exists("quality.json")


@_command("model", "--model-dir", "--batch-date")
def score(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Score the claims of a batch with a saved model."""
    snapshot = to_typed_snapshot(
        warehouse["raw_snapshot"].read(batch_date=[args.batch_date])
    )
    return score_with_saved(_MODELS[args.model], snapshot, args.model_dir)


@_command("--to")
def export_evidence(warehouse: Warehouse, args: Arguments) -> None:
    """Write every run's evidence as a JSON document."""
    EvidenceExport(warehouse.spark, args.to).write(
        warehouse["control_result"].read(), warehouse["run_audit"].read()
    )


@_command("--age-days")
def archive_evidence(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Move the evidence of old runs to the archive tables, retaining the run that determines each date's status."""
    archive_report = archive_old_runs(warehouse, utc_now().date(), args.age_days)
    totals = [F.sum(name).alias(name) for name in ("live_rows", "archived_rows")]
    return (
        archive_report.groupBy("table_name", "disposition")
        .agg(*totals)
        .sort("table_name", "disposition")
    )


@_command("--to")
def export_claims(warehouse: Warehouse, args: Arguments) -> None:
    """Write one extract of the curated claims per clearance level, excluding data classified above that level."""
    publish_extracts(warehouse["curated_claims"].read(), args.to)


@_command()
def upgrade_evidence(warehouse: Warehouse, _: Arguments) -> None:
    """Migrate the result table to the current schema."""
    upgrade_results(warehouse["control_result"])


@_command("table")
def compact(warehouse: Warehouse, args: Arguments) -> None:
    """Compact a table that has accumulated many small files."""
    layers.compact(warehouse, args.table)


@_command()
def superseded(warehouse: Warehouse, _: Arguments) -> None:
    """List folders no longer referenced by any table, for a retention job to delete while no other job is running."""
    for name in TABLES:
        for folder in warehouse[name].superseded_folders():
            print(folder)


@_command()
def reset(warehouse: Warehouse, _: Arguments) -> DataFrame:
    """Truncate the RAW, INT and GOLD tables, keeping the evidence. No files are deleted: see `superseded`."""
    layers.reset_data_layers(warehouse)
    log.warning(
        "The old rows are still on disk. To erase them, delete the folders that `superseded` lists."
    )
    return layers.count_table_rows(warehouse)


def _get_drop_folder(warehouse: Warehouse, args: Arguments) -> DropFolder:
    return DropFolder(warehouse.spark, args.drop)


def _build_run(args: Arguments) -> Run:
    return (
        Run(args.batch_date, args.run_id, utc_now())
        if args.run_id
        else Run.starting(args.batch_date, utc_now())
    )


def _load_register(warehouse: Warehouse, args: Arguments) -> DataFrame:
    if args.register:
        return read_register_file(warehouse.spark, args.register)
    return register.build_register_table(
        warehouse.spark, map(vars, register.DEFAULT_CONTROLS)
    )


def _resolve_controls(warehouse: Warehouse, args: Arguments) -> list[register.Control]:
    controls = register.load_controls(_load_register(warehouse, args))
    return (
        register.treat_warnings_as_blocking(controls)
        if args.fail_on_warning
        else controls
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="nightgate", description="Governed nightly batches of insurance claims."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--warehouse", required=True, help="the warehouse's root folder"
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.add_argument(
            "--rows", type=int, default=50, help="how many rows of a table to print"
        )
        subparser.add_argument(
            "--save",
            help="write the whole table to this new Parquet folder instead of printing it",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("nightgate").setLevel(logging.INFO)
    spark = build_session()
    with scratch_space(spark):
        result = args.command(Warehouse(spark, args.warehouse), args)
        if isinstance(result, DataFrame) and args.save:
            result.write.parquet(args.save)
        elif isinstance(result, DataFrame):
            result.show(args.rows, truncate=False)
    return 1 if result is False else 0
