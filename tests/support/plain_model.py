"""Pure-Python reference for file validation and the nightly job, processing records and dates sequentially.

It shares no logic with the library and parses CSV with the standard `csv` module, so it serves as
a brute-force test oracle for jobs that cannot be expressed in SQL.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import date, datetime, time, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import cached_property
from pathlib import Path

import pyarrow.parquet as pq

from nightgate import schemas
from tests.support.deliveries import FIELD_NAMES

IDS = ["claim_id", "policy_id", "customer_id"]
DATES = ["batch_date", "loss_date", "report_date"]
OPTIONAL_EVENT_FIELDS = ["old_status", "new_status", "amount_delta"]
REQUIRED_FIELDS = {
    "snapshot": [*DATES, *IDS, *schemas.AMOUNTS, "claim_status", "pii_class"],
    "events": [
        name for name in FIELD_NAMES["events"] if name not in OPTIONAL_EVENT_FIELDS
    ],
}
VALIDATED_FIELDS = {
    "snapshot": REQUIRED_FIELDS["snapshot"],
    "events": FIELD_NAMES["events"],
}
ENUMS = {
    "claim_status": ["OPEN", "PENDING", "PAID", "DENIED", "CLOSED", "REOPENED"],
    "pii_class": ["NONE", "LOW", "MEDIUM", "HIGH"],
    "event_type": [
        "CREATED",
        "UPDATED",
        "STATUS_CHANGE",
        "PAYMENT",
        "NOTE",
        "ADJUSTMENT",
    ],
}
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = rf"({_DATE_PATTERN}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,6}})?)(Z|[+-][0-9]{{2}}:[0-9]{{2}})?"


def is_number(text: str) -> bool:
    return re.fullmatch(_NUMBER_PATTERN, text.strip(" ")) is not None


def parse_value(text: str, data_type):
    """Parse `text` as `data_type`, returning None if parsing fails."""
    trimmed = text.strip(" ")
    try:
        if data_type == schemas.DATE and re.fullmatch(_DATE_PATTERN, trimmed):
            return date.fromisoformat(trimmed)
        if data_type == schemas.TIME and (
            match := re.fullmatch(_TIMESTAMP_PATTERN, trimmed)
        ):
            return datetime.fromisoformat(match[1])
    except ValueError:
        return None
    if (
        data_type == schemas.MONEY
        and is_number(trimmed)
        and Decimal(trimmed).copy_abs() < Decimal("9999999999999999.995")
    ):
        return Decimal(trimmed).quantize(Decimal("0.01"), ROUND_HALF_UP)
    if (
        data_type == schemas.BIGINT
        and re.fullmatch("[+-]?[0-9]+", trimmed)
        and -(2**63) <= int(trimmed) < 2**63
    ):
        return int(trimmed)
    return text if data_type == schemas.TEXT else None


def parse_csv_fields(record: str) -> list[str]:
    """Split a record into fields. The feeds treat carriage returns as data, so mask them from the `csv` module."""
    fields = next(csv.reader(io.StringIO(record.replace("\r", "\x01"))), [])
    return [value.replace("\x01", "\r") for value in fields]


@dataclass
class ReferenceFile:
    name: str
    lines: list[str]

    @property
    def content(self) -> bytes:
        return "".join(f"{line}\n" for line in self.lines).encode()

    @cached_property
    def identity(self) -> tuple[str, date] | None:
        match = re.fullmatch(
            r"claims_(.*)_([0-9]{4})([0-9]{2})([0-9]{2})\.csv", self.name
        )
        day = match and parse_value("-".join(match.groups()[1:]), schemas.DATE)
        return (match[1], day) if day else None

    @property
    def dataset(self) -> str:
        return self.identity[0]

    @cached_property
    def header(self) -> list[str]:
        return parse_csv_fields(self.lines[0]) if self.lines else []

    @cached_property
    def records(self) -> list[list[str]]:
        return [parse_csv_fields(line) for line in self.lines[1:] if line]

    def by_name(self) -> Iterable[tuple[int, dict[str, str | None]]]:
        for line_no, record in enumerate(self.records, start=2):
            yield line_no, {
                name: record[index] if index < len(record) else None
                for index, name in enumerate(self.header)
            }

    def violations(self) -> list[tuple]:
        return [
            (self.name, line_no, name, keyword)
            for line_no, record in self.by_name()
            for name in VALIDATED_FIELDS[self.dataset]
            for keyword in _get_violated_keywords(name, record)
        ]

    def missing_values(self) -> list[tuple]:
        required = REQUIRED_FIELDS[self.dataset]
        return [
            (self.name, line_no, name)
            for line_no, row in self.by_name()
            for name in required
            if not row.get(name)
        ]

    def keeps_schema(self) -> bool:
        return (
            set(VALIDATED_FIELDS[self.dataset]) <= set(self.header)
            and not self.violations()
        )

    def rejects(self) -> list[tuple]:
        expected_columns = FIELD_NAMES[self.dataset]
        if self.header[: len(expected_columns)] != expected_columns:
            return [(self.name, 0, None, "HEADER", None)]
        errors = []
        for row_number, record in enumerate(self.records, start=1):
            if len(record) != len(self.header):
                errors.append((self.name, row_number, None, "FIELD_COUNT", None))
            elif self.dataset == "snapshot":
                errors += [
                    (self.name, row_number, column.name, "UNREADABLE", text)
                    for column, text in zip(
                        schemas.SNAPSHOT_FIELDS, record, strict=False
                    )
                    if text not in ("", "NULL")
                    and parse_value(text, column.dataType) is None
                ]
        return errors

    def raw_rows(self, loaded_at: datetime | None = None) -> list[dict]:
        schema = (
            schemas.RAW_SNAPSHOT if self.dataset == "snapshot" else schemas.RAW_EVENTS
        )
        rows = []
        for row_number, record in enumerate(self.records, start=1):
            values = [
                None if text in ("", "NULL") else parse_value(text, column.dataType)
                for column, text in zip(schema[:-3], record, strict=False)
            ]
            rows.append(
                dict(
                    zip(
                        schema.names,
                        [*values, self.name, row_number, loaded_at],
                        strict=True,
                    )
                )
            )
        return rows


def _get_violated_keywords(name: str, record: dict[str, str | None]) -> list[str]:
    text = record.get(name)
    if name in schemas.AMOUNTS:
        return [] if text is not None and is_number(text) else ["type"]
    if name not in record:
        return [] if name in OPTIONAL_EVENT_FIELDS else ["required"]
    if text is None:
        return (
            []
            if name == "amount_delta"
            else ["type", "enum"] if name in ENUMS else ["type"]
        )
    violations = {
        "pattern": name in DATES and not re.fullmatch(_DATE_PATTERN, text),
        "minLength": len(text)
        < (3 if name == "currency" else 1 if name in [*IDS, "source_system"] else 0),
        "maxLength": name == "currency" and len(text) > 3,
        "enum": name in ENUMS and text not in ENUMS[name],
    }
    return [keyword for keyword, is_violated in violations.items() if is_violated]


def read_table_rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def read_logged_files(tables_dir: str) -> list[ReferenceFile]:
    """Reconstruct the delivered files from the delivery log tables in `tables_dir`."""
    file_rows = read_table_rows(tables_dir, "drop_files")
    lines_by_file = {
        row["file_name"]: [row["header_line"]]
        for row in file_rows
        if row["header_line"] is not None
    }
    for record in sorted(
        read_table_rows(tables_dir, "drop_records"), key=lambda row: row["record_id"]
    ):
        lines_by_file.get(record["file_name"], []).append(record["record_text"])
    return [
        ReferenceFile(row["file_name"], lines_by_file.get(row["file_name"], []))
        for row in file_rows
    ]


def write_files(folder: Path, files: Iterable[ReferenceFile]) -> None:
    folder.mkdir(exist_ok=True)
    for file in files:
        (folder / file.name).parent.mkdir(exist_ok=True)
        (folder / file.name).write_bytes(file.content)


def nightly(files: Iterable[ReferenceFile], *datasets: str) -> list[ReferenceFile]:
    return [
        file
        for file in files
        if file.identity and file.dataset in (datasets or FIELD_NAMES)
    ]


def pairs(
    files: Iterable[ReferenceFile],
) -> dict[date, tuple[ReferenceFile | None, ReferenceFile | None]]:
    """Return the snapshot and events files for each delivered batch date, in date order."""
    files_by_key = {file.identity: file for file in nightly(files)}
    return {
        day: (files_by_key.get(("snapshot", day)), files_by_key.get(("events", day)))
        for day in sorted(day for _, day in files_by_key)
    }


def count_rows_from_file(raw_rows: Iterable[dict], file: ReferenceFile) -> int:
    return sum(file.name in (row["src_filename"] or "").lower() for row in raw_rows)


def _load_order_key(row: dict) -> list[tuple]:
    return [
        (row[name] is not None, row[name])
        for name in ("loaded_at", "src_filename", "src_file_row_number")
    ]


@dataclass
class ReferenceWarehouse:
    curated: list[dict] = field(default_factory=list)
    snapshot: list[dict] = field(default_factory=list)
    events: list[dict] = field(default_factory=list)

    @classmethod
    def of(cls, tables_dir: str) -> ReferenceWarehouse:
        return cls(
            *(
                read_table_rows(tables_dir, name)
                for name in ("curated_claims", "raw_snapshot", "raw_events")
            )
        )

    def curated_rows(
        self, columns: Iterable[str] = schemas.CURATED_CLAIMS.names
    ) -> list[tuple]:
        return [tuple(row[name] for name in columns) for row in self.curated]

    def night(
        self, day: date, snapshot: ReferenceFile | None, events: ReferenceFile | None
    ) -> tuple:
        """Process one batch and return its date, outcome, loaded row counts, failed controls and promoted count."""
        if not (snapshot and events):
            return day, "MISSING_FILES", 0, 0, [], 0
        if snapshot.rejects() or events.rejects():
            return day, "LOAD_FAILED", 0, 0, [], 0
        loaded_at = datetime.combine(day + timedelta(1), time(2, 15))
        self.snapshot += snapshot.raw_rows(loaded_at)
        self.events += events.raw_rows(loaded_at)

        batch = [row for row in self.snapshot if row["batch_date"] == day]
        event_types = [
            row["col_4"]
            for row in self.events
            if parse_value(row["col_1"] or "", schemas.DATE) == day
        ]
        claim_keys = [
            key for row in batch if (key := (row["claim_id"] or "").strip(" ").upper())
        ]
        row_counts = len(snapshot.records), len(events.records)
        control_results = {
            "C1_SCHEMA": snapshot.keeps_schema() and events.keeps_schema(),
            "C2_DQ_NON_NEGATIVE": batch
            and all((row[name] or 0) >= 0 for row in batch for name in schemas.AMOUNTS),
            "C3_RECON_ROWCOUNT": row_counts
            == (
                count_rows_from_file(self.snapshot, snapshot),
                count_rows_from_file(self.events, events),
            ),
            "C4_CLASSIFICATION_DOMAIN": batch
            and all(row["pii_class"] in [None, *ENUMS["pii_class"]] for row in batch),
            "C5_EVENT_DOMAIN": event_types
            and set(event_types) <= {None, *ENUMS["event_type"]} - {"ADJUSTMENT"},
            "C8_DUPLICATE_CLAIM_ID": len(claim_keys) == len(set(claim_keys)),
        }
        failed_controls = [
            control_id for control_id, passed in control_results.items() if not passed
        ]
        if set(failed_controls) - {"C5_EVENT_DOMAIN"}:
            return day, "BLOCKED", *row_counts, failed_controls, 0

        latest_by_claim = {
            row["claim_id"]: row for row in sorted(batch, key=_load_order_key)
        }
        self.curated = [
            row
            for row in self.curated
            if row["claim_id"] is None or row["claim_id"] not in latest_by_claim
        ]
        self.curated += latest_by_claim.values()
        return (
            day,
            "PROMOTED",
            *row_counts,
            failed_controls,
            sum(row["batch_date"] == day for row in self.curated),
        )

    def backfill(self, files: Iterable[ReferenceFile]) -> list[tuple]:
        files_by_date = pairs(files)
        day_offsets = (
            range((max(files_by_date) - min(files_by_date)).days + 1)
            if files_by_date
            else []
        )
        days = [min(files_by_date) + timedelta(offset) for offset in day_offsets]
        return [self.night(day, *files_by_date.get(day, (None, None))) for day in days]

    def judge_pairs_alone(self, files: Iterable[ReferenceFile]) -> None:
        """Model the folder watcher: process dates in order, each using only the RAW rows from its own files."""
        for day, pair in pairs(files).items():
            self.snapshot, self.events = [], []
            self.night(day, *pair)
