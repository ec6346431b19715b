"""Synthetic claim records and files. Every field is valid unless a test overrides it."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from pathlib import Path

from nightgate.functions.file_names import format_nightly_name
from nightgate.schemas import EVENT_FIELDS, SNAPSHOT_FIELDS

FIELD_NAMES = {"snapshot": SNAPSHOT_FIELDS.names, "events": EVENT_FIELDS.names}


def make_claim_record(day: date, claim_id: str, **changes: str) -> dict[str, str]:
    defaults = {
        "batch_date": str(day),
        "claim_id": claim_id,
        "claim_version": "1",
        "policy_id": "P1",
        "customer_id": "U1",
        "loss_date": "2026-01-02",
        "report_date": "2026-01-03",
        "claim_status": "OPEN",
        "claim_amount_incurred": "100.00",
        "paid_amount_to_date": "40.00",
        "reserve_amount": "60.00",
        "pii_class": "LOW",
        "ingest_ts": f"{day} 23:00:00",
    }
    return defaults | changes


def event(day: date, claim_id: str, **changes: str) -> dict[str, str]:
    defaults = {
        "batch_date": str(day),
        "claim_id": claim_id,
        "event_ts": f"{day}T10:00:00Z",
        "event_type": "NOTE",
        "currency": "AUD",
        "source_system": "DESK",
        "note": "called back",
    }
    return defaults | changes


def csv_line(fields: Iterable[str], quote_all: bool = False) -> str:
    def format_field(field: str) -> str:
        needs_quotes = (
            quote_all or field.startswith('"') or "," in field or "\n" in field
        )
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    return ",".join(map(format_field, fields))


def write_file(
    folder: Path,
    dataset: str,
    day: date,
    records: Iterable[dict | str],
    header: Sequence[str] | None = None,
) -> Path:
    """Write a nightly CSV file. Records passed as strings are written verbatim."""
    header = header or FIELD_NAMES[dataset]
    lines = [
        (
            record
            if isinstance(record, str)
            else csv_line(record.get(name, "") for name in header)
        )
        for record in records
    ]
    folder.mkdir(exist_ok=True)
    path = folder / format_nightly_name(dataset, day)
    path.write_bytes(
        "".join(f"{line}\n" for line in [csv_line(header), *lines]).encode()
    )
    return path


def write_nightly_files(
    folder: Path,
    day: date,
    claims: Iterable[dict | str],
    events: Iterable[dict | str] | None = None,
) -> None:
    write_file(folder, "snapshot", day, claims)
    write_file(folder, "events", day, [event(day, "A")] if events is None else events)
