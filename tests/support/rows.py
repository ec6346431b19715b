"""Synthetic RAW rows for tests that skip file ingestion, plus warehouse inspection and fault injection helpers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from nightgate.schemas import AMOUNTS, EVENT_FIELDS, RAW_EVENTS, RAW_SNAPSHOT
from nightgate.session import create_local_df
from nightgate.sources.filesystem import Folder
from nightgate.sources.stored_table import StoredTable
from tests.support.deliveries import event

DAY_1, DAY_2, DAY_3, DAY_4 = (date(2026, 3, day) for day in (2, 3, 4, 5))
LOADED_AT = datetime(2026, 3, 10, 2, 15)


def make_claim_row(
    day: date | None, claim_id: str | None, amounts: tuple = (100, 40, 60), **changes
) -> dict:
    amount_fields = {
        name: None if amount is None else Decimal(str(amount))
        for name, amount in zip(AMOUNTS, amounts, strict=True)
    }
    defaults = {
        "batch_date": day,
        "claim_id": claim_id,
        "claim_status": "OPEN",
        "pii_class": "LOW",
    }
    return defaults | amount_fields | {"loaded_at": LOADED_AT} | changes


def make_event_row(day: date, claim_id: str | None, **changes: str | None) -> dict:
    fields = event(day, claim_id, **changes)
    positional_fields = {
        f"col_{position}": fields.get(name)
        for position, name in enumerate(EVENT_FIELDS.names, start=1)
    }
    return positional_fields | {"load_ts": LOADED_AT}


def create_snapshot_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_local_df(spark, rows, RAW_SNAPSHOT).coalesce(2)


def create_events_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_local_df(spark, rows, RAW_EVENTS).coalesce(2)


def values(source: DataFrame | StoredTable, *columns: str) -> list:
    """Collect the values of one column, or tuples for multiple columns, sorted with nulls first."""
    df = source.read() if isinstance(source, StoredTable) else source
    sorted_rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return sorted_rows if len(columns) > 1 else [value for (value,) in sorted_rows]


class SimulatedCrash(BaseException):
    """Simulates a killed job. Extends BaseException so that `except Exception` cannot catch it."""


@contextmanager
def stopping_before(
    table: str, write_no: int = 1, error: type[BaseException] = SimulatedCrash
) -> Iterator[None]:
    """Raise `error` on the `write_no`-th write to `table`, after its files are written but before they are published."""
    original_publish = Folder.publish
    publish_attempts = []

    def publish_or_raise(folder: Folder, name: str, content: bytes) -> None:
        if folder.path.endswith(f"/{table}"):
            publish_attempts.append(name)
            if len(publish_attempts) == write_no:
                raise error(f"stopped before {table}")
        original_publish(folder, name, content)

    with patch.object(Folder, "publish", publish_or_raise):
        yield
