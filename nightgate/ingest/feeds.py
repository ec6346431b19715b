"""The two nightly feeds and the row contracts agreed with their senders."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql.types import StructType

from nightgate import schemas
from nightgate.curation.conform import LOAD_TIME_COLUMNS


@dataclass(frozen=True)
class FieldRule:
    """Constraints on one column's raw text. The attributes mirror JSON Schema keywords."""

    name: str
    required: bool = True
    types: tuple[str, ...] = ("string",)
    pattern: str | None = None
    min_length: int | None = None
    max_length: int | None = None
    enum: tuple[str, ...] | None = None


@dataclass(frozen=True)
class RowContract:
    """Rules matched to a file's columns by header name. Columns without a rule are allowed."""

    rules: tuple[FieldRule, ...]

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(rule.name for rule in self.rules)

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(rule.name for rule in self.rules if rule.required)

    @classmethod
    def from_json_schema(cls, json_schema: Mapping[str, Any]) -> RowContract:
        """Build a contract from a flat JSON Schema, using only the keywords that `FieldRule` supports."""
        required = json_schema.get("required", ())

        def build_rule(name: str, keywords: Mapping[str, Any]) -> FieldRule:
            types = keywords.get("type", ("string", "null"))
            return FieldRule(
                name,
                required=name in required,
                types=(types,) if isinstance(types, str) else tuple(types),
                pattern=keywords.get("pattern"),
                min_length=keywords.get("minLength"),
                max_length=keywords.get("maxLength"),
                enum=tuple(keywords["enum"]) if "enum" in keywords else None,
            )

        properties = {name: {} for name in required} | dict(
            json_schema.get("properties", {})
        )
        return cls(
            tuple(build_rule(name, keywords) for name, keywords in properties.items())
        )


@dataclass(frozen=True)
class Feed:
    """A dataset's file schema, row contract and target RAW table."""

    dataset: str
    fields: StructType
    required_headers: tuple[str, ...]
    contract: RowContract
    raw_table: str
    raw_fields: StructType
    load_time_column: str

    def stored_as(self, table_schema: StructType) -> Feed:
        """Return a copy adapted to a RAW table's schema, mapping fields to its leading columns by position."""
        names = [name.lower() for name in table_schema.names]
        if not set(schemas.FILE_LINEAGE.names) <= set(names[len(self.fields) :]):
            raise ValueError(
                f"{self.raw_table} needs {len(self.fields)} columns for the fields, and then the lineage."
            )
        load_time_column = next(
            (name for name in LOAD_TIME_COLUMNS if name in names), self.load_time_column
        )
        return replace(
            self,
            raw_fields=table_schema[: len(self.fields)],
            load_time_column=load_time_column,
        )


# Contracts check the date format only; calendar validity is left to the load.
_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

SNAPSHOT_CONTRACT = RowContract(
    (
        FieldRule("batch_date", pattern=_DATE_PATTERN),
        FieldRule("claim_id", min_length=1),
        FieldRule("policy_id", min_length=1),
        FieldRule("customer_id", min_length=1),
        *(FieldRule(amount, types=("number",)) for amount in schemas.AMOUNTS),
        FieldRule("loss_date", pattern=_DATE_PATTERN),
        FieldRule("report_date", pattern=_DATE_PATTERN),
        FieldRule("claim_status", enum=schemas.CLAIM_STATUSES),
        FieldRule("pii_class", enum=schemas.PRIVACY_CLASSES),
    )
)

# Senders may deliver ADJUSTMENT events, although the event control warns about them.
EVENTS_CONTRACT = RowContract(
    (
        FieldRule("batch_date", pattern=_DATE_PATTERN),
        FieldRule("claim_id", min_length=1),
        FieldRule("event_ts"),
        FieldRule("event_type", enum=(*schemas.APPROVED_EVENT_TYPES, "ADJUSTMENT")),
        FieldRule("old_status", required=False),
        FieldRule("new_status", required=False),
        FieldRule("amount_delta", required=False, types=("number", "string", "null")),
        FieldRule("currency", min_length=3, max_length=3),
        FieldRule("source_system", min_length=1),
        FieldRule("note"),
    )
)

SNAPSHOT = Feed(
    dataset="snapshot",
    fields=schemas.SNAPSHOT_FIELDS,
    required_headers=SNAPSHOT_CONTRACT.required,
    contract=SNAPSHOT_CONTRACT,
    raw_table="raw_snapshot",
    raw_fields=schemas.SNAPSHOT_FIELDS,
    load_time_column="loaded_at",
)
EVENTS = Feed(
    dataset="events",
    fields=schemas.EVENT_FIELDS,
    required_headers=tuple(schemas.EVENT_FIELDS.names),
    contract=EVENTS_CONTRACT,
    raw_table="raw_events",
    raw_fields=schemas.positional(len(schemas.EVENT_FIELDS)),
    load_time_column="load_ts",
)
FEEDS = (SNAPSHOT, EVENTS)


def get_feed(dataset: str) -> Feed:
    for feed in FEEDS:
        if feed.dataset == dataset:
            return feed
    raise ValueError(f"There is no dataset {dataset!r}.")
