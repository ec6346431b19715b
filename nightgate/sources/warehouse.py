"""The warehouse: a directory with one subfolder per layer and table.

RAW holds rows as delivered, INT the curated state, GOLD the marts and CTRL the audit evidence.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, regexp_extract, trunc
from pyspark.sql.types import StructType

from nightgate import schemas
from nightgate.curation.conform import latest_deliveries, detect_raw_layout
from nightgate.functions.parsing import read_date
from nightgate.marts.event_totals import add_up_claim_changes
from nightgate.session import run_sql_with_tables, create_scratch_path
from nightgate.sources.filesystem import Folder
from nightgate.sources.merged_table import Fold, MergedTable, upsert_by_keys
from nightgate.sources.stored_table import Partition, StoredTable
from nightgate.sources.tables import table_path

# Run IDs contain their batch date.
RUN_MONTH_PATTERN = r"[0-9]{4}-[0-9]{2}"


def _derive_batch_date(raw: DataFrame) -> Column:
    return read_date(
        col("batch_date" if detect_raw_layout(raw) == "named" else "col_1")
    )


def _derive_run_month(_: DataFrame) -> Column:
    return nullif(regexp_extract("run_id", RUN_MONTH_PATTERN, 0), lit(""))


BATCH_DATE_PARTITION = Partition("batch_date", schemas.DATE, _derive_batch_date)
# The nightly source file of a row; null for rows ingested into RAW by other means.
DELIVERY_PARTITION = Partition(
    "delivery", schemas.TEXT, lambda _: lit(None).cast("string")
)
BATCH_MONTH_PARTITION = Partition(
    "batch_month", schemas.DATE, lambda _: trunc("batch_date", "month")
)
EVENT_DAY_PARTITION = Partition(
    "event_day", schemas.DATE, lambda _: col("event_ts").cast("date")
)
RUN_MONTH_PARTITION = Partition("run_month", schemas.TEXT, _derive_run_month)
# Identifies the retention job run that archived a row.
MOVE_PARTITION = Partition("move", schemas.BIGINT, lambda _: lit(0))


@dataclass(frozen=True)
class TableSpec:
    """A table definition. `schema` defaults to that of the first write; setting `fold` makes it a `MergedTable`."""

    layer: str
    schema: StructType | None = None
    partitions: tuple[Partition, ...] = ()
    fold: Fold | None = None


def _evidence_table_spec(schema: StructType | None = None) -> TableSpec:
    return TableSpec("CTRL", schema, (RUN_MONTH_PARTITION,))


def _dimension_table_spec(key: str) -> TableSpec:
    return TableSpec(
        "INT", schemas.layout(**{key: schemas.TEXT}, first_seen_at=schemas.TIME)
    )


CORE_TABLES = {
    "raw_snapshot": TableSpec(
        "RAW", schemas.RAW_SNAPSHOT, (BATCH_DATE_PARTITION, DELIVERY_PARTITION)
    ),
    "raw_events": TableSpec(
        "RAW", schemas.RAW_EVENTS, (BATCH_DATE_PARTITION, DELIVERY_PARTITION)
    ),
    "curated_claims": TableSpec(
        "INT", schemas.CURATED_CLAIMS, fold=upsert_by_keys("claim_id")
    ),
    "curated_events": TableSpec("INT", schemas.CURATED_EVENTS, fold=latest_deliveries),
    "dim_policy": _dimension_table_spec("policy_id"),
    "dim_customer": _dimension_table_spec("customer_id"),
    "dim_actor": _dimension_table_spec("actor_id"),
    "daily_mart": TableSpec("GOLD", schemas.DAILY_MART),
    "run_audit": TableSpec("CTRL", schemas.RUN_AUDIT, (BATCH_MONTH_PARTITION,)),
    "control_result": _evidence_table_spec(schemas.CONTROL_RESULT),
    "control_exceptions": _evidence_table_spec(schemas.CONTROL_EXCEPTIONS),
    "promotion_history": _evidence_table_spec(schemas.PROMOTION_HISTORY),
}

# Audit tables whose rows the retention job moves to `archived_<name>`.
ARCHIVED_TABLES = (
    "run_audit",
    "control_result",
    "control_result_legacy",
    "control_exceptions",
)

# These tables are created on the first run of the job that maintains them.
JOB_TABLES = {
    "classified_snapshot": TableSpec("RAW"),
    "seen_claim_keys": TableSpec(
        "RAW", schemas.SEEN_CLAIM_KEYS, (BATCH_DATE_PARTITION,)
    ),
    "claim_status_history": TableSpec("INT", fold=upsert_by_keys("claim_id")),
    "claim_ledger": TableSpec("INT", schemas.CLAIM_LEDGER, (EVENT_DAY_PARTITION,)),
    "payment_ledger": TableSpec("INT", schemas.PAYMENT_LEDGER, (EVENT_DAY_PARTITION,)),
    "claim_event_state": TableSpec(
        "INT", schemas.CLAIM_STATE_CHANGES, fold=add_up_claim_changes
    ),
    "batch_sketches": TableSpec(
        "GOLD", fold=upsert_by_keys("batch_date", "column_name")
    ),
    "batch_status": TableSpec("GOLD", schemas.BATCH_STATUS),
    "payment_days": TableSpec("GOLD", schemas.PAYMENT_DAYS),
    "policy_mart": TableSpec("GOLD"),
    "arrived_files": TableSpec("CTRL"),
    "contract_violations": _evidence_table_spec(schemas.CONTRACT_VIOLATIONS),
    "control_result_legacy": _evidence_table_spec(),
    "corrections": _evidence_table_spec(schemas.CORRECTIONS),
    "duplicate_keys": _evidence_table_spec(),
    "expiring_runs": TableSpec("CTRL"),
    "file_manifest": TableSpec("CTRL"),
    "load_log": _evidence_table_spec(schemas.LOAD_LOG),
    "load_rejects": _evidence_table_spec(schemas.LOAD_REJECTS),
    "quarantined_claims": TableSpec("CTRL", partitions=(BATCH_DATE_PARTITION,)),
    "quarantined_events": TableSpec("CTRL"),
    "replaced_events": _evidence_table_spec(),
    "replaced_snapshot": _evidence_table_spec(),
    **{
        f"archived_{name}": TableSpec("CTRL", partitions=(MOVE_PARTITION,))
        for name in ARCHIVED_TABLES
    },
}
TABLES = CORE_TABLES | JOB_TABLES


class Warehouse:
    """Provides access to the tables under `root` by name: `warehouse["run_audit"]` returns a `StoredTable`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Folder(spark, root).path
        self._tables: dict[str, StoredTable] = {}

    @classmethod
    def sandbox(
        cls, spark: SparkSession, tables_dir: str | None = None, *table_names: str
    ) -> Warehouse:
        """Create a scratch warehouse, initializing `table_names` from the exported tables in `tables_dir`.

        Jobs can read and write it normally; the exported files are neither modified nor copied.
        """
        warehouse = cls(spark, create_scratch_path(spark, "warehouse"))
        for name in table_names:
            warehouse[name].adopt(table_path(tables_dir, name), TABLES[name].schema)
        return warehouse

    def __getitem__(self, name: str) -> StoredTable | MergedTable:
        if name not in self._tables:
            spec = TABLES[name]
            path = self.path(spec.layer.lower(), name)
            if spec.fold:
                self._tables[name] = MergedTable(
                    self.spark, path, spec.schema, spec.fold
                )
            else:
                self._tables[name] = StoredTable(
                    self.spark, path, spec.schema, spec.partitions
                )
        return self._tables[name]

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    @property
    def catalog_schema(self) -> str:
        """The Spark catalog schema for this warehouse's views, named after its root directory."""
        return (
            re.sub(r"\W", "_", self.root.rpartition("/")[2], flags=re.ASCII).lower()
            + "_sem"
        )

    def readers(self) -> dict[str, Callable[[], DataFrame]]:
        """Map each table name to a function that reads the table."""
        return {name: lambda name=name: self[name].read() for name in TABLES}

    def sql(self, text: str, **params: Any) -> DataFrame:
        """Run an ad-hoc query over the warehouse's tables."""
        return run_sql_with_tables(self.spark, self.readers(), text, params)
