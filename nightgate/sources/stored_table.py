"""Parquet tables with atomic commits, following the write-audit-publish pattern.

Spark cannot overwrite a Parquet directory that it is reading, and an interrupted append leaves
partial output. Each write therefore goes to a new subfolder, and a small JSON manifest, published
last, lists the table's active subfolders. An interruption leaves either the old or the new version.

Each table supports a single writer at a time. Published data is never deleted here:
`superseded_folders` lists what a retention job can remove.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType, StructType

from nightgate.functions.values import is_one_of
from nightgate.operators.keyed import broadcast_if_small
from nightgate.schemas import TEXT, layout
from nightgate.session import create_local_df
from nightgate.sources.filesystem import Folder, escape_glob_path

type Receipts = Mapping[str, Any]

_WRITE_DIR_PREFIX = "write="
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Partition:
    """A partition column. `derive` computes it when it is missing from a DataFrame."""

    name: str
    kind: DataType
    derive: Callable[[DataFrame], Column]

    def column_for(self, schema: StructType) -> str:
        """Return the column name, prefixed with `_` if a non-string partition collides with a string column in `schema`."""
        has_conflict = any(
            column.name.lower() == self.name and column.dataType == TEXT != self.kind
            for column in schema
        )
        return "_" * has_conflict + self.name


@dataclass(frozen=True)
class StagedWrite:
    """Data that is written to a table's directory but is invisible to readers until published."""

    table: StoredTable
    schema: StructType
    folders: list[str]

    def read(self) -> DataFrame:
        return self.table.scan(self.folders, self.schema)

    def values(self, partition_name: str) -> set[str | None]:
        """Return the distinct staged values of a partition column, as strings."""
        partition_values = {
            _parse_partition_values(folder)[partition_name] for folder in self.folders
        }
        return {
            None if value == _NULL_PARTITION else value for value in partition_values
        }

    def split(self, **partitions: Collection) -> tuple[StagedWrite, StagedWrite]:
        """Split into two staged writes: the matching partitions and the rest."""
        matching_folders = _filter_by_partitions(self.folders, partitions)
        return replace(self, folders=matching_folders), replace(
            self, folders=sorted(set(self.folders) - set(matching_folders))
        )

    def discard(self) -> None:
        for folder in self.folders:
            self.table.folder.discard(folder)


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    adopted: str | None = None
    folders: list[str] = field(default_factory=list)
    receipts: dict[str, Any] = field(default_factory=dict)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align `df` to `schema`, dropping extra columns and filling missing ones with null."""
    return df.to(schema.toNullable())


class StoredTable:
    """A versioned table at `path`. Until its first write it is empty and uses `declared_schema`, if given.

    A write may include `receipts`: commit metadata, such as "this file is loaded", that is published
    atomically with the data. A restarted job uses it to identify writes that were already committed.
    Setting a receipt to None removes it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        declared_schema: StructType | None = None,
        partitions: Sequence[Partition] = (),
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self._declared = declared_schema
        self._partitions = partitions
        self._seen: _Version | None = None

    def exists(self) -> bool:
        return self._current().number > 0

    @property
    def schema(self) -> StructType | None:
        schema_json = self._current().schema
        return StructType.fromJson(schema_json) if schema_json else self._declared

    @property
    def receipts(self) -> Receipts:
        return self._current().receipts

    def locations(self) -> list[str]:
        """Return the data paths of the current version, for external readers."""
        version = self._current()
        return ([version.adopted] if version.adopted else []) + [
            self.folder.path_of(folder) for folder in version.folders
        ]

    def superseded_folders(self) -> list[str]:
        """List unreferenced subfolders: replaced data and orphaned output from interrupted writes."""
        write_folders = [
            name for name in self.folder.names() if name.startswith(_WRITE_DIR_PREFIX)
        ]
        leaf_folders = {
            leaf for name in write_folders for leaf in self._leaves(name) or [name]
        }
        return [
            self.folder.path_of(folder)
            for folder in sorted(leaf_folders - set(self._current().folders))
        ]

    def read(self, **partitions: Collection) -> DataFrame:
        """Read a snapshot of the current version; later writes don't affect the DataFrame.

        `read(batch_date=dates)` prunes to those partitions without listing the others.
        """
        if self.schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self.folder.path}")
        return self.read_as(self.schema, **partitions)

    def read_as(self, schema: StructType, **partitions: Collection) -> DataFrame:
        """Read the table like `read`, but using `schema`, which may include partition columns."""
        folders = _filter_by_partitions(self._current().folders, partitions)
        if not self._current().adopted:
            return self.scan(folders, schema)
        external_df, partition_filter = self._adopted(partitions)
        filtered_df = align_to_schema(external_df.filter(partition_filter), schema)
        return filtered_df.union(self.scan(folders, schema)) if folders else filtered_df

    def partitions_of(self, df: DataFrame) -> dict[str, set]:
        """Return the distinct values of each partition column for `df`, which must have the table's columns."""
        partition_columns = [
            partition.column_for(self.schema) for partition in self._partitions
        ]
        partition_rows = (
            self._with_partitions(df).select(*partition_columns).distinct().collect()
        )
        return {
            partition.name: {row[index] for row in partition_rows}
            for index, partition in enumerate(self._partitions)
        }

    def size_bytes(self, **partitions: Collection) -> int:
        """Return the total size of the selected partitions, excluding external data registered by `adopt`."""
        return sum(
            map(
                self.folder.size_bytes,
                _filter_by_partitions(self._current().folders, partitions),
            )
        )

    def scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given subfolders of the table, whether staged or published."""
        if not folders:
            return create_local_df(self.spark, [], schema)
        derived_types = {
            name: partition.kind for name, partition in self._derived(schema).items()
        }
        reader = self.spark.read.schema(
            layout(schema, write=TEXT, **derived_types)
        ).option("basePath", self.folder.path)
        return align_to_schema(
            reader.parquet(
                *[escape_glob_path(self.folder.path_of(folder)) for folder in folders]
            ),
            schema,
        )

    def create(self) -> None:
        """Create the table with its declared schema if it doesn't exist."""
        if not self.exists():
            self._commit(self._current(), schema=self._declared.jsonValue())

    def widen(self, schema: StructType) -> None:
        """Evolve the table schema by adding missing columns from `schema`. They are null in existing rows."""
        current_schema = self.schema or StructType()
        if missing_columns := [
            column for column in schema if column.name not in current_schema.names
        ]:
            self._commit(
                self._current(),
                schema=StructType([*current_schema, *missing_columns]).jsonValue(),
            )

    def adopt(self, path: str, schema: StructType | None = None) -> None:
        """Create the table over external Parquet data without copying or modifying it. Infer `schema` if omitted."""
        if self.exists():
            raise FileExistsError(self.folder.path)
        path = Folder(self.spark, path).path
        schema = schema or self.spark.read.parquet(escape_glob_path(path)).schema
        self._commit(self._current(), schema=schema.jsonValue(), adopted=path)

    def stage(self, df: DataFrame, rebalance: bool = False) -> StagedWrite:
        """Write `df` without publishing it. Set `rebalance` if each task holds rows for many table partitions."""
        write_folder = self.folder.new_name(_WRITE_DIR_PREFIX)
        partition_columns = [
            partition.column_for(df.schema) for partition in self._partitions
        ]
        output_df = self._with_partitions(df)
        writer = (
            output_df.hint("rebalance", *partition_columns) if rebalance else output_df
        ).write
        writer.parquet(
            self.folder.path_of(write_folder), partitionBy=partition_columns or None
        )
        return StagedWrite(self, df.schema.toNullable(), self._leaves(write_folder))

    def publish(
        self,
        staged_writes: Sequence[StagedWrite],
        receipts: Receipts | None = None,
        **replaced_partitions: Collection,
    ) -> None:
        """Commit `staged_writes` to the table, overwriting `replaced_partitions` if any are given."""
        base_version, schema = self._current(), self.schema or staged_writes[0].schema
        if replaced_partitions and base_version.adopted:
            external_df, is_replaced = self._adopted(replaced_partitions)
            base_version, staged_writes = replace(base_version, adopted=None), [
                *staged_writes,
                self.stage(external_df.filter(~is_replaced.eqNullSafe(True))),
            ]
        replaced_folders = set(
            _filter_by_partitions(base_version.folders, replaced_partitions)
            if replaced_partitions
            else ()
        )
        folders = [
            folder for folder in base_version.folders if folder not in replaced_folders
        ] + _get_staged_folders(staged_writes)
        self._commit(base_version, receipts, schema=schema.jsonValue(), folders=folders)

    def append(self, df: DataFrame, receipts: Receipts | None = None) -> DataFrame:
        """Append `df`, aligned to the table schema, and return its rows as stored."""
        staged = self.stage(align_to_schema(df, self.schema or df.schema))
        self.publish([staged], receipts)
        return staged.read()

    def append_new(
        self,
        df: DataFrame,
        keys: Sequence[str],
        receipts: Receipts | None = None,
        **partitions: Collection,
    ) -> DataFrame:
        """Append rows whose `keys` are not already in the table. Pass `partitions` to restrict the key lookup."""
        if self.locations():
            df = df.join(
                broadcast_if_small(self.read(**partitions).select(*keys)),
                list(keys),
                "left_anti",
            )
        return self.append(df, receipts)

    def overwrite(self, df: DataFrame, receipts: Receipts | None = None) -> None:
        """Replace the table's data and schema with `df`, which may be derived from the table itself."""
        base_version = self._current()
        staged = self.stage(df)
        self._commit(
            base_version,
            receipts,
            schema=staged.schema.jsonValue(),
            adopted=None,
            folders=staged.folders,
        )

    def compact(self) -> None:
        """Rewrite the table to compact the small files left by repeated appends."""
        base_version = self._current()
        staged = self.stage(self.read(), rebalance=True)
        self._commit(
            base_version,
            schema=staged.schema.jsonValue(),
            adopted=None,
            folders=staged.folders,
        )

    def truncate(self) -> None:
        """Remove all rows and receipts, preserving the schema."""
        self._commit(replace(self._current(), receipts={}), adopted=None, folders=[])

    def _with_partitions(self, df: DataFrame) -> DataFrame:
        derived_partitions = self._derived(df.schema)
        return (
            df.withColumns(
                {
                    name: partition.derive(df)
                    for name, partition in derived_partitions.items()
                }
            )
            if derived_partitions
            else df
        )

    def _derived(self, schema: StructType) -> dict[str, Partition]:
        partitions_by_column = {
            partition.column_for(schema): partition for partition in self._partitions
        }
        return {
            name: partition
            for name, partition in partitions_by_column.items()
            if name not in map(str.lower, schema.names)
        }

    def _adopted(
        self, partitions: Mapping[str, Collection]
    ) -> tuple[DataFrame, Column]:
        """Return the external data, which has no partition folders, and a predicate that selects `partitions`."""
        external_df = self.spark.read.schema(self.schema).parquet(
            escape_glob_path(self._current().adopted)
        )
        filtered_partitions = [
            partition for partition in self._partitions if partition.name in partitions
        ]
        conditions = [
            is_one_of(partition.column_for(self.schema), partitions[partition.name])
            for partition in filtered_partitions
        ]
        return self._with_partitions(external_df), reduce(and_, conditions, lit(True))

    def _leaves(self, write_folder: str) -> list[str]:
        """List the leaf folders that contain a write's data files."""
        leaves = [write_folder]
        for partition in self._partitions:
            children = [
                (leaf, name) for leaf in leaves for name in self.folder.names(leaf)
            ]
            leaves = [
                f"{leaf}/{name}"
                for leaf, name in children
                if name.lstrip("_").startswith(f"{partition.name}=")
            ]
        return leaves

    def _current(self) -> _Version:
        if self._seen is None or self.folder.exists(
            _version_file(self._seen.number + 1)
        ):
            manifest_files = [
                name
                for name in self.folder.names("_versions")
                if name.endswith(".json")
            ]
            manifest = (
                json.loads(self.folder.read_text(f"_versions/{manifest_files[-1]}"))
                if manifest_files
                else {}
            )
            self._seen = _Version(**manifest)
        return self._seen

    def _commit(
        self, base_version: _Version, receipts: Receipts | None = None, **changes: Any
    ) -> None:
        """Commit the version after `base_version`, failing if another writer has already committed it."""
        merged_receipts = {
            name: value
            for name, value in {**base_version.receipts, **(receipts or {})}.items()
            if value is not None
        }
        version = replace(
            base_version,
            number=base_version.number + 1,
            receipts=merged_receipts,
            **changes,
        )
        self.folder.publish(
            _version_file(version.number), json.dumps(asdict(version)).encode()
        )
        self._seen = version


def _version_file(number: int) -> str:
    return f"_versions/{number:010d}.json"


def _get_staged_folders(staged_writes: Iterable[StagedWrite]) -> list[str]:
    return [folder for staged in staged_writes for folder in staged.folders]


def _parse_partition_values(folder: str) -> dict[str, str]:
    return dict(part.lstrip("_").split("=", 1) for part in folder.split("/"))


def _filter_by_partitions(
    folders: list[str], partitions: Mapping[str, Collection]
) -> list[str]:
    for name, values in partitions.items():
        partition_values = {
            _NULL_PARTITION if value is None else str(value) for value in values
        }
        folders = [
            folder
            for folder in folders
            if _parse_partition_values(folder)[name] in partition_values
        ]
    return folders
