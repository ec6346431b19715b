"""Merge-on-read tables: each merge is an append, so its cost scales with the incoming rows only.

Each merge is stored under an increasing `merge_no`, and reads combine the merges into the current rows. Accumulated
merges are compacted, but never with an older merge that exceeds their combined size, so a row is rewritten only a
logarithmic number of times. `compact` runs a full compaction, after which reads are plain scans.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from nightgate.schemas import BIGINT, layout
from nightgate.sources.stored_table import (
    StagedWrite,
    Partition,
    Receipts,
    StoredTable,
    align_to_schema,
)

# A merge function: reduces the rows of consecutive merges, tagged with `merge_no`, to a single equivalent merge.
type Fold = Callable[[DataFrame], DataFrame]

MERGES_PER_COMPACTION = 8
_MERGE_NO_PARTITION = Partition("merge_no", BIGINT, lambda _: lit(0))


def upsert_by_keys(*keys: str) -> Fold:
    """Return a merge function that keeps each key's rows from the latest merge containing it. Null keys never match."""
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)

    def upsert(df: DataFrame) -> DataFrame:
        merge_rank = rank().over(Window.partitionBy(*keys).orderBy(desc("merge_no")))
        latest_df = (
            df.filter(keys_not_null)
            .withColumn("_place", merge_rank)
            .filter("_place = 1")
            .drop("_place")
        )
        return latest_df.union(df.filter(f"NOT ({keys_not_null})"))

    return upsert


class MergedTable(StoredTable):
    """A merge-on-read table updated through `merge`. Columns prefixed with `_` are internal to its `fold` function."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        declared_schema: StructType | None,
        fold: Fold,
    ) -> None:
        super().__init__(spark, path, declared_schema, [_MERGE_NO_PARTITION])
        self._fold = fold

    def read(self) -> DataFrame:
        """Return the current rows. Filters on the keys are pushed down to the scans of all merges."""
        df = self._folded(self._merges())
        return df.drop(*[name for name in df.columns if name.startswith("_")])

    def versions(self) -> DataFrame:
        """Return all rows with `merge_no`, including superseded ones, as a plain scan that allows any filter pushdown."""
        return self.read_as(layout(self.schema, merge_no=BIGINT))

    def stage_merge(self, df: DataFrame) -> StagedWrite:
        """Stage `df` as the next merge. Its rows must already be reduced as the merge function would reduce them."""
        self._fold_piled_merges()
        staged = self.stage(
            df.withColumn("merge_no", lit(max(self._merges(), default=-1) + 1))
        )
        return replace(staged, schema=df.schema.toNullable())

    def merge(self, df: DataFrame, receipts: Receipts | None = None) -> DataFrame:
        """Stage and publish `df` without reading the table, and return its rows as stored."""
        staged = self.stage_merge(align_to_schema(df, self.schema or df.schema))
        self.publish([staged], receipts)
        return staged.read()

    def compact(self) -> None:
        self.overwrite(self._folded(self._merges()))

    def _merges(self) -> list[int]:
        merge_numbers = {
            int(path.rpartition("merge_no=")[2]) for path in self._current().folders
        }
        return sorted(merge_numbers | {0} if self._current().adopted else merge_numbers)

    def _folded(self, merge_numbers: Sequence[int]) -> DataFrame:
        if len(merge_numbers) < 2:
            return super().read()
        return align_to_schema(
            self._fold(self.versions().filter(col("merge_no") >= merge_numbers[0])),
            self.schema,
        )

    def _fold_piled_merges(self) -> None:
        merge_numbers = self._merges()
        if len(merge_numbers) < MERGES_PER_COMPACTION:
            return
        sizes = [self.size_bytes(merge_no=[number]) for number in merge_numbers]
        for start in range(
            bool(self._current().adopted),
            len(merge_numbers) - MERGES_PER_COMPACTION + 1,
        ):
            if sizes[start] <= sum(sizes[start + 1 :]):
                to_compact = merge_numbers[start:]
                self.publish(
                    [
                        self.stage(
                            self._folded(to_compact).withColumn(
                                "merge_no", lit(to_compact[0])
                            )
                        )
                    ],
                    merge_no=to_compact,
                )
                return
