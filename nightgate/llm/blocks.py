"""Corpus-wide aggregation over hashed text fragments, shuffling only a few bytes per fragment.

Exploding a corpus into one row per shingle shuffles many times its size, and frequent shingles become
hot keys. Instead, texts are grouped into blocks of several megabytes. Each block pre-aggregates its keys
and sends them, packed, to one reducer group per key range, which returns results only for keys found in
multiple blocks. Each key is sent at most once per block, regardless of its frequency.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, octet_length, pmod, struct, xxhash64

from nightgate.llm.arrays import (
    to_binary_array,
    get_column_array,
    get_bytes_and_offsets,
    to_long_list_array,
    find_run_offsets,
)
from nightgate.session import ship_library

_MIN_BLOCK_BYTES = 4 << 20
_MAX_BLOCK_BYTES = 64 << 20
_BLOCKS_PER_RANGE = 2


@dataclass(frozen=True)
class SortedKeyValues:
    """A mapping from distinct unsigned keys to values, stored as parallel arrays sorted by key."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of_counts(cls, keys: np.ndarray) -> SortedKeyValues:
        return cls(*np.unique(keys, return_counts=True))

    def get(self, keys: np.ndarray, default: np.ndarray | int) -> np.ndarray:
        if not len(self.keys):
            return np.broadcast_to(default, keys.shape)
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)

    def frequencies(self, keys: np.ndarray) -> np.ndarray:
        """Return the corpus frequency of a block's `keys`. `self` must hold the global counts of its shared keys."""
        local_counts = SortedKeyValues.of_counts(keys)
        counts = self.get(local_counts.keys, local_counts.values)
        return SortedKeyValues(local_counts.keys[counts > 1], counts[counts > 1]).get(
            keys, 1
        )


_EMPTY_KEY_VALUES = SortedKeyValues(np.empty(0, np.uint64), np.empty(0, np.int64))


class TextBlocks:
    """The distinct rows of a DataFrame with a `text` column, hash-partitioned into blocks of about `block_bytes`.

    The default block size grows with the square root of the corpus size, from 4 MiB to 64 MiB at about 100 TB,
    which keeps at least a dozen keys in every message. A task needs about 20 times its block size in memory.

    Block assignment depends only on row content, so a retried task sees the same rows. Rows are
    deduplicated before the shuffle, and all steps of a job reuse that shuffle.
    """

    def __init__(self, rows: DataFrame, block_bytes: int | None = None) -> None:
        ship_library(rows.sparkSession)
        total_bytes = rows.agg(F.sum(octet_length("text") + 32)).first()[0] or 1
        block_bytes = block_bytes or min(
            max(isqrt(50 * total_bytes), _MIN_BLOCK_BYTES), _MAX_BLOCK_BYTES
        )
        num_blocks = ceil(total_bytes / block_bytes)
        block_id = pmod(xxhash64(*rows.columns), lit(num_blocks)).alias("block")
        self._blocks = rows.groupBy(block_id).agg(
            collect_set(struct(*rows.columns)).alias("rows")
        )
        self._ranges = ceil(num_blocks / _BLOCKS_PER_RANGE)
        # Keys below this bound are shuffled as four bytes, with a collision rate of about 1 in 3,000.
        self.short_keys = self._ranges << 32

    def apply(
        self,
        block_fn: Callable[[int, pa.Table, SortedKeyValues], pa.Table],
        schema: str,
        shared_df: DataFrame | None = None,
    ) -> DataFrame:
        """Run `block_fn(block_id, rows, aggregates)` on each block; `aggregates` is its part of a `share` result."""

        def process_block(
            key: tuple, block: pa.Table, responses: pa.Table | None
        ) -> pa.Table:
            rows = pa.Table.from_struct_array(get_column_array(block, "rows").flatten())
            return block_fn(
                key[0].as_py(),
                rows,
                _decode_responses(responses) if responses else _EMPTY_KEY_VALUES,
            )

        grouped_blocks = self._blocks.groupBy("block")
        if shared_df is None:
            return grouped_blocks.applyInArrow(
                lambda key, block: process_block(key, block, None), schema
            )
        return grouped_blocks.cogroup(shared_df.groupBy("sender")).applyInArrow(
            process_block, schema
        )

    def share(
        self,
        aggregate_fn: Callable[[pa.Table, SortedKeyValues], SortedKeyValues],
        combine_fn: np.ufunc,
        key_bound: int,
        shared_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return each block's `aggregate_fn` keys that also occur in other blocks, with globally combined values."""
        range_width = -(-key_bound // self._ranges)
        packed_dtype = np.uint32 if range_width <= 1 << 32 else np.uint64

        def emit_partials(
            block_id: int, rows: pa.Table, shared_aggregates: SortedKeyValues
        ) -> pa.Table:
            local_aggregates = aggregate_fn(rows, shared_aggregates)
            range_ids, remainders = np.divmod(
                local_aggregates.keys, np.uint64(range_width)
            )
            offsets = find_run_offsets(range_ids)
            return pa.table(
                {
                    "range": range_ids[offsets[:-1]].view(np.int64),
                    "sender": np.full(len(offsets) - 1, block_id),
                    "rests": to_binary_array(remainders.astype(packed_dtype), offsets),
                    "values": to_binary_array(
                        local_aggregates.values.astype(np.int64), offsets
                    ),
                }
            )

        def reduce_range(key: tuple, partials: pa.Table) -> pa.Table:
            remainders = get_bytes_and_offsets(get_column_array(partials, "rests"))[
                0
            ].view(packed_dtype)
            values, byte_offsets = get_bytes_and_offsets(
                get_column_array(partials, "values")
            )
            order = np.argsort(remainders)
            blocks_per_key = np.diff(find_run_offsets(remainders[order]))
            order = order[np.repeat(blocks_per_key > 1, blocks_per_key)]
            run_offsets = find_run_offsets(remainders[order])
            combined = np.repeat(
                combine_fn.reduceat(values.view(np.int64)[order], run_offsets[:-1]),
                np.diff(run_offsets),
            )

            input_order = np.argsort(order)
            offsets = np.searchsorted(order[input_order], byte_offsets // 8)
            keys = remainders[order[input_order]] + np.uint64(
                key[0].as_py() * range_width
            )
            columns = [
                partials["sender"],
                to_long_list_array(keys, offsets),
                to_long_list_array(combined[input_order], offsets),
            ]
            return pa.table(columns, ["sender", "keys", "values"]).filter(
                np.diff(offsets) > 0
            )

        partials_df = self.apply(
            emit_partials,
            "range long, sender long, rests binary, values binary",
            shared_df,
        )
        return partials_df.groupBy("range").applyInArrow(
            reduce_range, "sender long, keys array<long>, values array<long>"
        )


def _decode_responses(responses: pa.Table) -> SortedKeyValues:
    keys, values = (
        get_column_array(responses, name).flatten().to_numpy()
        for name in ("keys", "values")
    )
    order = np.argsort(keys.view(np.uint64))
    return SortedKeyValues(keys.view(np.uint64)[order], values[order])
