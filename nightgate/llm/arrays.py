"""NumPy and Arrow helpers for use inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of `sizes`: each item's start offset, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concatenate_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def find_run_start_per_row(*columns: np.ndarray) -> np.ndarray:
    """Return, for each row, the start offset of its run of equal rows."""
    offsets = find_run_offsets(*columns)
    return np.repeat(offsets[:-1], np.diff(offsets))


def iter_bounded_spans(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Iterate over (start, end) spans of items whose total size, excluding the last item, is at most `limit`."""
    return pairwise(find_run_offsets((offsets[:-1] - offsets[0]) // limit).tolist())


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array. It must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_slices(texts: pa.Array, limit_bytes: int) -> Iterator[pa.Array]:
    """Iterate over `texts` in slices of about `limit_bytes`, keeping working memory independent of batch size."""
    offsets = get_bytes_and_offsets(texts)[1]
    return (
        texts[start:end]
        for start, end in iter_bounded_spans(
            offsets + np.arange(len(offsets)), limit_bytes
        )
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `values` at `offsets` and return the raw bytes of each slice as an Arrow binary array."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data_buffer]
    )


def to_long_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split 64-bit `values` at `offsets` into an Arrow list array matching Spark's `array<long>`."""
    return pa.ListArray.from_arrays(
        pa.array(offsets).cast(pa.int32()), values.view(np.int64)
    )


def get_column_array(table: pa.Table, name: str) -> pa.Array:
    return table[name].combine_chunks()


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finaliser, which is bijective."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
