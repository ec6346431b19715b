"""Vectorised word splitting and 64-bit n-gram hashing for batches of texts.

A word is a maximal run of characters other than ASCII whitespace (space and U+0009 to U+000D).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from nightgate.llm.arrays import (
    get_bytes_and_offsets,
    concatenate_ranges,
    sizes_to_offsets,
    splitmix64_hash,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LONG_WORD_BYTES = 32
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


class Words:
    """Word boundaries for a batch of texts.

    Word `i` is `content[starts[i]:ends[i]]`, and text `t` spans word indices `offsets[t]:offsets[t + 1]`.
    """

    def __init__(self, texts: pa.Array) -> None:
        content, text_offsets = get_bytes_and_offsets(texts)
        # End each text with a newline and pad the buffer with spaces so eight-byte reads stay in bounds.
        self.content = np.concatenate(
            [
                np.insert(content, text_offsets[1:], ord("\n")),
                np.full(8, ord(" "), np.uint8),
            ]
        )
        self.text_starts = text_offsets + np.arange(len(text_offsets))
        is_whitespace = (self.content == ord(" ")) | (self.content - np.uint8(9) <= 4)
        self.starts, self.ends = (
            np.flatnonzero(np.diff(is_whitespace, prepend=True)).reshape(-1, 2).T.copy()
        )
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    @cached_property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word, computed in eight-byte blocks."""
        blocks = np.ndarray(len(self.content) - 7, "<u8", self.content, strides=1)
        lengths = self.ends - self.starts
        first_block = blocks[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = splitmix64_hash(first_block + splitmix64_hash(lengths.view(np.uint64)))
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = np.flatnonzero(lengths > offset)
            block = (
                blocks[self.starts[remaining] + offset]
                & _PREFIX_BYTE_MASKS[np.minimum(lengths[remaining] - offset, 8)]
            )
            hashes[remaining] = splitmix64_hash(
                hashes[remaining] * _HASH_MULTIPLIER + block
            )
        for i in np.flatnonzero(lengths > _LONG_WORD_BYTES):
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.content[self.starts[i] : self.ends[i]]
            )
        return hashes

    def line_offsets(self, min_newlines: int = 1) -> np.ndarray:
        """Return the word offsets of segments separated by at least `min_newlines` newlines, then the total word count."""
        next_word_indices = np.searchsorted(
            self.starts, np.flatnonzero(self.content == ord("\n"))
        )
        word_indices, newline_counts = np.unique(next_word_indices, return_counts=True)
        return np.union1d(word_indices[newline_counts >= min_newlines], self.offsets)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each `width`-word window that does not cross a text boundary."""
        return concatenate_ranges(
            self.offsets[:-1], np.maximum(self.counts - width + 1, 0)
        )

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash each sliding window of `width` words. Only the hashes at `window_starts` are valid."""
        return sliding_reduce(
            self.hashes,
            width,
            lambda left, right: splitmix64_hash(left * _HASH_MULTIPLIER + right),
        )

    def run_hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash each word span defined by `starts` and `lengths`. All lengths must be positive."""
        indices = concatenate_ranges(starts, lengths)
        positions = (indices - np.repeat(starts, lengths) + 1).view(np.uint64)
        return np.add.reduceat(
            splitmix64_hash(self.hashes[indices] + positions * _HASH_MULTIPLIER),
            sizes_to_offsets(lengths)[:-1],
        )


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values in log(`width`) passes by combining possibly overlapping halves."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values
