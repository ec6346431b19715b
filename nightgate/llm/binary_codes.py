"""64-bit binary codes for vectors, and multi-index hash tables for Hamming radius search.

See Gong and Lazebnik, "Iterative quantization" (CVPR 2011), and Norouzi, Punjani and Fleet, "Fast search in
Hamming space with multi-index hashing" (CVPR 2012).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from nightgate.llm.arrays import concatenate_ranges, sizes_to_offsets
from nightgate.llm.vectors import normalise_rows

CODE_BITS = 64
_SUBSTRINGS = 4
_SUBSTRING_VALUES = np.arange(1 << CODE_BITS // _SUBSTRINGS, dtype="<u2")
# Substring XOR masks sorted by popcount, and the number of masks with fewer than 0, 1, 2, ... bits set.
_FLIP_MASKS = np.argsort(np.bitwise_count(_SUBSTRING_VALUES), kind="stable")
_FLIP_MASK_OFFSETS = sizes_to_offsets(np.bincount(np.bitwise_count(_SUBSTRING_VALUES)))


@dataclass(frozen=True)
class BinaryEncoder:
    """Encodes vectors as sign bits after normalisation, centring and a learned projection."""

    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, iterations: int = 30, seed: int = 0
    ) -> BinaryEncoder:
        """Compute the leading principal components and rotate them to minimise the quantisation error."""
        unit_vectors = normalise_rows(sample)
        centre = unit_vectors.sum(axis=0) / max(len(unit_vectors), 1)
        centred = unit_vectors - centre
        principal_axes = np.linalg.eigh(centred.T @ centred)[1][:, -CODE_BITS:]
        projected = centred @ principal_axes
        rotation = _nearest_rotation(
            np.random.default_rng(seed).normal(
                size=(principal_axes.shape[1], CODE_BITS)
            )
        )
        for _ in range(iterations):
            rotation = _nearest_rotation(projected.T @ np.sign(projected @ rotation))
        return cls(centre, principal_axes @ rotation)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        signs = (normalise_rows(vectors) - self.centre) @ self.projection > 0
        return np.packbits(signs, axis=1).view(np.uint64).ravel()


class SubstringTables:
    """Indexes codes with one hash table per 16-bit substring, mapping each value to the matching codes."""

    def __init__(self, codes: np.ndarray) -> None:
        self._codes = codes
        self._tables = []
        for values in _split_into_substrings(codes).T:
            sizes = np.bincount(values, minlength=len(_SUBSTRING_VALUES))
            self._tables.append(
                (
                    sizes > 0,
                    sizes_to_offsets(sizes),
                    sizes,
                    np.argsort(values, kind="stable"),
                )
            )

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Return the sorted indices of all codes whose Hamming distance from `code` is at most `radius`.

        The per-substring distance limits sum to `radius` + 1. By the pigeonhole principle, every match is below
        the limit in at least one substring, so probing each table below its limit finds all matches.
        """
        is_match = np.zeros(len(self._codes), bool)
        for table_index, (substring, table) in enumerate(
            zip(_split_into_substrings(np.array([code]))[0], self._tables)
        ):
            occupied, starts, sizes, code_indices = table
            limit = (min(radius, CODE_BITS) + _SUBSTRINGS - table_index) // _SUBSTRINGS
            probes = _FLIP_MASKS[: _FLIP_MASK_OFFSETS[limit]] ^ int(substring)
            probes = probes[occupied[probes]]
            candidates = code_indices[concatenate_ranges(starts[probes], sizes[probes])]
            is_match[candidates] = (
                np.bitwise_count(self._codes[candidates] ^ code) <= radius
            )
        return np.flatnonzero(is_match)


def _split_into_substrings(codes: np.ndarray) -> np.ndarray:
    return (
        np.ascontiguousarray(codes)
        .view(_SUBSTRING_VALUES.dtype)
        .reshape(-1, _SUBSTRINGS)
    )


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt
