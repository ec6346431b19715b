"""Vectorised operations on the Unicode code points of text arrays."""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nightgate.llm.arrays import get_bytes_and_offsets, sizes_to_offsets


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of `texts` and the offset of each text."""
    code_points = np.frombuffer(
        str(get_bytes_and_offsets(texts)[0].data, "utf-8").encode("utf-32-le"), "<u4"
    )
    return code_points, sizes_to_offsets(pc.utf8_length(texts).to_numpy())


class CharacterLookupTable:
    """Applies `char_fn` (character to non-negative integer) to code point arrays, caching each character's result."""

    def __init__(self, char_fn: Callable[[str], int]) -> None:
        self._describe = char_fn
        self._known = np.full(sys.maxunicode + 1, -1, np.int32)

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        values = self._known.take(code_points)
        if len(values) and values.min() < 0:
            uncached = np.unique(code_points[values < 0])
            self._known[uncached] = [
                self._describe(chr(code_point)) for code_point in uncached.tolist()
            ]
            values = self._known.take(code_points)
        return values
