"""Encode full texts as token ids using a `tokenizers` vocabulary file."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from nightgate.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    iter_text_slices,
)

_SLICE_BYTES = 4 << 20
_LIBRARY_CALL_BYTES = 8 << 10
_CACHE_BYTES = 32 << 20

# Bytes that can start a UTF-8 whitespace character: ASCII controls, space, and four multi-byte lead bytes.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
# The space in this separator is itself a split point, so no piece can contain the whole separator.
_SEPARATOR = "\x01 \x7f"
_PROBE_TEXT = "It's  a\tTEST ,\n\n  of 12 345 cafés \u00a0 \n and\r\n 語 ... ok.\n\nSee: a.com,b;c!\nend? "


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of the vocabulary file `name` in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def encoder_for(path: str, end_id: int) -> TextEncoder:
    """Return the per-process encoder, whose cache is reused across tasks. `path` must exist on every node."""
    return TextEncoder(path, end_id)


class TextEncoder:
    """Caching encoder that matches `tokenizers` with `add_special_tokens=False` and appends `end_id`.

    Byte-level and word-level vocabularies never merge across the space or newline before a word, or with the
    punctuation after it. Splitting texts at these boundaries and encoding each distinct piece once is several
    times faster than encoding them directly. A bounded cache keeps the earliest pieces seen, which include the
    frequent ones. If a probe shows that splitting changes the token ids, the encoder falls back to full texts.
    """

    def __init__(self, path: str, end_id: int) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._end_id = end_id
        self.id_type = np.dtype(
            "<u2"
            if max(self._tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16
            else "<u4"
        )
        self._known_pieces = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.binary())

        special_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        # The tokenizer extracts special tokens first, so the whitespace before one is not part of any word.
        self._begins_word = ~np.isin(
            np.arange(256),
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in special_tokens)],
        )
        probe = pa.array([_PROBE_TEXT, *special_tokens])
        self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._separator_id = self._tokenizer.token_to_id(_SEPARATOR)
        self._encode = self._by_pieces
        if not np.array_equal(self._by_pieces(probe)[0], self._as_wholes(probe)[0]):
            self._encode = self._as_wholes

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token ids and per-text offsets for each size-bounded chunk of `texts`."""
        for chunk in iter_text_slices(texts, _SLICE_BYTES):
            id_bytes, offsets = self._encode(chunk)
            offsets = offsets // self.id_type.itemsize
            yield np.insert(
                id_bytes.view(self.id_type), offsets[1:], self._end_id
            ), offsets + np.arange(len(offsets))

    def _as_wholes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return get_bytes_and_offsets(
            pa.array(
                [
                    self._ids(text).astype(self.id_type).tobytes()
                    for text in texts.to_pylist()
                ]
            )
        )

    def _by_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, text_offsets = get_bytes_and_offsets(texts)
        splits = _find_split_offsets(content, text_offsets, self._begins_word)
        pieces = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(content)
        )

        dict_array = pieces.dictionary_encode()
        ids, offsets = get_bytes_and_offsets(
            self._of_distinct(dict_array.dictionary).take(dict_array.indices)
        )
        return ids, offsets[np.searchsorted(splits, text_offsets)]

    def _of_distinct(self, pieces: pa.Array) -> pa.Array:
        cache_hits = pc.index_in(self._known_pieces, pieces)
        indices = np.full(len(pieces), -1)
        indices[cache_hits.drop_null().to_numpy()] = pc.indices_nonzero(
            cache_hits.is_valid()
        ).to_numpy()
        uncached = pieces.filter(indices < 0)
        indices[indices < 0] = len(self._known_ids) + np.arange(len(uncached))

        ids = pa.concat_arrays(
            [
                self._known_ids,
                *map(self._of_new, iter_text_slices(uncached, _LIBRARY_CALL_BYTES)),
            ]
        )
        if self._known_pieces.nbytes + uncached.nbytes + ids.nbytes <= _CACHE_BYTES:
            self._known_pieces, self._known_ids = (
                pa.concat_arrays([self._known_pieces, uncached]),
                ids,
            )
        return ids.take(indices)

    def _of_new(self, pieces: pa.Array) -> pa.Array:
        ids = self._ids(
            _SEPARATOR.join(pieces.to_numpy(zero_copy_only=False)) + _SEPARATOR
        )
        ends = np.flatnonzero(ids == self._separator_id)
        return to_binary_array(
            np.delete(ids, ends).astype(self.id_type),
            np.append(0, ends - np.arange(len(pieces))),
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )


def _find_split_offsets(
    content: np.ndarray, text_offsets: np.ndarray, begins_word: np.ndarray
) -> np.ndarray:
    """Return the start offset of each piece in the texts delimited by `text_offsets`, plus the final end offset."""
    candidates = np.flatnonzero(content[:-1] < ord("A"))
    prev_byte, byte, next_byte = (content[candidates + shift] for shift in (-1, 0, 1))
    is_split = np.zeros(len(content) + 1, bool)
    is_split[text_offsets] = True
    precedes_word = begins_word[next_byte] & ~is_split[candidates + 1]
    ends_line = precedes_word & (byte == ord("\n"))
    is_split[candidates] |= (
        precedes_word & (byte == ord(" "))
        | ends_line
        | _IS_PUNCTUATION[byte] & _IS_LETTER[prev_byte]
    )
    is_split[candidates[ends_line] + 1] = True
    return np.flatnonzero(is_split)
