"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from nightgate.llm.arrays import find_run_offsets, iter_text_slices
from nightgate.llm.characters import CharacterLookupTable, to_code_points
from nightgate.llm.words import Words

STATISTICS = (
    "words",
    "word_length",
    "word_length_spread",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_phrase_share",
    "words_per_line",
    "repeated_line_share",
    "finished_line_share",
    "letter_share",
    "upper_share",
    "digit_share",
    "sentence_mark_share",
    "symbol_share",
)

_SLICE_BYTES = 1 << 20
_SHORT_WORD_BYTES = 3
_PHRASE_WORDS = 4
_SENTENCE_TERMINATORS = ".!?"
_PROSE_PUNCTUATION = ",;:'\"()-"
_LOWER, _UPPER, _DIGIT, _SENTENCE_MARK, _PLAIN, _SYMBOL = _CLASSES = range(6)


def _classify_character(sign: str) -> int:
    if sign.isalpha():
        return _UPPER if sign.isupper() else _LOWER
    if sign.isdigit():
        return _DIGIT
    if sign in _SENTENCE_TERMINATORS:
        return _SENTENCE_MARK
    return _PLAIN if sign.isspace() or sign in _PROSE_PUNCTUATION else _SYMBOL


_character_classes = CharacterLookupTable(_classify_character)


def text_statistics(text: Column) -> Column:
    """Return a struct of `STATISTICS` as doubles. `text` must be non-null; ratios with a zero denominator are 0."""

    @arrow_udf(", ".join(f"{name} double" for name in STATISTICS))
    def statistics(texts: pa.Array) -> pa.Array:
        chunk_stats = [
            compute_statistics(chunk) for chunk in iter_text_slices(texts, _SLICE_BYTES)
        ]
        columns = [
            np.concatenate([stats[name] for stats in chunk_stats], dtype=np.float64)
            for name in STATISTICS
        ]
        return pa.StructArray.from_arrays(columns, STATISTICS)

    return statistics(text)


def compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words(pc.ascii_lower(texts))
    return (
        _compute_word_statistics(words)
        | _compute_line_statistics(words)
        | _compute_character_statistics(texts)
    )


def _compute_word_statistics(words: Words) -> dict[str, np.ndarray]:
    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return _safe_ratio(
            np.bincount(words.text_of, values, len(words.counts)), words.counts
        )

    lengths = words.ends - words.starts
    distinct_counts, top_counts = _distinct_and_top_counts(words.hashes, words.counts)
    repeats_previous = np.ones(len(lengths), bool)
    repeats_previous[find_run_offsets(words.hashes, words.text_of)[:-1]] = False
    ngram_counts = np.maximum(words.counts - _PHRASE_WORDS + 1, 0)
    ngram_hashes = words.window_hashes(_PHRASE_WORDS)[
        words.window_starts(_PHRASE_WORDS)
    ]
    mean_length = mean_per_text(lengths)
    return {
        "words": words.counts,
        "word_length": mean_length,
        "word_length_spread": np.sqrt(
            np.maximum(mean_per_text(lengths * lengths) - mean_length**2, 0)
        ),
        "short_word_share": mean_per_text(lengths <= _SHORT_WORD_BYTES),
        "distinct_word_share": _safe_ratio(distinct_counts, words.counts),
        "top_word_share": _safe_ratio(top_counts, words.counts),
        "doubled_word_share": mean_per_text(repeats_previous),
        "repeated_phrase_share": _safe_ratio(
            ngram_counts - _distinct_and_top_counts(ngram_hashes, ngram_counts)[0],
            ngram_counts,
        ),
    }


def _compute_line_statistics(words: Words) -> dict[str, np.ndarray]:
    offsets = words.line_offsets()
    text_indices = words.text_of[offsets[:-1]]
    line_counts = np.bincount(text_indices, minlength=len(words.counts))
    distinct_counts = _distinct_and_top_counts(
        words.run_hashes(offsets[:-1], np.diff(offsets)), line_counts
    )[0]
    ends_sentence = np.isin(
        words.content[words.ends[offsets[1:] - 1] - 1],
        list(_SENTENCE_TERMINATORS.encode()),
    )
    return {
        "words_per_line": _safe_ratio(words.counts, line_counts),
        "repeated_line_share": _safe_ratio(line_counts - distinct_counts, line_counts),
        "finished_line_share": _safe_ratio(
            np.bincount(text_indices, ends_sentence, len(line_counts)), line_counts
        ),
    }


def _compute_character_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    code_points, offsets = to_code_points(texts)
    lengths = np.diff(offsets)
    bin_indices = np.repeat(
        np.arange(len(texts)) * len(_CLASSES), lengths
    ) + _character_classes(code_points)
    counts = (
        np.bincount(bin_indices, minlength=len(texts) * len(_CLASSES))
        .reshape(len(texts), -1)
        .T
    )
    letter_counts = counts[_LOWER] + counts[_UPPER]
    return {
        "letter_share": _safe_ratio(letter_counts, lengths),
        "upper_share": _safe_ratio(counts[_UPPER], letter_counts),
        "digit_share": _safe_ratio(counts[_DIGIT], lengths),
        "sentence_mark_share": _safe_ratio(counts[_SENTENCE_MARK], lengths),
        "symbol_share": _safe_ratio(counts[_SYMBOL], lengths),
    }


def _distinct_and_top_counts(
    hashes: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hash count and highest hash frequency. `sizes` is the number of hashes per text."""
    text_indices = np.repeat(np.arange(len(sizes)), sizes)
    run_offsets = find_run_offsets(
        np.sort(text_indices.view(np.uint64) << 42 | hashes >> 22)
    )
    top_counts = np.zeros(len(sizes), np.int64)
    np.maximum.at(top_counts, text_indices[run_offsets[:-1]], np.diff(run_offsets))
    return np.bincount(text_indices[run_offsets[:-1]], minlength=len(sizes)), top_counts


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
