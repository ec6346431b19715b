"""Substring deduplication that hashes normalised units of text and keeps the first occurrence of each.

Units are lines or paragraphs, with case and whitespace normalised. A passage pasted into the middle of a line
changes that line's hash and would be missed, so every sliding window of `passage_words` words is also a unit.
Comparing all windows globally would be expensive, so a first pass counts only anchors: the phrase with the
minimum hash in each window (winnowing: Schleimer, Wilkerson and Aiken, SIGMOD 2003). A window whose anchor
occurs once cannot be a duplicate, so pruning it does not affect the result. The same pass counts every short
line, to distinguish boilerplate from a few words that recur by chance.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    length,
    lit,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from nightgate.llm.arrays import (
    get_column_array,
    find_run_start_per_row,
    find_run_offsets,
    splitmix64_hash,
)
from nightgate.llm.blocks import SortedKeyValues, TextBlocks
from nightgate.llm.frames import unique_column_name, sanitized_text
from nightgate.llm.words import Words, sliding_reduce
from nightgate.operators.keyed import lookup
from nightgate.session import materialize

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_ARROW_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_MAX_RANK = 2**63 - 1
_DIGEST_BOUND = 1 << 63


@dataclass(frozen=True)
class DedupConfig:
    """Settings for the units to compare. Set `passage_words` to None to disable passage matching.

    A line shorter than `min_words` is exempt only if it occurs at most `chance_count` times across the distinct
    rows of the corpus, and its document is not a line-for-line copy of an earlier one.
    """

    paragraphs: bool = False
    min_words: int = 5
    passage_words: int | None = 50
    chance_count: int = 3


def remove_duplicate_spans(
    docs: DataFrame,
    config: DedupConfig = DedupConfig(),
    spans_col: str = "removed",
    block_bytes: int | None = None,
) -> DataFrame:
    """Return every row of `docs`, with duplicate spans removed from `text` and listed in `spans_col`.

    A span (`start`, `end`) holds 0-based character offsets into the original text and includes the whitespace on
    one side. Occurrences are ordered by `doc_id` (nulls last), then by position; one that overlaps the first is
    not a duplicate. Rows with the same id are not deduplicated against each other, so identical rows get identical
    results. Null and blank texts are unchanged, and a fully duplicated text becomes empty. Other columns are
    preserved, but an existing `spans_col` is overwritten. Units are compared by 62-bit hashes.
    """
    rank = coalesce(col("doc_id").cast("long"), lit(_MAX_RANK))
    join_key = struct(rank.alias("rank"), xxhash64(sanitized_text()).alias("text_key"))
    keyed_texts = docs.select(
        join_key.alias("key"), sanitized_text().alias("text")
    ).select("key.*", "text")
    duplicates = materialize(
        _find_duplicate_spans(TextBlocks(keyed_texts, block_bytes), config), "spans"
    )

    docs = docs.drop(spans_col)
    key_col = unique_column_name(docs, f"{spans_col}_key")
    duplicates = duplicates.select(
        struct("rank", "text_key").alias(key_col), col("spans").alias(spans_col)
    )
    spans = col(spans_col)
    output_columns = {
        "text": when(spans.isNull(), col("text")).otherwise(
            _remove_spans(sanitized_text(), spans)
        ),
        spans_col: coalesce(spans, array().cast(_SPANS_TYPE)),
    }
    return (
        lookup(docs.withColumn(key_col, join_key), duplicates, [key_col])
        .withColumns(output_columns)
        .drop(key_col)
    )


def drop_repeated_text(
    docs: DataFrame, config: DedupConfig = DedupConfig()
) -> DataFrame:
    """Apply `remove_duplicate_spans` without adding columns, drop emptied rows and update `n_chars` if present."""
    spans_col = unique_column_name(docs, "removed")
    changed = size(spans_col) > 0
    deduped = remove_duplicate_spans(docs, config, spans_col).filter(
        ~changed | (col("text") != "")
    )
    if "n_chars" in docs.columns:
        deduped = deduped.withColumn(
            "n_chars", when(changed, length("text")).otherwise(col("n_chars"))
        )
    return deduped.drop(spans_col)


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length(text)))

    def concat_remaining_parts(original: Column) -> Column:
        return array_join(
            zip_with(
                starts, ends, lambda start, end: original.substr(start + 1, end - start)
            ),
            "",
        )

    # Bind the text to a lambda variable so it is evaluated once rather than once per part.
    return transform(array(text), concat_remaining_parts)[0]


def _find_duplicate_spans(blocks: TextBlocks, config: DedupConfig) -> DataFrame:
    def count_short_lines_and_anchors(
        rows: pa.Table, _: SortedKeyValues
    ) -> SortedKeyValues:
        words = _normalise_words(rows)
        digests, _, lengths = _hash_lines(words, config)
        keys = _to_count_keys(digests[lengths < config.min_words])
        if window_size := config.passage_words:
            keys = np.concatenate([keys, _select_anchors(words, window_size)[0]])
        return SortedKeyValues.of_counts(keys)

    def compute_min_ranks(rows: pa.Table, shared: SortedKeyValues) -> SortedKeyValues:
        words = _normalise_words(rows)
        digests, starts, _ = _find_candidate_units(words, config, shared)
        return _min_rank_per_digest(
            digests, rows["rank"].to_numpy()[words.text_of[starts]]
        )

    def find_block_spans(_: int, rows: pa.Table, shared: SortedKeyValues) -> pa.Table:
        words = _normalise_words(rows)
        digests, starts, lengths = _find_candidate_units(words, config, shared)
        text_indices = words.text_of[starts]
        ranks = rows["rank"].to_numpy()[text_indices]
        seen_in_earlier_text = ranks > shared.get(
            digests, _min_rank_per_digest(digests, ranks).get(digests, 0)
        )
        seen_in_same_text = (
            starts >= starts[find_run_start_per_row(digests, text_indices)] + lengths
        )
        is_duplicate = seen_in_earlier_text | seen_in_same_text
        spans = _to_character_spans(
            Words(get_column_array(rows, "text")),
            starts[is_duplicate],
            lengths[is_duplicate],
        )
        changed_rows = rows.select(["rank", "text_key"]).take(
            pa.array(list(spans), pa.int64())
        )
        return changed_rows.append_column(
            "spans", pa.array(list(spans.values()), _ARROW_SPANS_TYPE)
        )

    counts = blocks.share(count_short_lines_and_anchors, np.add, _DIGEST_BOUND)
    min_ranks = blocks.share(compute_min_ranks, np.minimum, _DIGEST_BOUND, counts)
    # Count keys are even and rank keys are odd, so they can share one lookup table without colliding.
    return blocks.apply(
        find_block_spans,
        f"rank long, text_key long, spans {_SPANS_TYPE}",
        min_ranks.union(counts),
    )


def _normalise_words(rows: pa.Table) -> Words:
    return Words(pc.utf8_lower(get_column_array(rows, "text")))


def _to_count_keys(hashes: np.ndarray) -> np.ndarray:
    """Build even-valued keys from the low bits, which stay uniformly distributed in the minimum of many hashes."""
    return hashes % np.uint64(_DIGEST_BOUND // 2) * 2


def _select_anchors(words: Words, window_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchors of all `window_size`-word windows, and the number of consecutive windows each covers.

    An anchor covers at most `window_size` windows, so a passage repeated within one text is still counted twice.
    """
    phrase_words = (window_size + 2) // 3
    starts = words.window_starts(window_size)
    min_hashes = sliding_reduce(
        words.window_hashes(phrase_words), window_size - phrase_words + 1, np.minimum
    )[starts]
    run_starts = find_run_start_per_row(min_hashes, words.text_of[starts])
    offsets = find_run_offsets(
        run_starts, (np.arange(len(starts)) - run_starts) // window_size
    )
    return _to_count_keys(min_hashes[offsets[:-1]]), np.diff(offsets)


def _hash_lines(words: Words, config: DedupConfig) -> tuple[np.ndarray, ...]:
    """Return the digest, first word index and word count of every non-blank line or paragraph."""
    offsets = words.line_offsets(2 if config.paragraphs else 1)
    starts, lengths = offsets[:-1], np.diff(offsets)
    return words.run_hashes(starts, lengths), starts, lengths


def _hash_whole_texts(
    words: Words, digests: np.ndarray, starts: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the digest, first word index and word count of each text containing a line selected by `mask`."""
    text_indices = words.text_of[starts]
    text_digests = np.zeros(len(words.counts), np.uint64)
    np.add.at(
        text_digests,
        text_indices,
        splitmix64_hash(
            digests + (starts - words.offsets[text_indices]).view(np.uint64)
        ),
    )
    selected_texts = np.unique(text_indices[mask])
    return (
        text_digests[selected_texts],
        words.offsets[selected_texts],
        words.counts[selected_texts],
    )


def _find_candidate_units(
    words: Words, config: DedupConfig, shared: SortedKeyValues
) -> tuple[np.ndarray, ...]:
    """Return the digest, first word index and word count of each candidate duplicate, sorted by digest and position."""
    digests, starts, lengths = _hash_lines(words, config)
    is_short = lengths < config.min_words
    is_exempt = np.zeros(len(lengths), bool)
    is_exempt[is_short] = (
        shared.frequencies(_to_count_keys(digests[is_short])) <= config.chance_count
    )
    candidates = [(digests[~is_exempt], starts[~is_exempt], lengths[~is_exempt])]
    candidates.append(_hash_whole_texts(words, digests, starts, is_exempt))
    if window_size := config.passage_words:
        anchors, window_counts = _select_anchors(words, window_size)
        passages = words.window_starts(window_size)[
            np.repeat(shared.frequencies(anchors) > 1, window_counts)
        ]
        candidates.append(
            (
                words.window_hashes(window_size)[passages],
                passages,
                np.full(len(passages), window_size),
            )
        )
    digests, starts, lengths = map(np.concatenate, zip(*candidates))
    digests = digests >> 1 | 1
    order = np.argsort(digests, kind="stable")
    return digests[order], starts[order], lengths[order]


def _min_rank_per_digest(digests: np.ndarray, ranks: np.ndarray) -> SortedKeyValues:
    starts = find_run_offsets(digests)[:-1]
    return SortedKeyValues(digests[starts], np.minimum.reduceat(ranks, starts))


def _to_character_spans(
    words: Words, starts: np.ndarray, lengths: np.ndarray
) -> dict[int, list[tuple[int, int]]]:
    """Convert word ranges to merged character spans, keyed by text index."""
    num_bins = len(words.starts) + 1
    covered = np.flatnonzero(
        np.cumsum(
            np.bincount(starts, None, num_bins)
            - np.bincount(starts + lengths, None, num_bins)
        )
    )
    runs = find_run_offsets(covered - np.arange(len(covered)), words.text_of[covered])
    text_indices = words.text_of[covered[runs[:-1]]]
    content = words.content.tobytes()
    byte_ranges = np.array(
        [
            _removal_byte_range(words, content, *run)
            for run in zip(covered[runs[:-1]], covered[runs[1:] - 1])
        ],
        np.int64,
    )

    continuation_bytes = np.flatnonzero(words.content & 0xC0 == 0x80)
    byte_offsets = np.column_stack(
        [words.text_starts[text_indices], byte_ranges.reshape(-1, 2)]
    )
    char_offsets = byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
    spans = defaultdict(list)
    for text_index, (text_start, start, end) in zip(
        text_indices.tolist(), char_offsets.tolist()
    ):
        spans[text_index].append((start - text_start, end - text_start))
    return spans


def _removal_byte_range(
    words: Words, content: bytes, first: int, last: int
) -> tuple[int, int]:
    """Return the byte range to remove for words `first` to `last`, preserving surrounding line breaks and indents."""
    text_index = words.text_of[first]
    at_text_start = first == words.offsets[text_index]
    at_text_end = last + 1 == words.offsets[text_index + 1]
    start, end = words.starts[first], words.ends[last]
    previous_end = (
        words.text_starts[text_index] if at_text_start else words.ends[first - 1]
    )
    if at_text_end:
        return previous_end, (
            words.text_starts[text_index + 1] - 1 if at_text_start else end
        )
    next_start = words.starts[last + 1]
    next_line_start = content.rfind(b"\n", end, next_start) + 1
    if at_text_start:
        return previous_end, next_line_start or next_start
    is_line_prefix = not next_line_start and b"\n" in content[previous_end:start]
    return (start, next_start) if is_line_prefix else (previous_end, end)
