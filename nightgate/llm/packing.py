"""Pack documents into fixed-capacity training sequences by solving a cutting-stock problem.

Documents are split only where necessary, into full sequences and one shorter tail. A linear program takes the
histogram of tail lengths and determines how many sequences to fill with each pattern of lengths. Tails are
then ranked within their length class, and that rank alone determines their sequence. Texts are tokenized
once, and only the tails' tokens are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    avg,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    rpad,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructType

from nightgate.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    concatenate_ranges,
)
from nightgate.llm.cutting_stock import Pattern, solve_cutting_stock
from nightgate.llm.frames import (
    repartition_small_input,
    sanitized_text,
    with_prefix_sum,
)
from nightgate.llm.tokenizing import encoder_for
from nightgate.operators.keyed import broadcast_if_small
from nightgate.session import create_local_df, materialize, ship_library

LENGTH_CLASSES = 256
MAX_PADDING = 0.02

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, token_ids binary, task long, number long"
_SLOTS_SCHEMA = "slot_size long, first_rank long, end_rank long, per_sequence long, first_sequence long"
_OUTPUT_COLUMNS = [
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "token_ids",
]


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    end_id: int,
    capacity: int,
    length_classes: int = LENGTH_CLASSES,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Tokenize each `text`, append `end_id` and pack the tokens into sequences, returning one row per piece.

    A piece holds `length` of the `doc_tokens` tokens of `doc_id`, beginning at `start`, and is placed at `offset`
    in `sequence_id`. Sequences are numbered from 0 and filled contiguously from offset 0. `token_ids` stores the
    tokens as little-endian unsigned integers: 16-bit if the vocabulary fits, otherwise 32-bit. For planning, lengths
    are rounded up into `length_classes` buckets, which costs about half a bucket of padding per document. Some
    lengths pack poorly, for example when most tails are just over half a sequence. If the plan's padding exceeds
    `max_padding`, the tails in its inefficient patterns are concatenated instead, and some are split again.

    A null or empty text yields only `end_id`. Every row is a document, even if it is a duplicate or has no id.
    Tails within a bucket are ranked by a hash of their id and tokens. Other columns are ignored, and empty input
    produces empty output.
    """
    spark = docs.sparkSession
    pieces = materialize(
        _split_documents(docs, vocabulary_path, end_id, capacity), "pieces"
    )
    bucket_width = ceil(capacity / length_classes)
    size = least(
        F.ceil(col("length") / bucket_width), lit(capacity // bucket_width)
    ).alias("size")
    tails = pieces.filter(col("length") < capacity)
    sort_hash = xxhash64("doc_id", "token_ids").alias("lottery")
    lengths = materialize(
        tails.select("task", "number", "length", size, sort_hash), "tails"
    )

    bucket_stats = lengths.groupBy("size").agg(F.count("*"), avg("length")).collect()
    histogram = {size: count for size, count, _ in bucket_stats}
    patterns = solve_cutting_stock(histogram, capacity // bucket_width)
    selected_patterns = _filter_patterns_by_padding(
        patterns,
        {size: length / capacity for size, _, length in bucket_stats},
        max_padding,
    )

    assignments = _assign_sequence_ids(
        lengths, histogram, _build_slots(spark, selected_patterns)
    )
    parts = _as_wholes(assignments.filter(isnotnull("sequence_id")))
    num_sequences = selected_patterns.total()
    if selected_patterns != patterns:
        unassigned = materialize(
            assignments.filter(isnull("sequence_id")).select(lengths.columns),
            "loose_tails",
        )
        num_tails, num_tokens = unassigned.agg(F.count("*"), F.sum("length")).first()
        parts = parts.unionByName(
            _concatenate_and_split(unassigned, num_tails, num_sequences, capacity)
        )
        num_sequences += ceil(num_tokens / capacity)

    bytes_per_id = expr("octet_length(token_ids) div length")
    packed = tails.join(parts.hint("merge"), ["task", "number"]).withColumns(
        {
            "start": col("start") + col("skipped"),
            "length": col("taken"),
            "token_ids": substring(
                "token_ids",
                col("skipped") * bytes_per_id + 1,
                col("taken") * bytes_per_id,
            ),
        }
    )
    return packed.select(_OUTPUT_COLUMNS).union(
        _number_full_pieces(
            pieces.filter(col("length") == capacity), num_sequences
        ).select(_OUTPUT_COLUMNS)
    )


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence, with `sequence_id`, `n_tokens`, `piece_offsets` and padded 32-bit `token_ids`."""
    ship_library(pieces.sparkSession)
    parts = array_sort(collect_list(struct("offset", "token_ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    concatenated = aggregate(
        "parts.token_ids", lit(b""), lambda acc, part: concat(acc, part)
    )
    padded = rpad(
        to_uint32_bytes(concatenated, col("n_tokens")),
        4 * capacity,
        lit(pad_id.to_bytes(4, "little")),
    )
    return sequences.withColumns(
        {"piece_offsets": col("parts.offset"), "token_ids": padded}
    ).drop("parts")


def to_uint32_bytes(token_ids: Column, num_tokens: Column) -> Column:
    """Convert a binary column of `num_tokens` 16- or 32-bit token ids to little-endian uint32 bytes."""

    @arrow_udf("binary")
    def cast_to_uint32(ids: pa.Array, counts: pa.Array) -> pa.Array:
        content, offsets = get_bytes_and_offsets(ids)
        bytes_per_id = len(content) // int(counts.to_numpy().sum())
        return to_binary_array(
            content.view(f"<u{bytes_per_id}").astype("<u4"), offsets // bytes_per_id
        )

    return cast_to_uint32(token_ids, num_tokens)


def _split_documents(
    docs: DataFrame, vocabulary_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize and split documents. Within each `task`, `number` indexes full pieces and tails separately."""
    ship_library(docs.sparkSession)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        num_full = num_tails = 0
        for batch in batches:
            doc_ids = batch["doc_id"]
            for ids, offsets in encoder_for(vocabulary_path, end_id).encode(
                batch["text"]
            ):
                doc_lengths = np.diff(offsets)
                piece_counts = -(-doc_lengths // capacity)
                doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
                starts = (
                    concatenate_ranges(np.zeros_like(piece_counts), piece_counts)
                    * capacity
                )
                piece_offsets = np.append(offsets[doc_indices] + starts, len(ids))
                is_full = np.diff(piece_offsets) == capacity
                full_numbers = num_full + np.cumsum(is_full)
                tail_numbers = num_tails + np.cumsum(~is_full)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.take(doc_indices),
                        "start": starts,
                        "length": np.diff(piece_offsets),
                        "doc_tokens": doc_lengths[doc_indices],
                        "token_ids": to_binary_array(ids, piece_offsets),
                        "task": np.full(
                            len(doc_indices), TaskContext.get().partitionId()
                        ),
                        "number": np.where(is_full, full_numbers, tail_numbers) - 1,
                    }
                )
                doc_ids = doc_ids[len(doc_lengths) :]
                num_full = full_numbers[-1]
                num_tails = tail_numbers[-1]

    return (
        repartition_small_input(docs)
        .select(col("doc_id").cast("long"), sanitized_text().alias("text"))
        .mapInArrow(tokenize_and_split, _PIECES_SCHEMA)
    )


def _build_slots(spark: SparkSession, patterns: Counter[Pattern]) -> DataFrame:
    """Map rank ranges in each length bucket to each pattern's sequences. The bucket count bounds the row count."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern, num_sequences in sorted(patterns.items()):
        for size, per_sequence in Counter(pattern).items():
            ranks = {
                "first_rank": next_rank[size],
                "end_rank": next_rank[size] + num_sequences * per_sequence,
            }
            rows.append(
                {
                    "slot_size": size,
                    "per_sequence": per_sequence,
                    "first_sequence": first_sequence,
                    **ranks,
                }
            )
            next_rank[size] = ranks["end_rank"]
        first_sequence += num_sequences
    return create_local_df(spark, rows, StructType.fromDDL(_SLOTS_SCHEMA))


def _filter_patterns_by_padding(
    patterns: Counter[Pattern], fill_ratios: dict[int, float], max_padding: float
) -> Counter[Pattern]:
    """Drop patterns that exceed `max_padding`, unless overall padding is within that limit plus one sequence."""
    padding = {pattern: 1 - sum(map(fill_ratios.get, pattern)) for pattern in patterns}
    if (
        sum(padding[pattern] * count for pattern, count in patterns.items())
        <= 1 + max_padding * patterns.total()
    ):
        return patterns
    return Counter(
        {
            pattern: count
            for pattern, count in patterns.items()
            if padding[pattern] <= max_padding
        }
    )


def _assign_sequence_ids(
    lengths: DataFrame, histogram: dict[int, int], slots: DataFrame
) -> DataFrame:
    """Add each tail's rank in its length bucket (`before`) and its `sequence_id`, which is null if it has no slot."""
    counts = lit(
        np.array(
            [histogram.get(size, 0) for size in range(max(histogram, default=0) + 1)]
        )
    )
    ranked = with_prefix_sum(
        lengths, "size", ["lottery", "task", "number"], lit(1), counts[col("size")]
    )
    join_condition = expr(
        "size = slot_size AND before >= first_rank AND before < end_rank"
    )
    sequence_id = expr("first_sequence + (before - first_rank) div per_sequence")
    return ranked.join(broadcast(slots), join_condition, "left").withColumn(
        "sequence_id", sequence_id
    )


def _as_wholes(assignments: DataFrame) -> DataFrame:
    """Return one unsplit part per tail (`skipped` is 0, `taken` is its length), with its `offset` in the sequence."""
    offset = "sum(length) OVER (PARTITION BY sequence_id ORDER BY size DESC, before) - length AS offset"
    return assignments.selectExpr(
        "task", "number", "0L AS skipped", "length AS taken", "sequence_id", offset
    )


def _concatenate_and_split(
    tails: DataFrame, num_tails: int, first_sequence: int, capacity: int
) -> DataFrame:
    """Concatenate `tails` and split them at sequence boundaries, returning one row per part."""
    single_stream = tails.withColumn("stream", lit(0))
    concatenated = with_prefix_sum(
        single_stream,
        "stream",
        ["lottery", "task", "number"],
        col("length"),
        lit(num_tails),
    )
    spanned_sequences = expr(
        f"sequence(before div {capacity}, (before + length - 1) div {capacity})"
    )
    sequence_start = col("turn") * capacity
    start = greatest("before", sequence_start)
    end = least(col("before") + col("length"), sequence_start + capacity)
    return concatenated.withColumn("turn", explode(spanned_sequences)).select(
        "task",
        "number",
        (start - col("before")).alias("skipped"),
        (end - start).alias("taken"),
        (first_sequence + col("turn")).alias("sequence_id"),
        (start - sequence_start).alias("offset"),
    )


def _number_full_pieces(full_pieces: DataFrame, first_sequence: int) -> DataFrame:
    """Assign each full piece its own sequence id, using a prefix sum over per-task counts."""
    base_id = (
        first_sequence + F.sum("count").over(Window.orderBy("task")) - col("count")
    )
    base_ids = materialize(
        full_pieces.groupBy("task").count().select("task", base_id.alias("base")),
        "bases",
    )
    position_columns = {
        "sequence_id": col("base") + col("number"),
        "offset": lit(0).cast("long"),
    }
    return full_pieces.join(broadcast_if_small(base_ids), "task").withColumns(
        position_columns
    )
