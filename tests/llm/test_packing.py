from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightgate.llm import queries
from nightgate.llm.cutting_stock import solve_cutting_stock, solve_lp_relaxation
from nightgate.llm.packing import assemble_sequences, pack_documents
from nightgate.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_token_files import BYTES, get_reference_token_ids


def sequence_lengths(chunks: list, capacity: int) -> list[int]:
    """Return each sequence's length, asserting that IDs and offsets are contiguous from 0 and lengths fit `capacity`."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert (
        list(lengths) == list(range(len(lengths))) and max(lengths.values()) <= capacity
    )
    return list(lengths.values())


@settings(max_examples=150, deadline=None, database=None)
@given(
    demand=st.dictionaries(
        st.integers(1, 40), st.integers(1, 10**10) | st.integers(1, 5), max_size=15
    )
)
def test_patterns_fit_capacity_and_meet_demand_exactly(demand):
    packed_counts = Counter()
    for pattern, num_bins in solve_cutting_stock(demand, 40).items():
        assert num_bins > 0 and 0 < sum(pattern) <= 40
        packed_counts += Counter(
            {size: count * num_bins for size, count in Counter(pattern).items()}
        )
    assert packed_counts == demand


def test_lp_relaxation_reaches_known_optimum():
    # Example from Chvátal, "Linear Programming" (1983), chapter 13.
    demand = {45: 97, 36: 610, 31: 395, 14: 211}
    _, bin_counts = solve_lp_relaxation(
        np.array(list(demand)), np.array(list(demand.values())), 100, gap=1e-7
    )
    assert bin_counts.sum() == pytest.approx(452.25, abs=1e-3)
    assert solve_cutting_stock(demand, 100, gap=1e-7).total() == 453


@pytest.mark.parametrize(
    ("capacity", "classes", "max_padding"), [(64, 256, 1), (101, 25, 0.02)]
)
def test_every_token_is_packed_exactly_once(spark, capacity, classes, max_padding):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 9_000),
        " a" * (capacity - 1),
        *(generate_text(seed, seed % 37) for seed in range(200)),
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        *[(5, " a" * (capacity // 2 + 1))] * 400,
    ]
    docs = with_conflicting_columns(documents(spark, rows), "length", "offset", "task")
    packed_df = pack_documents(
        docs, resolve_vocabulary_path(BYTES), 0, capacity, classes, max_padding
    )
    chunks = packed_df.collect()

    token_counts = Counter()
    for chunk in chunks:
        ids = np.frombuffer(chunk.token_ids, "<u2").tolist()
        assert len(ids) == chunk.length
        token_counts.update(
            (chunk.doc_id, chunk.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, chunk.start)
        )
    encoded_docs = [
        (doc_id, get_reference_token_ids(BYTES, text, 0)) for doc_id, text in rows
    ]
    assert token_counts == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded_docs
        for indexed_token in enumerate(ids)
    )

    lengths = sequence_lengths(chunks, capacity)
    assert sum(lengths) >= (1 - max_padding) * capacity * (len(lengths) - 1)
    assert any(chunk.start % capacity for chunk in chunks) == (max_padding < 1)
    sequences = (
        assemble_sequences(packed_df, capacity, pad_id=70_000)
        .sort("sequence_id")
        .collect()
    )
    matrix = np.array(
        [np.frombuffer(sequence.token_ids, "<u4") for sequence in sequences]
    )
    assert (
        matrix.shape[1] == capacity
        and (matrix != 70_000).sum(axis=1).tolist() == lengths
    )
    for chunk in chunks:
        assert (
            matrix[chunk.sequence_id, chunk.offset :][: chunk.length]
            .astype("<u2")
            .tobytes()
            == chunk.token_ids
        )


def test_empty_input_returns_no_rows(spark):
    assert queries.pack_training_documents(documents(spark, [])).collect() == []


def test_query_has_low_padding_and_checksums_match_reference_tokenizer(
    spark, corpus_dir
):
    chunks = queries.packed_sequences(spark, corpus_dir).collect()
    lengths = sequence_lengths(chunks, 1024)
    assert sum(lengths) > 0.99 * 1024 * len(lengths)
    rows = spark.read.parquet(f"{corpus_dir}/documents.parquet").collect()
    reference_ids = {
        row.doc_id: np.array(get_reference_token_ids(BYTES, row.text, 0), "<u4")
        for row in rows
    }
    assert sum(lengths) == sum(map(len, reference_ids.values()))
    assert all(
        chunk.ids_crc32
        == zlib.crc32(reference_ids[chunk.doc_id][chunk.start :][: chunk.length])
        for chunk in chunks
    )
