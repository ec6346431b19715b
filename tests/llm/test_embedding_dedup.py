from __future__ import annotations

import numpy as np
import pytest

from nightgate.llm import duckdb_sql, queries
from nightgate.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.corpus import (
    INVALID_VECTORS,
    embeddings,
    label_connected_components,
    with_conflicting_columns,
)
from tests.support.compare import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize(("threshold", "tile_rows"), [(0.9, 700), (0.97, 150)])
def test_match_counts_and_components_match_brute_force(spark, threshold, tile_rows):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(900, 24)) * np.geomspace(1, 0.2, 24)
    near_duplicates = base_vectors[:400] + rng.normal(size=(400, 24)) * rng.uniform(
        0, 0.4, (400, 1)
    )
    dense_cluster = base_vectors[0] + rng.normal(size=(600, 24)) * 0.02
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                near_duplicates,
                dense_cluster,
                base_vectors[:50],
                base_vectors[:50] * 3,
            ]
        )
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    components = label_connected_components(
        len(vectors), np.argwhere(np.triu(adjacency)).tolist()
    )
    expected = [
        (vec_id, adjacency[vec_id].sum() - 1, min_id, min_id == vec_id)
        for vec_id, min_id in enumerate(components)
    ]
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    assert_same_rows(
        find_near_duplicate_vectors(embeddings_df, threshold, tile_rows * 24 * 8),
        expected,
    )


def test_invalid_vectors_never_match_and_duplicate_rows_match_each_other(spark):
    invalid_rows = list(enumerate(INVALID_VECTORS * 2, start=10))
    rows = [
        (2, [1e300] * 8),
        (1, [1e-300] * 8),
        (None, [1.0] * 8),
        *[(3, [-1.0] * 8)] * 2,
        (None, None),
        *invalid_rows,
    ]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(embeddings(spark, rows), "vector", "kept", "node")
    )
    expected = [
        (2, 2, 1, False),
        (1, 2, 1, True),
        (None, 2, 1, False),
        *[(3, 1, 3, True)] * 2,
        (None, 0, None, False),
    ]
    assert_same_rows(
        result_df,
        [*expected, *((vec_id, 0, vec_id, True) for vec_id, _ in invalid_rows)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.embedding_duplicates(spark, corpus_dir),
        duckdb_sql.EMBEDDING_DUPLICATES,
        corpus_dir,
    )
