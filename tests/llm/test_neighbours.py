from __future__ import annotations

from itertools import groupby

import numpy as np
import pytest

from nightgate.llm import queries
from nightgate.llm.binary_codes import BinaryEncoder, SubstringTables
from nightgate.llm.neighbours import HashIndex, find_nearest_neighbours
from nightgate.llm.vectors import normalise_rows
from tests.llm.corpus import INVALID_VECTORS, embeddings, with_conflicting_columns


def generate_clustered_vectors(num_rows: int, dim: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    directions = rng.normal(size=(30, dim))[
        np.arange(num_rows) % 30
    ] + 0.4 * rng.normal(size=(num_rows, dim))
    return directions * rng.uniform(0.7, 1.4, (num_rows, 1))


def compute_recall(hits: list, vectors: np.ndarray, query_ids: range, k: int) -> float:
    """Validate the ranks and scores of `hits` and return recall@k."""
    true_positives = 0
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        query_hits = sorted(
            (hit for hit in hits if hit.query_id == query_id), key=lambda hit: hit.rank
        )
        assert [hit.rank for hit in query_hits] == list(range(1, k + 1))
        assert [hit.score for hit in query_hits] == pytest.approx(
            sorted(scores[[hit.vec_id for hit in query_hits]])[::-1], rel=1e-12
        )
        scores[query_id] = -np.inf
        true_positives += len(
            {hit.vec_id for hit in query_hits} & set(np.argsort(-scores)[:k])
        )
    return true_positives / (k * len(query_ids))


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 11, 26, 63, 64, 90])
def test_probing_finds_every_code_within_hamming_radius(radius):
    rng = np.random.default_rng(radius)
    flip_masks = (
        np.packbits(rng.random((3000, 64)) < np.linspace(0, 1, 3000)[:, None], axis=1)
        .view(np.uint64)
        .ravel()
    )
    query_code = np.uint64(0x0123456789ABCDEF)
    matches = SubstringTables(flip_masks ^ query_code).within(query_code, radius)
    assert (
        matches.tolist()
        == np.flatnonzero(np.bitwise_count(flip_masks) <= radius).tolist()
    )


def test_learned_rotation_has_lower_quantisation_error_than_random_rotation():
    sample = generate_clustered_vectors(600, 96)

    def compute_projection_l1_norm(encoder: BinaryEncoder) -> float:
        return np.abs(
            (normalise_rows(sample) - encoder.centre) @ encoder.projection
        ).sum()

    assert compute_projection_l1_norm(
        BinaryEncoder.fit(sample)
    ) > 1.1 * compute_projection_l1_norm(BinaryEncoder.fit(sample, iterations=0))


def test_sharded_index_meets_recall_target_with_small_radius_on_clustered_vectors(
    spark,
):
    vectors = generate_clustered_vectors(1500, 96)
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    index = HashIndex.build(embeddings_df, fit_rows=500, shard_bytes=300_000)
    queries_df = embeddings_df.filter("vec_id % 7 = 0")
    radius = index.radius_for(queries_df, 10, 0.96, sample_queries=50)
    recall = compute_recall(
        index.search(queries_df, 10, radius).collect(), vectors, range(0, 1500, 7), 10
    )
    assert (
        radius < 12
        and recall >= 0.9
        and index.recall(queries_df, 10, radius) == pytest.approx(recall)
    )


def test_small_index_returns_all_other_valid_rows_and_breaks_ties_by_lowest_id(spark):
    base_vector = [0.1, 0.7, 0.3] * 2 + [0.9] * 2
    opposite_vector = [-1.0] * 8
    valid_rows = [
        (4, base_vector),
        (4, base_vector),
        (2, base_vector),
        (9, base_vector),
        (1, opposite_vector),
        (None, base_vector),
    ]
    embeddings_df = with_conflicting_columns(
        embeddings(spark, [*valid_rows, *enumerate(INVALID_VECTORS, start=10)]),
        "vector",
        "code",
        "rank",
    )
    hits = (
        HashIndex.build(embeddings_df)
        .search(embeddings_df, 20, radius=0)
        .sort("query_id", "rank")
        .collect()
    )
    neighbours = {
        query_id: [hit.vec_id for hit in query_hits]
        for query_id, query_hits in groupby(hits, lambda hit: hit.query_id)
    }
    assert neighbours == {1: [2, 4, 9], 2: [4, 9, 1], 4: [2, 9, 1], 9: [2, 4, 1]}


def test_empty_input_returns_no_rows(spark):
    assert (
        find_nearest_neighbours(
            embeddings(spark, []), embeddings(spark, []), 5
        ).collect()
        == []
    )


def test_query_recall_is_at_least_90_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").sort("vec_id").collect()
    vectors = np.array([row.embedding for row in rows])
    assert (
        compute_recall(
            queries.embedding_neighbours(spark, data_dir).collect(),
            vectors,
            range(0, len(rows), 20),
            20,
        )
        >= 0.9
    )
