from __future__ import annotations

import random
from itertools import combinations

import pytest

from nightgate.llm import duckdb_sql, queries
from nightgate.llm.components import find_connected_components
from nightgate.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    documents,
    mutate_text,
    label_connected_components,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_matches_sql, assert_same_rows


def cluster_by_brute_force(
    texts: list[str | None], similarity: SimilarityConfig
) -> list[tuple[int, int, int]]:
    def extract_shingles(text: str | None) -> set[tuple]:
        words = WORD_PATTERN.findall((text or "").encode().lower().decode())
        starts = range(max(len(words) - similarity.shingle_words + 1, bool(words)))
        return {
            tuple(words[start : start + similarity.shingle_words]) for start in starts
        }

    shingles = list(map(extract_shingles, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= similarity.percent * len(shingles[a] | shingles[b])
    ]
    return list(
        zip(
            range(len(shingles)),
            map(len, shingles),
            label_connected_components(len(shingles), edges),
        )
    )


def test_duplicates_chains_templates_and_edge_cases_match_brute_force(spark):
    chain = [generate_text(1, 120)]
    for step in range(25):
        chain.append(mutate_text(chain[-1], step, 2))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "one\tTWO ",
        "two one",
        "É b",
        "é b",
        "a a a a a",
        "a " * 90,
        *chain,
    ]
    texts += [mutate_text(generate_text(2, 100), seed, seed % 5) for seed in range(90)]
    texts += [
        f"{generate_text(3, 60)} {generate_text(100 + seed, seed % 20)}"
        for seed in range(60)
    ]
    texts += [
        generate_text(4, 30_000),
        mutate_text(generate_text(4, 30_000), 0, 600),
        mutate_text(generate_text(4, 30_000), 1, 800),
    ]
    random.Random(0).shuffle(texts)
    docs = with_conflicting_columns(
        documents(spark, enumerate(texts)), "size", "text_key", "component_id"
    )
    assert_same_rows(
        cluster_by_jaccard(docs, block_bytes=100_000),
        cluster_by_brute_force(texts, SimilarityConfig()),
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(1, 70), SimilarityConfig(2, 35)]
)
def test_finds_edges_missed_by_star_candidate_pairs(spark, similarity):
    rng = random.Random(similarity.percent)
    texts = [
        " ".join(rng.choices("abcdefghijklmnopqrst", k=rng.randint(3, 12)))
        for _ in range(400)
    ]
    expected = cluster_by_brute_force(texts, similarity)
    assert 20 < len({component for *_, component in expected}) < 400
    assert_same_rows(
        cluster_by_jaccard(
            documents(spark, enumerate(texts)), similarity, block_bytes=3000
        ),
        expected,
    )


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(5, 104).split()
    texts = [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    assert_same_rows(
        cluster_by_jaccard(documents(spark, enumerate(texts))),
        [(0, 100, 0), (1, 80, 0), (2, 79, 2)],
    )


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    first = generate_text(6, 200)
    second = generate_text(7, 200)
    third = generate_text(8, 50)
    rows = [
        (5, first),
        (3, mutate_text(first, 0, 1)),
        (None, first),
        (8, second),
        (8, second),
        (None, third),
        (None, third),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (9, None), (9, None), (10, " ")]),
        "identity",
        "repeated",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "identity"),
        [(doc_id, "extra") for doc_id in (3, 8, None, 9, 9, 10)],
    )
    expected_components = [
        (5, 3),
        (3, 3),
        (None, 3),
        (8, 8),
        (8, 8),
        (None, None),
        (None, None),
        (9, 9),
        (9, 9),
        (10, 10),
    ]
    assert_same_rows(cluster_by_jaccard(docs).drop("n_shingles"), expected_components)


def test_empty_input_returns_no_rows(spark):
    assert (
        drop_near_duplicates(documents(spark, [])).collect()
        == cluster_by_jaccard(documents(spark, [])).collect()
        == []
    )


def test_connected_components_merge_across_tasks(spark):
    edges = [(node, node + 3) for node in range(60)]
    components = dict(
        find_connected_components(
            table(spark, "a long, b long", edges), links_per_task=10
        ).collect()
    )
    assert len(components) == 63 and all(
        component % 3 == node % 3 for node, component in components.items()
    )
    assert len(set(components.values())) == 3


def test_query_matches_reference_sql(spark, corpus_dir):
    components_df = queries.near_duplicate_documents(spark, corpus_dir)
    assert_matches_sql(components_df, duckdb_sql.NEAR_DUPLICATE_DOCUMENTS, corpus_dir)
