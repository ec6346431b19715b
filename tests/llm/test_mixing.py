from __future__ import annotations

import re
from collections import Counter
from math import log

import pytest
from pyspark.sql.functions import col

from nightgate.llm import queries
from nightgate.llm.mixing import (
    MixConfig,
    mix_sources,
    plan_mix,
    resample_sources,
    solve_temperature_exponent,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, get_final_plan

SOURCES = ["large"] * 16 + ["middle"] * 3 + [None]
ROWS = [
    (doc_id, generate_text(doc_id, 1 + doc_id % 7), None, SOURCES[doc_id % 20])
    for doc_id in range(3000)
]


def compute_expected_weights(exponent: float) -> list[float]:
    powers = [num_tokens**exponent for num_tokens in (900, 50, 50)]
    return [power / sum(powers) for power in powers]


def test_exponent_meets_entropy_target_unless_limited_by_max_epochs():
    size_histogram = {900: 1, 50: 2}
    uncapped_weights = compute_expected_weights(
        solve_temperature_exponent(
            size_histogram, MixConfig(target_entropy=0.8, max_epochs=10)
        )
    )
    assert -sum(weight * log(weight) for weight in uncapped_weights) == pytest.approx(
        0.8 * log(3)
    )
    capped_weights = compute_expected_weights(
        solve_temperature_exponent(
            size_histogram, MixConfig(target_entropy=0.8, max_epochs=2)
        )
    )
    assert capped_weights[1] * 1000 == pytest.approx(2 * 50)
    assert (
        solve_temperature_exponent(size_histogram, MixConfig(target_entropy=0.1))
        == solve_temperature_exponent({7: 1}, MixConfig())
        == 1
    )


def test_rejects_budget_above_max_epochs():
    with pytest.raises(ValueError, match="budget"):
        MixConfig(budget=3, max_epochs=2)


def test_each_source_fills_budget_with_full_epochs_and_one_partial_epoch(spark):
    docs = documents(spark, ROWS)
    config = MixConfig(budget=1.0, target_entropy=0.9, block_tokens=100)
    plans = plan_mix(docs, config).collect()
    rows = mix_sources(docs, config).collect()
    assert len(plans) == 3 and sum(plan.weight for plan in plans) == pytest.approx(1)
    for plan in plans:
        source_rows = [row for row in rows if row.source == plan.source]
        assert (
            0
            <= plan.budget
            - sum(len(WORD_PATTERN.findall(row.text)) for row in source_rows)
            < 7
        )
        rows_per_epoch = Counter(row.epoch for row in source_rows)
        assert all(
            rows_per_epoch[epoch] == 150 * SOURCES.count(plan.source)
            for epoch in range(plan.last_epoch)
        )
        assert (
            len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)
            and max(rows_per_epoch) == plan.last_epoch
        )
        assert len({row.position for row in source_rows}) <= plan.blocks * len(
            rows_per_epoch
        )
    assert_same_rows(mix_sources(docs.repartition(5), config), rows)


def test_single_epoch_has_no_duplicates_and_preserves_schema(spark):
    docs = with_conflicting_columns(
        documents(spark, ROWS), "epoch", "weight", "source_plan", "drawn_epoch"
    )
    sampled_df = resample_sources(
        docs, MixConfig(budget=0.6, max_epochs=1), tokens=col("n_chars")
    )
    rows = sampled_df.collect()
    assert sampled_df.dtypes == docs.dtypes and {
        (row.epoch, row.source_plan) for row in rows
    } == {("extra", "extra")}
    assert (
        len({row.doc_id for row in rows}) == len(rows)
        and sum(row.source is None for row in rows) == 150
    )
    assert sum(row.n_chars for row in rows) == pytest.approx(
        0.6 * sum(len(row[1]) for row in ROWS), rel=0.01
    )


def test_samples_edge_case_rows_with_their_source_and_excludes_sources_without_tokens(
    spark,
):
    rows = [
        (None, text, None, "only")
        for text in [*EDGE_CASE_TEXTS, "twice", "twice", generate_text(0, 50_000)]
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (1, None, None, "silent")]), "epoch", "position"
    )
    mixed_df = mix_sources(docs, MixConfig(budget=2)).select("text", "epoch", "weight")
    assert_same_rows(
        mixed_df, [(row[1], epoch, 1.0) for row in rows for epoch in (0, 1)]
    )
    assert mix_sources(documents(spark, [])).collect() == []


def test_query_plan_has_no_shuffle_or_python_udfs(spark, corpus_dir):
    assert not re.search(
        "- Exchange |Python|Arrow",
        get_final_plan(queries.source_mix(spark, corpus_dir)),
    )
