from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, struct, when

from nightgate.llm import queries
from nightgate.llm.frames import held_out
from nightgate.llm.quality import train_quality_model, score_quality
from nightgate.llm.rule_ensemble import RuleEnsemble
from nightgate.llm.text_statistics import STATISTICS, compute_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def test_text_statistics_match_hand_computed_values():
    actual = compute_statistics(pa.array(["", "Go go GO now.\n\n42 ##\n42 ##", " "]))
    expected = {
        "words": 8,
        "word_length": 18 / 8,
        "word_length_spread": np.std([2] * 7 + [4]),
        "short_word_share": 7 / 8,
        "distinct_word_share": 4 / 8,
        "top_word_share": 3 / 8,
        "doubled_word_share": 2 / 8,
        "repeated_phrase_share": 0,
        "words_per_line": 8 / 3,
        "repeated_line_share": 1 / 3,
        "finished_line_share": 1 / 3,
        "letter_share": 9 / 26,
        "upper_share": 3 / 9,
        "digit_share": 4 / 26,
        "sentence_mark_share": 1 / 26,
        "symbol_share": 4 / 26,
    }
    assert {name: actual[name][1] for name in STATISTICS} == pytest.approx(expected)
    assert not any(values[0] or values[2] for values in actual.values())


def test_sparse_ensemble_recovers_conjunction_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    features = {name: rng.random(6000) for name in ("a", "b", "noise", "more_noise")}
    true_labels = (features["a"] > 0.3) & (features["b"] <= 0.6)
    noisy_labels = (true_labels ^ (rng.random(6000) < 0.05)).astype(float)
    model = RuleEnsemble.fit(
        {name: values[:4000] for name, values in features.items()}, noisy_labels[:4000]
    )
    top_rule = max(model.weights, key=lambda rule: abs(model.weights[rule]))
    assert {comparison.feature for comparison in top_rule} == {"a", "b"} and len(
        model.weights
    ) < 80

    held_out_df = table(
        spark,
        ", ".join(f"{name} double" for name in features),
        list(zip(*features.values()))[4000:],
    )
    scores = np.array(held_out_df.select(model.probability(struct("*"))).collect())[
        :, 0
    ]
    assert np.mean((scores > 0.5) == true_labels[4000:]) > 0.98


def test_edge_case_rows_and_labels_produce_valid_scores(spark):
    # The low-quality documents are synthetic: a single repeated word.
    rows = [
        (doc_id, generate_text(doc_id, 40) if doc_id % 2 else "spam " * (20 + doc_id))
        for doc_id in range(80)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(60)] * 2 + [
        (1, 0),
        (None, 1),
        (61, None),
        (63, 7),
        (999, 0),
    ]
    edge_case_rows = [
        (None, text) for text in [*EDGE_CASE_TEXTS, generate_text(0, 200_000)]
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, rows[0], *edge_case_rows]),
        "score",
        "statistics",
        "quality",
    )
    model = train_quality_model(
        docs, table(spark, "doc_id long, quality int", labels), max_rows=50
    )
    scored = score_quality(docs, model).collect()
    assert len(scored) == 81 + len(edge_case_rows) and all(
        0 < row.score < 1 and row.statistics == "extra" for row in scored
    )
    assert all(
        (row.score > 0.5) == row.doc_id % 2 for row in scored if (row.doc_id or 0) >= 60
    )
    assert len({row.score for row in scored if not row.text}) == 1


def test_score_defaults_to_half_without_labels(spark):
    model = train_quality_model(
        documents(spark, []), table(spark, "doc_id long, quality int", [])
    )
    assert [
        row.score
        for row in score_quality(documents(spark, [(1, "text")]), model).collect()
    ] == [0.5]
    assert score_quality(documents(spark, []), model).collect() == []


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    labels_df = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    flipped_label = when(held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    scores_df = queries.document_quality(spark, str(tmp_path))
    assert sorted(scores_df.collect()) == sorted(
        queries.document_quality(spark, corpus_dir).collect()
    )
    predictions = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert (
        len(predictions) > 50
        and np.mean([row.predicted == row.quality for row in predictions]) > 0.95
    )
