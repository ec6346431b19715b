from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from nightgate.session import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_text,
    with_conflicting_columns,
)


def test_each_stage_processes_output_of_previous_stage(spark):
    clean_rows = [
        (
            doc_id,
            generate_text(doc_id, 120),
            "xx",
            "small" if doc_id % 5 == 0 else "large",
        )
        for doc_id in range(100)
    ]
    injected_texts = {
        100: clean_rows[0][1],
        101: mutate_text(clean_rows[1][1], 0, 1),
        102: f"{generate_text(200, 200)} {clean_rows[2][1]}",
        103: "1 2 3",
    }
    injected_rows = [
        (doc_id, text, None, "large") for doc_id, text in injected_texts.items()
    ]
    rows = [
        *clean_rows,
        clean_rows[3],
        *injected_rows,
        *((None, text) for text in EDGE_CASE_TEXTS),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows),
        "score",
        "component_id",
        "removed",
        "epoch",
        "sequence_id",
    )

    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, docs, "unused"), name)
        assert result_df.dtypes == docs.dtypes or name == "packing"
        stage_outputs.append(result_df.collect())
        docs = result_df
    language_filtered, deduplicated, cleaned, mixed, chunks = stage_outputs

    assert sorted(row.doc_id for row in language_filtered) == sorted([*range(103), 3])
    assert sorted(row.doc_id for row in deduplicated) == [*range(100), 102]
    assert {row.doc_id: row.text for row in cleaned} == {
        row[0]: row[1] for row in clean_rows
    } | {102: generate_text(200, 200)}
    source_counts = Counter(row.source for row in mixed)
    assert source_counts["small"] == 20 and 60 < source_counts["large"] < 70
    assert {row.doc_id for row in chunks} == {row.doc_id for row in mixed}
    assert sum(row.length for row in chunks) == sum(
        row.doc_tokens for row in chunks if row.start == 0
    )


@pytest.mark.parametrize(
    "sizes, kept", [([40], [40]), ([50, 52], [50, 52]), ([100, 130], [100, 118])]
)
def test_mixing_downsamples_only_as_required_by_weights(spark, sizes, kept):
    sources = [str(source) for source, size in enumerate(sizes) for _ in range(size)]
    docs = documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 10), "xx", source)
            for doc_id, source in enumerate(sources)
        ],
    )
    mixed = corpus_pipeline.mix_by_temperature(spark, docs, "unused").collect()
    assert Counter(int(row.source) for row in mixed) == dict(enumerate(kept))
    assert len({row.doc_id for row in mixed}) == len(mixed)


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
