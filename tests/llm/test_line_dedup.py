from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from nightgate.llm import queries
from nightgate.llm.line_dedup import (
    DedupConfig,
    drop_repeated_text,
    remove_duplicate_spans,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    documents,
    mutate_text,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows


def deduplicate_by_brute_force(
    rows: list[tuple[int, str | None]], config: DedupConfig
) -> dict[int, list[str]]:
    """Return each document's words after deduplication, scanning in ID order to find each span's first occurrence."""
    first_seen = {}
    remaining_words = {}
    parsed_docs = []
    for doc_id, text in sorted(rows):
        matches = list(WORD_PATTERN.finditer(text or ""))
        words = [match.group().lower() for match in matches]
        gaps = [text[a.end() : b.start()] for a, b in zip(matches, matches[1:])]
        boundaries = [
            0,
            *(
                index + 1
                for index, gap in enumerate(gaps)
                if gap.count("\n") > config.paragraphs
            ),
            len(words),
        ]
        parsed_docs.append(
            (doc_id, matches, words, list(zip(boundaries, boundaries[1:])))
        )
    line_counts = Counter(
        tuple(words[start:end])
        for _, _, words, lines in parsed_docs
        for start, end in lines
    )
    for doc_id, matches, words, lines in parsed_docs:
        spans = [(tuple(lines), 0, len(words))]
        for start, end in lines:
            if (
                end - start >= config.min_words
                or line_counts[tuple(words[start:end])] > config.chance_count
            ):
                spans.append(("line", start, end))
        if window_size := config.passage_words:
            spans += [
                ("passage", start, start + window_size)
                for start in range(len(words) - window_size + 1)
            ]
        removed_indices = set()
        for kind, start, end in spans:
            first_doc_id, first_end = first_seen.setdefault(
                (kind, *words[start:end]), (doc_id, end)
            )
            if first_doc_id < doc_id or first_end <= start:
                removed_indices.update(range(start, end))
        remaining_words[doc_id] = [
            match.group()
            for index, match in enumerate(matches)
            if index not in removed_indices
        ]
    return remaining_words


def assert_matches_brute_force(results, rows, config):
    original_texts = dict(rows)
    assert {
        row.doc_id: WORD_PATTERN.findall(row.text or "") for row in results
    } == deduplicate_by_brute_force(rows, config)
    for row in results:
        rebuilt_text = original_texts[row.doc_id]
        for start, end in reversed(row.removed):
            rebuilt_text = rebuilt_text[:start] + rebuilt_text[end:]
        assert rebuilt_text == row.text


@pytest.mark.parametrize(
    "units",
    [
        DedupConfig(),
        DedupConfig(True, 2, 7),
        DedupConfig(min_words=1, passage_words=None),
    ],
)
def test_lines_and_passages_match_brute_force(spark, units):
    rng = random.Random(1)
    shared_passages = [
        generate_text(seed, num_words)
        for seed, num_words in enumerate([1, 3, 5, 6, 12, 49, 50, 51, 80, 130])
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 170,
        "a b c " * 60,
        generate_text(20, 20_000),
        mutate_text(generate_text(20, 20_000), 0, 200),
    ]
    for seed in range(60):
        passages = [
            rng.choice([*shared_passages, generate_text(100 + seed, 20)])
            for _ in range(4)
        ]
        texts.append(
            "".join(
                passage + rng.choice([" ", "\n", "\r\n\n", "  \n\t"])
                for passage in passages
            )
        )
    rows = list(enumerate([*texts, texts[-1].upper()]))
    results = remove_duplicate_spans(
        documents(spark, rows), units, block_bytes=60_000
    ).collect()
    assert_matches_brute_force(results, rows, units)


@pytest.mark.parametrize("block_bytes", [None, 100])
def test_short_duplicate_lines_are_removed_unless_infrequent(spark, block_bytes):
    # The boilerplate notices and surrounding texts are synthetic.
    bodies = [generate_text(seed, 8) for seed in range(7)]
    frequent = [f"{text}\nAll rights reserved." for text in bodies[:4]]
    rare = [f"{text}\nThe end." for text in bodies[4:]]
    texts = [
        *frequent,
        *rare,
        "\n".join(["Buy now."] * 9),
        "Two\nshort lines",
        "TWO\nshort  lines",
    ]
    results = (
        remove_duplicate_spans(
            documents(spark, enumerate(texts)), block_bytes=block_bytes
        )
        .sort("doc_id")
        .collect()
    )
    assert [row.text for row in results] == [
        frequent[0],
        *bodies[1:4],
        *rare,
        "Buy now.",
        "Two\nshort lines",
        "",
    ]


def test_preserves_line_breaks_and_indentation_around_removed_spans(spark):
    line = "Größe zählt hier gar nicht"
    passage = generate_text(1, 50)
    texts = [
        f"{line}\nsee {passage}",
        f"é\n  {line}\n    kept",
        f"{line}\n  kept",
        f"a {passage} b",
        f"c\n{passage} d",
    ]
    results = (
        remove_duplicate_spans(documents(spark, enumerate(texts)))
        .sort("doc_id")
        .collect()
    )
    assert [row.text for row in results] == [
        texts[0],
        "é\n    kept",
        "  kept",
        "a b",
        "c\nd",
    ]
    assert list(map(tuple, results[1].removed)) == [(1, 4 + len(line))]


def test_duplicate_ids_rank_equally_and_null_ids_sort_last(spark):
    line = generate_text(2, 8)
    rows = [
        (None, f"{line}\nown"),
        (4, line),
        (4, line),
        (4, f"x\n{line}"),
        (7, line),
        (7, line),
        (8, None),
        (9, ""),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "removed", "removed_key", "rank"
    )
    deduplicated_df = drop_repeated_text(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected_texts = [(None, "own"), *rows[1:4], (8, None), (9, "")]
    expected_rows = [
        (doc_id, text, None if text is None else len(text), "extra")
        for doc_id, text in expected_texts
    ]
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "n_chars", "removed"), expected_rows
    )


def test_handles_invalid_utf8_and_empty_input(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    invalid_df = spark.range(2).select(
        col("id").alias("doc_id"), expr("string(X'61206220FF20632064')").alias("text")
    )
    assert_same_rows(
        remove_duplicate_spans(invalid_df).select("doc_id", F.hex("text")),
        [(0, "61206220FF20632064"), (1, "")],
    )
    assert drop_repeated_text(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, corpus_dir):
    rows = list(
        map(
            tuple,
            spark.read.parquet(f"{corpus_dir}/documents.parquet")
            .select("doc_id", "text")
            .collect(),
        )
    )
    assert_matches_brute_force(
        queries.repeated_text_removal(spark, corpus_dir).collect(), rows, DedupConfig()
    )
