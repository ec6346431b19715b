from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from nightgate.llm import queries
from nightgate.llm.frames import held_out
from nightgate.llm.language import (
    MIN_FIT,
    Prototypes,
    identify_languages,
    filter_by_language,
    letter_vectors,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

SAMPLES = {
    "en": "the weather is fine and the children are playing in the garden with their friends",
    "de": "das Wetter ist schön und die Kinder spielen mit ihren Freunden im Garten",
    "ru": "погода хорошая и дети играют в саду со своими друзьями",
}


def compute_reference_profile(text: str) -> np.ndarray:
    def encode(letter: str) -> np.ndarray:
        return 1.0 - 2 * np.unpackbits(
            letter_vectors(np.array([ord(letter)]), 4).view(np.uint8)
        )

    normalised = regex.sub(r"[^\p{L}\p{M}]+", "\0", f" {text.lower()} ")
    trigrams = Counter(
        normalised[start : start + 3] for start in range(len(normalised) - 2)
    )
    return sum(
        n**0.5 * np.roll(encode(a), 128) * np.roll(encode(b), 64) * encode(c)
        for (a, b, c), n in trigrams.items()
    )


@settings(max_examples=200, deadline=None, database=None)
@given(texts=st.lists(st.text("abÉя語 .1\n\u0301", max_size=12), max_size=6))
def test_scores_match_cosine_similarity_of_reference_profiles(texts):
    prototype = compute_reference_profile("ab é. ba я 語 a b")
    prototype /= np.linalg.norm(prototype)
    predictions = (
        Prototypes(("xx",), prototype[None])
        .nearest(pa.array(texts, pa.string()))
        .to_pylist()
    )
    for text, prediction in zip(texts, predictions, strict=True):
        if any(map(str.isalpha, text)):
            profile = compute_reference_profile(text)
            cosine = max(0, profile @ prototype / np.linalg.norm(profile))
            assert prediction == {
                "lang_pred": "xx",
                "score": pytest.approx(cosine, abs=1e-5),
            }
        else:
            assert prediction == {"lang_pred": "und", "score": 0}


def test_learns_multiple_scripts_and_handles_edge_case_texts(spark):
    labelled_rows = [(None, text, lang) for lang, text in SAMPLES.items()] * 2 + [
        (1, "12", "xx"),
        (2, "abc", None),
    ]
    prototypes = Prototypes.learn(
        documents(spark, [*labelled_rows, (3, SAMPLES["en"], "en-GB")])
    )
    assert prototypes.languages == ("de", "en", "en-GB", "ru")

    long_text = "the garden " + "die Kinder spielen im Garten " * 20_000
    texts = [
        "THE CHILDREN ARE FINE",
        "дети играют",
        long_text,
        "1 2 !",
        "ξένη γλώσσα",
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(
        documents(spark, enumerate(texts)), "score", "lang_pred"
    )
    predictions = identify_languages(docs, prototypes).sort("doc_id").collect()
    assert [row.lang_pred[:2] for row in predictions[:4]] == ["en", "ru", "de", "un"]
    assert [(row.lang_pred, row.score) for row in predictions[5:8]] == [("und", 0)] * 3
    assert all(0 <= row.score <= 1 for row in predictions)
    assert_same_rows(filter_by_language(docs, prototypes), docs.filter("doc_id < 3"))
    assert_same_rows(
        filter_by_language(docs, prototypes, ["ru"]), docs.filter("doc_id = 1")
    )


def test_filter_rejects_unseen_language_in_same_script_and_keeps_trained_languages(
    spark, corpus_dir
):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    prototypes = Prototypes.learn(docs.filter(~held_out() & (col("lang") != "fr")))
    input_counts, output_counts = (
        dict(df.groupBy("lang").count().collect())
        for df in (docs, filter_by_language(docs, prototypes))
    )
    assert output_counts.get("fr", 0) < 0.1 * input_counts["fr"]
    assert all(
        output_counts[language] >= 0.99 * input_counts[language]
        for language in prototypes.languages
    )


def test_language_with_many_trigrams_uses_lower_similarity_threshold(spark):
    def generate_ideographs(seed: int) -> str:
        """Generate text in a synthetic language by sampling uniformly from 30 ideographs."""
        return "".join(
            chr(0x4E00 + offset)
            for offset in random.Random(seed).choices(range(30), k=1500)
        )

    rows = [(seed, generate_text(seed, 200), "narrow") for seed in range(400)]
    docs = documents(
        spark,
        rows + [(seed, generate_ideographs(seed), "broad") for seed in range(400)],
    )
    prototypes = Prototypes.learn(docs.filter("doc_id >= 20"))
    held_out_df = docs.filter("doc_id < 20")
    assert prototypes.breadths.tolist() == pytest.approx([30**3, 100], rel=0.25)
    assert (
        identify_languages(held_out_df, prototypes)
        .filter("lang = 'broad' AND score < 0.35")
        .count()
        == 20
    )
    assert filter_by_language(held_out_df, prototypes).count() == 40


def test_similarity_threshold_is_lower_for_short_texts():
    def predict_at_similarity(cosine: float, text: str) -> str:
        parallel, orthogonal = np.linalg.qr(
            np.column_stack([compute_reference_profile(text), np.ones(256)])
        )[0].T
        prototype = (
            cosine * parallel * np.sign(parallel @ compute_reference_profile(text))
            + (1 - cosine**2) ** 0.5 * orthogonal
        )
        return (
            Prototypes(("xx",), prototype[None])
            .nearest(pa.array([text]), MIN_FIT)[0]["lang_pred"]
            .as_py()
        )

    assert [
        predict_at_similarity(0.16, generate_text(1, num_words))
        for num_words in (5, 500)
    ] == ["xx", "und"]


def test_ties_resolve_to_first_language_in_sort_order():
    prototypes = Prototypes(("aa", "bb"), np.ones((2, 64)) / 8)
    assert prototypes.nearest(pa.array(["word"]))[0]["lang_pred"].as_py() == "aa"


def test_empty_model_predicts_undetermined_and_rejects_only_texts_without_letters(
    spark,
):
    empty_model = Prototypes.learn(documents(spark, []))
    docs = documents(spark, [(1, "word"), (2, "1")])
    assert_same_rows(
        identify_languages(docs, empty_model).select("lang_pred", "score"),
        [("und", 0.0)] * 2,
    )
    assert [row.doc_id for row in filter_by_language(docs, empty_model).collect()] == [
        1
    ]
    assert identify_languages(documents(spark, []), empty_model).collect() == []


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    masked_df = docs.withColumn(
        "lang", when(held_out(), "hidden").otherwise(col("lang"))
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = (
        queries.document_languages(spark, str(tmp_path))
        .filter("held_out")
        .join(docs, "doc_id")
        .collect()
    )
    assert (
        len(predictions) > 150
        and np.mean([row.lang_pred == row.lang for row in predictions]) > 0.98
    )
