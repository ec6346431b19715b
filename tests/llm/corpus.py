"""Synthetic documents, vectors and reference implementations for testing the corpus operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit
from pyspark.sql.types import StructType

from nightgate.session import create_local_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
# Null, empty and whitespace-only text, unusual whitespace, multibyte characters and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "a\u00a0b \u3000 c\x1fd",
    "İstanbul ǅ ΣΑΣ 😀 語",
    "e\u0301 \u0301 \x00",
]
EDGE_CASE_TEXTS.append("w" * 70_000)
INVALID_VECTORS = [
    None,
    [],
    [0.0] * 8,
    [1.0] * 7 + [None],
    [float("nan")] * 8,
    [1.0] * 7 + [float("-inf")],
    [1.0],
]

_SYLLABLES = ["ka", "lo", "mi", "né", "ru", "sa", "ti", "vo", "zu", "bé"]
_VOCABULARY = [
    "".join(parts) for count in (2, 3, 4) for parts in product(_SYLLABLES, repeat=count)
]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(random.Random(seed).choices(_VOCABULARY, k=num_words))


def mutate_text(text: str, seed: int, num_changes: int) -> str:
    words, rng = text.split(" "), random.Random(seed)
    for _ in range(num_changes):
        words[rng.randrange(len(words))] = rng.choice(_VOCABULARY)
    return " ".join(words)


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return create_local_df(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    ).coalesce(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples of ID, text, and optionally language and source."""
    docs = table(spark, "doc_id long, text string, lang string, source string", rows)
    return docs.withColumn("n_chars", length("text").cast("long"))


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "vec_id long, embedding array<double>", rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose `names` collide with an operator's own columns, plus one with a dot in its name."""
    return df.select("*", *[lit("extra").alias(name) for name in (*names, "odd.name")])


def label_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
