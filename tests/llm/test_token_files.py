from __future__ import annotations

import zlib
from functools import cache
from itertools import accumulate, pairwise
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, models

from nightgate.llm import queries
from nightgate.llm.token_files import TokenShard, read_token_files, write_token_files
from nightgate.llm.tokenizing import TextEncoder, encoder_for, resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
FRAGMENTS = [
    *" \n\t\r\x00\x01\x1c\x7f\x85\u00a0\u2003\u3000\u0301'séΣ1.語😀",
    "  ",
    "'ll",
    "<|endoftext|>",
    "\x01 \x7f",
]


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_vocabulary_path(name))


def get_reference_token_ids(name: str, text: str | None, end_id: int) -> list[int]:
    return [*library(name).encode(text or "", add_special_tokens=False).ids, end_id]


def encode_texts(encoder: TextEncoder, texts: list[str]) -> list[list[int]]:
    slices = encoder.encode(pa.array(texts, pa.string()))
    return [
        ids[start:end].tolist()
        for ids, offsets in slices
        for start, end in pairwise(offsets)
    ]


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(max_examples=400, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5
    )
)
@example(texts=["\n\n<|endoftext|>", "\n\n", "a\n\n b.\nc"])
def test_chunked_encoding_matches_reference_tokenizer(name, texts):
    assert encode_texts(encoder_for(resolve_vocabulary_path(name), 7), texts) == [
        get_reference_token_ids(name, text, 7) for text in texts
    ]


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_encoding_is_independent_of_adjacent_texts_in_large_batch(name):
    rng = Random(0)
    texts = [
        "".join(rng.choices([*FRAGMENTS, *"\n\n\n a,"], k=rng.randrange(12)))
        for _ in range(20_000)
    ]
    assert encode_texts(encoder_for(resolve_vocabulary_path(name), 7), texts) == [
        get_reference_token_ids(name, text, 7) for text in texts
    ]


def test_texts_are_not_split_when_vocabulary_merges_across_spaces(tmp_path):
    # A synthetic vocabulary with one token that spans a space.
    tokenizer = Tokenizer(models.BPE({"f": 0, " ": 1, "1": 2, "f ": 3}, [("f", " ")]))
    tokenizer.save(str(tmp_path / "spanning.json"))
    encoder = TextEncoder(str(tmp_path / "spanning.json"), end_id=70_000)
    assert (
        encode_texts(encoder, ["f 1", ""]) == [[3, 2, 70_000], [70_000]]
        and encoder.id_type == "<u4"
    )


def test_rows_round_trip_in_order_across_shards(spark, tmp_path, spark_settings):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 40_000),
        *(generate_text(seed, seed) for seed in range(40)),
    ]
    rows = [
        *((100 - 3 * index, text) for index, text in enumerate(texts)),
        (None, "no id"),
        *[(5, "again")] * 40,
    ]
    output_dir = str(tmp_path / "token files [1]")
    write_token_files(
        with_conflicting_columns(documents(spark, rows), "origin", "start"),
        output_dir,
        resolve_vocabulary_path(WORDS),
        2,
    )

    actual = read_token_files(spark, output_dir).sort("start").collect()
    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    expected = [
        (doc_id, get_reference_token_ids(WORDS, text, 2)) for doc_id, text in rows
    ]
    assert [
        (row.doc_id, np.frombuffer(row.token_ids, "<u4").tolist()) for row in actual
    ] == expected
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]

    manifest = (
        spark.read.parquet(output_dir.replace("[", "\\[") + "/manifest")
        .sort("shard")
        .collect()
    )
    shards = [TokenShard(output_dir, entry.name, entry.id_type) for entry in manifest]
    assert len(shards) == 3 and {shard.tokens.itemsize for shard in shards} == {2}
    assert [
        shard[index].tolist() for shard in shards for index in range(len(shard))
    ] == [ids for _, ids in expected]


def test_token_shard_resolves_s3a_uri(tmp_path):
    def fake_from_uri(uri: str) -> tuple[LocalFileSystem, str]:
        """Map a fake bucket to a local directory. Like Arrow, this recognizes `s3` but not `s3a`."""
        return LocalFileSystem(), uri.replace("s3://bucket", str(tmp_path))

    for extension, content, dtype in [
        ("tokens", [7, 2], "<u2"),
        ("offsets", [0, 2], "<u8"),
        ("documents", [5], "<i8"),
    ]:
        np.array(content, dtype).tofile(tmp_path / f"shard.{extension}")
    with patch("pyarrow.fs.FileSystem", from_uri=fake_from_uri):
        assert TokenShard("s3a://bucket", "shard", "<u2")[0].tolist() == [7, 2]


def test_empty_input_writes_empty_manifest_that_cannot_be_overwritten(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), resolve_vocabulary_path(WORDS), 2
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            documents(spark, [(1, "a")]),
            str(tmp_path),
            resolve_vocabulary_path(WORDS),
            2,
        )


def test_export_query_checksums_match_reference_token_ids(spark, data_root):
    tables_dir = str(data_root / "sf0.001")
    expected = []
    start = 0
    for row in (
        spark.read.parquet(f"{tables_dir}/documents.parquet").sort("doc_id").collect()
    ):
        ids = np.array(get_reference_token_ids(WORDS, row.text, 2), "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.token_file_export(spark, tables_dir), expected)
