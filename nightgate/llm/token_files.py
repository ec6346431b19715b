"""Read and write a tokenized corpus as flat binary files that can be memory-mapped for training.

Each shard covers a range of document ids and consists of three little-endian files:

- `.tokens`: concatenated token ids, as uint16 if the vocabulary fits and uint32 otherwise;
- `.offsets`: the uint64 start offset of each document in `.tokens`, followed by the total token count;
- `.documents`: the non-null int64 document ids. Documents with a null id come first in the shard.

The `manifest` Parquet table lists the shards in order with their `base`, the total token count of all preceding
shards. Each task attempt writes to unique file names, and only files listed in the manifest, which Spark commits
last, belong to the output. Failed or speculative tasks therefore cannot corrupt the result.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64, zeroifnull

from nightgate.llm.arrays import to_binary_array, iter_bounded_spans
from nightgate.llm.frames import sanitized_text
from nightgate.llm.tokenizing import encoder_for
from nightgate.session import ship_library
from nightgate.sources.filesystem import Folder, escape_glob_path, resolve_arrow_path

_SHARDS_SCHEMA = (
    "shard int, name string, id_type string, n_documents long, n_tokens long"
)
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame, path: str, vocabulary_path: str, end_id: int
) -> None:
    """Tokenize each `text` in `docs` without truncation, append `end_id`, and write to `path` ordered by `doc_id`.

    Null or empty text produces only `end_id`. Each row is one document, and duplicates are kept. Null ids sort
    first, and ties are broken by a hash of the text. Other columns are ignored. Empty input produces an empty
    manifest. The write fails if `path` already contains a manifest. Each non-empty shuffle partition becomes
    one shard, and `path` must be accessible to executors through a PyArrow filesystem.
    """
    ship_library(docs.sparkSession)
    folder = Folder(docs.sparkSession, path).path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            yield _write_shard(
                chain([first_batch], batches), folder, vocabulary_path, end_id
            )

    input_df = docs.select(
        col("doc_id").cast("long"),
        sanitized_text().alias("text"),
        spark_partition_id().alias("origin"),
    )
    sort_keys = col("doc_id"), xxhash64("text")
    # Salt with the source partition id so a large group of identical rows can span range partitions.
    sorted_df = (
        input_df.repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    base = zeroifnull(F.sum("n_tokens").over(preceding_shards))
    sorted_df.mapInArrow(write_partition, _SHARDS_SCHEMA).withColumn(
        "base", base
    ).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document from `path`: `doc_id`, `start` (global token offset), `n_tokens` and `token_ids`.

    `token_ids` is a binary column of little-endian uint32 values, regardless of the on-disk dtype.
    """
    ship_library(spark)
    folder = Folder(spark, path).path

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard = TokenShard(folder, entry["name"], entry["id_type"])
            offsets = shard.offsets.view(np.int64)
            for start, end in iter_bounded_spans(offsets, _TOKENS_PER_BATCH):
                bounds = offsets[start : end + 1]
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids[start:end],
                        "start": entry["base"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "token_ids": to_binary_array(
                            shard.tokens[bounds[0] : bounds[-1]].astype("<u4"),
                            bounds - bounds[0],
                        ),
                    }
                )

    manifest = spark.read.parquet(escape_glob_path(f"{folder}/manifest"))
    partitioned_manifest = manifest.repartition(max(1, manifest.count()))
    return partitioned_manifest.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, token_ids binary"
    )


class TokenShard:
    """Random access to a shard without Spark. Local files are memory-mapped; remote files are read into memory."""

    def __init__(self, folder: str, name: str, id_type: str) -> None:
        self.tokens = _load_array(f"{folder}/{name}.tokens", id_type)
        self.offsets = _load_array(f"{folder}/{name}.offsets", "<u8")
        ids = pa.array(_load_array(f"{folder}/{name}.documents", "<i8"))
        self.doc_ids = pa.concat_arrays(
            [pa.nulls(len(self) - len(ids), pa.int64()), ids]
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, position: int) -> np.ndarray:
        return self.tokens[self.offsets[position] : self.offsets[position + 1]]


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, vocabulary_path: str, end_id: int
) -> pa.RecordBatch:
    encoder = encoder_for(vocabulary_path, end_id)
    shard_id = TaskContext.get().partitionId()
    name = f"shard-{shard_id:06d}-{uuid.uuid4().hex[:12]}"
    filesystem, root = _resolve_filesystem(folder)
    filesystem.create_dir(root)
    n_documents = n_tokens = 0
    with (
        filesystem.open_output_stream(f"{root}/{name}.tokens") as token_file,
        filesystem.open_output_stream(f"{root}/{name}.offsets") as offset_file,
        filesystem.open_output_stream(f"{root}/{name}.documents") as document_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for batch in batches:
            document_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_documents += len(batch)
            for ids, offsets in encoder.encode(batch["text"]):
                token_file.write(ids)
                offset_file.write((n_tokens + offsets[1:]).astype("<u8"))
                n_tokens += len(ids)
    entry = {
        "name": name,
        "id_type": encoder.id_type.str,
        "n_documents": n_documents,
        "n_tokens": n_tokens,
    }
    return pa.RecordBatch.from_pylist([{"shard": np.int32(shard_id), **entry}])


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if urlparse(path).scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), path.removeprefix("file:")
    return resolve_arrow_path(path)


def _load_array(path: str, dtype: str) -> np.ndarray:
    filesystem, resolved_path = _resolve_filesystem(path)
    with filesystem.open_input_file(resolved_path) as source:
        return np.frombuffer(source.read_buffer(), dtype)
