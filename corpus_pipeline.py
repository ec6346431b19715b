"""Five-stage pipeline that converts a table of documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last
preserve their input columns, so extra columns pass through regardless of their names. Handling of nulls, ties
and duplicate rows is documented on the operator that each stage calls. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from nightgate.llm.frames import held_out
from nightgate.llm.jaccard_join import drop_near_duplicates
from nightgate.llm.language import Prototypes, filter_by_language
from nightgate.llm.line_dedup import drop_repeated_text
from nightgate.llm.mixing import MixConfig, resample_sources
from nightgate.llm.queries import pack_training_documents
from nightgate.session import build_session, materialize, scratch_space
from nightgate.sources.tables import read_table_infer_schema

# Upsampling would undo the earlier deduplication, so downsample large sources and cap each source at one epoch.
# Drop only as many words as the weights require, and lose at most 15% of all words to rebalancing.
SINGLE_PASS_MIX = MixConfig(
    budget=0.85, target_entropy=0.995, max_epochs=1.0, fill=True
)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's labelled languages."""
    return filter_by_language(docs, Prototypes.learn(docs.filter(~held_out())))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_repeated_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and long passages, keeping the first occurrence, and drop documents left empty."""
    return drop_repeated_text(docs)


def mix_by_temperature(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance the sources as far as possible without upsampling."""
    return resample_sources(docs, SINGLE_PASS_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into training sequences."""
    return pack_training_documents(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("substring_dedup", remove_repeated_text),
    ("source_mixing", mix_by_temperature),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each output as Parquet in the shared folder."""
    docs = read_table_infer_schema(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument(
        "pieces", help="a new Parquet folder for the pieces of the sequences"
    )
    args, spark = parser.parse_args(), build_session()
    with scratch_space(spark):
        run(spark, args.tables).write.parquet(args.pieces)


if __name__ == "__main__":
    main()
