"""Queries that run the corpus operators with production settings on a directory of `<table>.parquet` exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, lit

from nightgate.llm.embedding_dedup import find_near_duplicate_vectors
from nightgate.llm.frames import held_out
from nightgate.llm.jaccard_join import cluster_by_jaccard
from nightgate.llm.language import Prototypes, identify_languages
from nightgate.llm.line_dedup import remove_duplicate_spans
from nightgate.llm.mixing import MixConfig, mix_sources
from nightgate.llm.neighbours import find_nearest_neighbours
from nightgate.llm.packing import to_uint32_bytes, pack_documents
from nightgate.llm.quality import train_quality_model, score_quality
from nightgate.llm.token_files import read_token_files, write_token_files
from nightgate.llm.tokenizing import resolve_vocabulary_path
from nightgate.llm.url_filter import apply_url_rules, build_url_rules
from nightgate.session import create_scratch_path
from nightgate.sources.tables import read_table_infer_schema

QUALITY_SCORE_THRESHOLD = 0.3
SEQUENCE_TOKENS = 1024
TRAINING_MIX = MixConfig(budget=1.2, target_entropy=0.995, max_epochs=2.0)

# URL rules for the crawl. Each is a host (including all subdomains) followed by a path prefix.
ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product of every vector whose id is divisible by 20."""
    embeddings = read_table_infer_schema(spark, tables_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def repeated_text_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove duplicate lines and passages from each document and report the removed spans."""
    cleaned = remove_duplicate_spans(
        read_table_infer_schema(spark, tables_dir, "documents").select("doc_id", "text")
    )
    removed_chars = aggregate(
        "removed", lit(0), lambda total, span: total + span["end"] - span["start"]
    )
    return cleaned.withColumn("removed_chars", removed_chars)


def token_file_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's location, length and checksum."""
    output_dir = create_scratch_path(spark, "token_files")
    documents = read_table_infer_schema(spark, tables_dir, "documents")
    write_token_files(
        documents, output_dir, resolve_vocabulary_path("word_bpe_49k.json"), end_id=2
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", crc32("token_ids"))
        .drop("token_ids")
    )


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, its cluster, and whether it is the one to keep."""
    return find_near_duplicate_vectors(
        read_table_infer_schema(spark, tables_dir, "embeddings"), threshold=0.9
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language using prototypes learned from the 80% training split."""
    documents = read_table_infer_schema(spark, tables_dir, "documents")
    predictions = identify_languages(
        documents, Prototypes.learn(documents.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return cluster_by_jaccard(read_table_infer_schema(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    return pack_training_documents(
        read_table_infer_schema(spark, tables_dir, "documents")
    ).drop("token_ids")


def pack_training_documents(docs: DataFrame) -> DataFrame:
    """Pack `docs` into sequences of byte-level BPE tokens, returning each piece with its token ids and checksum."""
    pieces = pack_documents(
        docs,
        resolve_vocabulary_path("byte_bpe_50k.json"),
        end_id=0,
        capacity=SEQUENCE_TOKENS,
    )
    checksum = crc32(to_uint32_bytes(col("token_ids"), col("length"))).alias(
        "ids_crc32"
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document once per epoch in which the training mix samples it."""
    return mix_sources(
        read_table_infer_schema(spark, tables_dir, "documents"), TRAINING_MIX
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's quality using a model trained on the labels that are not held out."""
    documents = read_table_infer_schema(spark, tables_dir, "documents")
    model = train_quality_model(
        documents,
        read_table_infer_schema(spark, tables_dir, "labels").filter(~held_out()),
    )
    predicted = (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted")
    return score_quality(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", predicted
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return whether the crawl's URL rules allow each page. Pages that match no rule are allowed."""
    pages = read_table_infer_schema(spark, tables_dir, "pages").select("page_id", "url")
    return apply_url_rules(
        pages, build_url_rules(spark, ALLOWED_URLS, BLOCKED_URLS)
    ).drop("url")
