"""Approximate nearest neighbour search by inner product, using multi-index hashing.

Each vector gets a learned binary code and is hash-partitioned by id into a shard of bounded size, so large groups
of identical vectors do not cause skew. Queries are split into blocks, and each block is paired with every shard.
A task probes the shard's substring tables for all codes within a Hamming radius, then reranks the candidates
using the original vectors.

The radius is calibrated on sample queries as the smallest that reaches a target recall. Clustered embeddings
need a small radius and few probes. Unstructured vectors need a large one, in which case the tables save little
over a full scan of the codes.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
    zeroifnull,
)

from nightgate.llm.binary_codes import CODE_BITS, BinaryEncoder, SubstringTables
from nightgate.llm.saved import save_model_fields, load_model_fields
from nightgate.llm.vectors import infer_vector_dimension, to_matrix, valid_vector
from nightgate.operators.keyed import latest_per_key
from nightgate.session import materialize, ship_library
from nightgate.sources.filesystem import escape_glob_path

SHARD_BYTES = 16 << 20
FIT_ROWS = 10_000
SAMPLE_QUERIES = 200

_HITS_SCHEMA = "query_id long, vec_id long, score double, hamming long"


@dataclass(frozen=True)
class HashIndex:
    """An index of valid vectors, stored as (`vec_id`, `vector`, `code`) rows, and the encoder for their codes."""

    encoder: BinaryEncoder
    rows: DataFrame
    size: int
    shard_rows: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        fit_rows: int = FIT_ROWS,
        shard_bytes: int = SHARD_BYTES,
    ) -> HashIndex:
        """Index `embeddings`, fitting the encoder on a hash-based sample of at most `fit_rows` rows.

        Rows are skipped, both here and as queries, if the id is null or the vector is null, zero, not of the
        common dimension, or has a null or non-finite component. Rows are deduplicated by id, keeping the greatest
        vector. Other columns are ignored. Searching an empty index returns no results.
        """
        ship_library(embeddings.sparkSession)
        dim = infer_vector_dimension(embeddings)
        vectors = _select_valid_vectors(embeddings, dim)
        encoder = BinaryEncoder.fit(
            to_matrix(_sample_vectors(vectors, fit_rows).toArrow(), dim)
        )
        rows = materialize(_with_hash_code(vectors, encoder), "index")
        return cls(encoder, rows, rows.count(), max(1, shard_bytes // (8 * dim)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> HashIndex:
        ship_library(spark)
        fields = load_model_fields(spark, path)
        encoder = BinaryEncoder(
            np.array(fields["centre"]), np.array(fields["projection"])
        )
        return cls(
            encoder,
            spark.read.parquet(escape_glob_path(f"{path}/rows")),
            fields["size"],
            fields["shard_rows"],
        )

    def save(self, path: str) -> None:
        """Save the index to the new directory `path`. The encoder is written last, so a partial save cannot load."""
        self.rows.write.parquet(f"{path}/rows")
        fields = {
            **vars(self.encoder),
            "size": self.size,
            "shard_rows": self.shard_rows,
        }
        save_model_fields(self.rows.sparkSession, path, fields)

    def search(self, queries: DataFrame, k: int, radius: int | None) -> DataFrame:
        """Return each query's top `k` neighbours by inner product within Hamming `radius`, excluding its own id.

        The columns are `query_id`, 1-based `rank`, `vec_id`, the exact `score` and the codes' `hamming` distance.
        Ties go to the smaller id. The radius expands for a query that would get fewer than `k` results, so fewer
        are returned only if the index is too small. A radius of None runs an exact, brute-force search.
        """
        return self._search(_select_valid_vectors(queries, self._width), k, radius)

    def radius_for(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float,
        sample_queries: int = SAMPLE_QUERIES,
    ) -> int:
        """Return the smallest radius whose recall@k reaches `target_recall` on a sample of `queries`."""
        exact_hits = self._search(
            _sample_vectors(
                _select_valid_vectors(queries, self._width), sample_queries
            ),
            k,
            None,
        )
        min_radius = expr(
            f"percentile_disc({float(target_recall)}) WITHIN GROUP (ORDER BY hamming)"
        )
        return int(exact_hits.agg(min_radius).first()[0] or 0)

    def recall(self, queries: DataFrame, k: int, radius: int) -> float:
        """Measure recall@k at `radius` against brute force over all `queries`; return 1 if there are no neighbours."""
        approx_hits = self.search(queries, k, radius).select(
            "query_id", "vec_id", lit(1).alias("found")
        )
        joined = self.search(queries, k, None).join(
            approx_hits, ["query_id", "vec_id"], "left"
        )
        return joined.agg(coalesce(avg(zeroifnull("found")), lit(1.0))).first()[0]

    @property
    def _width(self) -> int:
        return len(self.encoder.centre)

    def _search(self, queries: DataFrame, k: int, radius: int | None) -> DataFrame:
        dim, size = self._width, self.size
        cells = self._cells(
            materialize(_with_hash_code(queries, self.encoder), "queries")
        )
        hits = cells.groupBy("cell").applyInArrow(
            lambda cell: _search_cell(cell, dim, size, k, radius), _HITS_SCHEMA
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return hits.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "hamming"
        ).filter(col("rank") <= k)

    def _cells(self, queries: DataFrame) -> DataFrame:
        """Build one cell per (shard, query block) pair, with enough size-bounded blocks to keep all cores busy."""
        num_shards = max(1, ceil(self.size / self.shard_rows))
        num_cores = queries.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(
            ceil(queries.count() / self.shard_rows), ceil(num_cores / num_shards)
        )
        shard, block = (
            pmod(xxhash64("vec_id"), lit(count)) for count in (num_shards, num_blocks)
        )
        index_cell_ids = sequence(shard * num_blocks, (shard + 1) * num_blocks - 1)
        query_cell_ids = sequence(
            block, lit(num_shards * num_blocks - 1), lit(num_blocks)
        )
        indexed = self.rows.select(
            "*", lit(False).alias("is_query"), explode(index_cell_ids).alias("cell")
        )
        cells = indexed.union(queries.select("*", lit(True), explode(query_cell_ids)))
        # Cells are small but compute-heavy, so Spark must not coalesce partitions based on their size.
        return cells.repartition(4 * num_shards * num_blocks, "cell")


def find_nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int, target_recall: float = 0.96
) -> DataFrame:
    """Index `embeddings` and run `HashIndex.search` with a radius calibrated to reach `target_recall`."""
    index = HashIndex.build(embeddings)
    return index.search(queries, k, index.radius_for(queries, k, target_recall))


def _select_valid_vectors(embeddings: DataFrame, dim: int) -> DataFrame:
    rows = embeddings.select(
        col("vec_id").cast("long"), valid_vector(dim).alias("vector")
    )
    return latest_per_key(rows.dropna(), ["vec_id"], ["vector"])


def _sample_vectors(vectors: DataFrame, max_rows: int) -> DataFrame:
    return vectors.orderBy(F.hash("vec_id"), "vec_id").limit(max_rows)


def _with_hash_code(vectors: DataFrame, encoder: BinaryEncoder) -> DataFrame:
    @arrow_udf("long")
    def encode_vector(vector: pa.Array) -> pa.Array:
        return pa.array(
            encoder.encode(
                to_matrix(pa.table({"vector": vector}), len(encoder.centre))
            ).view(np.int64)
        )

    return vectors.withColumn("code", encode_vector("vector"))


def _search_cell(
    cell: pa.Table, dim: int, index_size: int, k: int, radius: int | None
) -> pa.Table:
    shard = cell.filter(pc.invert(cell["is_query"])).sort_by("vec_id")
    queries = cell.filter(cell["is_query"])
    ids, codes, vectors = _to_numpy_columns(shard, dim)
    tables = SubstringTables(codes)
    # This per-shard minimum gives each query at least `k` candidates overall, excluding itself.
    min_candidates = min(len(ids), ceil((k + 1) * len(ids) / max(index_size, 1)))

    hits = [(ids[:0], ids[:0], np.empty(0), ids[:0])]
    for query_id, code, vector in zip(*_to_numpy_columns(queries, dim)):
        if radius is None:
            candidates = np.arange(len(ids))
        else:
            probes = (
                tables.within(code, probe_radius)
                for probe_radius in range(radius, radius + CODE_BITS + 1)
            )
            candidates = next(rows for rows in probes if len(rows) >= min_candidates)
        top_k, scores = _rerank(
            vectors, candidates[ids[candidates] != query_id], vector, k
        )
        hits.append(
            (
                np.full(len(top_k), query_id),
                ids[top_k],
                scores,
                np.bitwise_count(codes[top_k] ^ code),
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*hits)],
        ["query_id", "vec_id", "score", "hamming"],
    )


def _to_numpy_columns(
    rows: pa.Table, dim: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        rows["vec_id"].to_numpy(),
        rows["code"].to_numpy().view(np.uint64),
        to_matrix(rows, dim),
    )


def _rerank(
    vectors: np.ndarray, candidates: np.ndarray, query: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` of `candidates` (row indices in ascending order) and their scores.

    Uses `einsum` because, unlike a matrix product, it gives identical rows identical scores.
    """
    scores = np.einsum("ij,j->i", vectors.take(candidates, axis=0), query)
    if len(candidates) > k:
        meets_cutoff = ~(scores < np.partition(scores, -k)[-k])
        candidates = candidates[meets_cutoff]
        scores = scores[meets_cutoff]
    top_k = np.argsort(-scores, kind="stable")[:k]
    return candidates[top_k], scores[top_k]
