"""An exact Jaccard self-join on word shingles, using grouped prefix filtering.

See Bouros, Ge and Mamoulis, "Spatio-textual similarity joins" (PVLDB 2012), for the grouping, and Xiao
et al., "Efficient similarity joins for near duplicate detection" (WWW 2008), for the positional filter.

1. Identical texts are deduplicated into one node. Its shingles are sorted by corpus frequency, rarest
   first, so two similar sets must share a prefix token. Shingles that occur only once cannot match and
   are excluded from the prefix, which leaves most texts with an empty prefix.
2. Nodes with the same size and prefix are grouped. Only groups are indexed and filtered.
3. Group pairs are expanded to their members and verified on the full shingle sets. Texts are first compared
   with the most central texts (hubs), which merges large near-duplicate clusters in linear time; more hubs
   are added while this remains effective. Every remaining pair that passes the filters and is not yet
   connected is then verified, so the connected components are exact.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    row_number,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from nightgate.llm.arrays import (
    get_column_array,
    to_long_list_array,
    sizes_to_offsets,
    find_run_offsets,
)
from nightgate.llm.blocks import SortedKeyValues, TextBlocks
from nightgate.llm.components import (
    find_connected_components,
    with_component,
    with_component_id,
)
from nightgate.llm.frames import unique_column_name, sanitized_text
from nightgate.llm.words import Words
from nightgate.operators.keyed import broadcast_if_small, lookup
from nightgate.session import materialize

_SHINGLE_SETS_SCHEMA = "node long, text_key binary, size long, centrality long, prefix array<long>, shingles array<long>"
_HUB_GROWTH_FACTOR = 16
# Up to this limit, Spark selects each token's top hubs map-side before the shuffle, so hot tokens don't cause skew.
_MAX_HUBS = 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`%."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and the percentage must be from 1 to 100."
            )

    def reached(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        return (100 + self.percent) * overlap >= self.percent * (size_a + size_b)


def cluster_by_jaccard(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the minimum id in its connected component.

    ASCII letters are lower-cased. A text shorter than one shingle uses its whole word sequence as its only shingle.
    A text that is null or has no words has no shingles and matches nothing. Duplicate rows are preserved. A row with
    a null id is matched normally; `component_id` is null only if every id in its cluster is null.
    Other columns are ignored. Shingles are compared by 64-bit hashes, and whole texts by SHA-256.
    """
    doc_keys, text_clusters = _cluster_texts(docs, similarity, block_bytes)
    component_id = when(col("size") > 0, col("component_id")).otherwise(col("doc_id"))
    return lookup(doc_keys, text_clusters, ["text_key"]).select(
        "doc_id", col("size").alias("n_shingles"), component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int | None = None,
) -> DataFrame:
    """Deduplicate `docs` to one row per `cluster_by_jaccard` cluster, preserving all columns.

    The row with the lowest id is kept, nulls last. Ties are broken by the lowest text digest, then
    arbitrarily. Rows without words belong to no cluster and are all kept.
    """
    doc_keys, text_clusters = _cluster_texts(docs, similarity, block_bytes)
    key_counts = lookup(
        doc_keys.groupBy("doc_id", "text_key").count(), text_clusters, ["text_key"]
    )
    row_key = struct("doc_id", "text_key").alias("identity")
    sort_key = struct(isnull("doc_id"), row_key, (col("count") > 1).alias("repeated"))
    representatives = (
        key_counts.filter("size > 0")
        .groupBy("component")
        .agg(F.min(sort_key).alias("best"))
    )
    empty_text_keys = key_counts.filter("size = 0").select(row_key, lit(False))
    retained_keys = representatives.select("best.identity", "best.repeated").union(
        empty_text_keys
    )

    key_col = unique_column_name(docs, "identity")
    duplicate_col = unique_column_name(docs, "repeated")
    retained_keys = materialize(retained_keys.toDF(key_col, duplicate_col), "kept")
    keyed_docs = docs.withColumn(key_col, struct(*_document_key_columns()))
    unique_docs = keyed_docs.join(
        broadcast_if_small(retained_keys.filter(~col(duplicate_col))),
        key_col,
        "left_semi",
    )
    if retained_keys.filter(duplicate_col).isEmpty():
        return unique_docs.drop(key_col)
    duplicate_docs = keyed_docs.join(
        broadcast_if_small(retained_keys.filter(duplicate_col)), key_col, "left_semi"
    )
    return unique_docs.union(duplicate_docs.dropDuplicates([key_col])).drop(key_col)


def _document_key_columns() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        unhex(sha2(sanitized_text(), 256)).alias("text_key"),
    ]


def _cluster_texts(
    docs: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's (`doc_id`, `text_key`), and each distinct text's `size`, `component` and `component_id`."""
    keyed_docs = docs.select(*_document_key_columns(), sanitized_text().alias("text"))
    doc_keys = materialize(keyed_docs.drop("text"), "rows")
    shingle_sets = materialize(
        _build_prefixed_sets(
            TextBlocks(keyed_docs.drop("doc_id"), block_bytes), similarity
        ),
        "sets",
    )
    id_cols = {"group": xxhash64("size", "prefix"), "component": col("node")}
    members = (
        shingle_sets.filter("size(prefix) > 0")
        .select("node", "size", "prefix", "centrality")
        .withColumns(id_cols)
    )

    num_hubs, max_components = 1, inf
    while True:
        members = _merge_components(
            members,
            _find_hub_pairs(members, similarity, num_hubs),
            shingle_sets,
            similarity,
        )
        prev_max_components = max_components
        max_components = _max_components_per_token(members, similarity)
        if (
            max_components <= _HUB_GROWTH_FACTOR
            or max_components > prev_max_components / 2
        ):
            break
        num_hubs = min(num_hubs * _HUB_GROWTH_FACTOR, _MAX_HUBS)
    members = _merge_components(
        members, _find_candidate_pairs(members, similarity), shingle_sets, similarity
    )

    nodes = with_component(
        shingle_sets.select("node", "text_key", "size"),
        members.select("node", "component"),
    )
    min_ids = doc_keys.groupBy("text_key").agg(F.min("doc_id").alias("first_id"))
    return doc_keys, with_component_id(nodes.join(min_ids, "text_key"))


def _build_prefixed_sets(blocks: TextBlocks, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text. Texts that cannot match any other have empty `prefix` and `shingles`.

    `centrality` is the frequency of a text's rarest shingle, which is highest for the source of many near-duplicates.
    Frequencies and prefixes use truncated hashes; a collision only adds a false-positive candidate.
    """
    modulus = np.uint64(blocks.short_keys)

    def count_shingles(table: pa.Table, _: SortedKeyValues) -> SortedKeyValues:
        return SortedKeyValues.of_counts(
            _hash_shingles(get_column_array(table, "text"), similarity.shingle_words)[0]
            % modulus
        )

    def build_block_sets(
        block_id: int, table: pa.Table, corpus_counts: SortedKeyValues
    ) -> pa.Table:
        shingles, offsets = _hash_shingles(
            get_column_array(table, "text"), similarity.shingle_words
        )
        tokens = shingles % modulus
        sizes = np.diff(offsets)
        frequencies = corpus_counts.frequencies(tokens)
        prefix_ends = sizes * (100 - similarity.percent) // 100 + (sizes > 0)
        num_singletons = np.diff(sizes_to_offsets(frequencies == 1)[offsets])
        can_match = num_singletons < prefix_ends

        prefixes = [tokens[:0]]
        centrality = np.zeros_like(sizes)
        for text_index in np.flatnonzero(can_match):
            text_slice = slice(offsets[text_index], offsets[text_index + 1])
            rarest_first = np.lexsort((tokens[text_slice], frequencies[text_slice]))
            prefixes.append(
                tokens[text_slice][
                    rarest_first[num_singletons[text_index] : prefix_ends[text_index]]
                ]
            )
            centrality[text_index] = frequencies[text_slice].min()
        return pa.table(
            {
                "node": (block_id << 32) + np.arange(len(table)),
                "text_key": table["text_key"],
                "size": sizes,
                "centrality": centrality,
                "prefix": to_long_list_array(
                    np.concatenate(prefixes),
                    sizes_to_offsets((prefix_ends - num_singletons) * can_match),
                ),
                "shingles": to_long_list_array(
                    shingles[np.repeat(can_match, sizes)],
                    sizes_to_offsets(sizes * can_match),
                ),
            }
        )

    return blocks.apply(
        build_block_sets,
        _SHINGLE_SETS_SCHEMA,
        blocks.share(count_shingles, np.add, blocks.short_keys),
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text as a flat array, with per-text offsets."""
    words = Words(pc.ascii_lower(texts))
    is_short = (words.counts > 0) & (words.counts < shingle_words)
    sizes = np.maximum(words.counts - shingle_words + 1, is_short)
    offsets = sizes_to_offsets(sizes)
    shingles = np.empty(offsets[-1], np.uint64)
    shingles[np.repeat(~is_short, sizes)] = words.window_hashes(shingle_words)[
        words.window_starts(shingle_words)
    ]
    shingles[offsets[:-1][is_short]] = words.run_hashes(
        words.offsets[:-1][is_short], words.counts[is_short]
    )
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    distinct_indices = find_run_offsets(
        np.repeat(np.arange(len(sizes)), sizes), shingles
    )[:-1]
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _build_postings(groups: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Explode each group into one row per prefix token. `rest` counts the shingles from that token onward."""
    suffix_length = col("size") - expr(f"size * {100 - similarity.percent} div 100") - 1
    exploded = groups.select("*", posexplode("prefix").alias("place", "token"))
    return exploded.withColumn(
        "rest", suffix_length + size("prefix") - col("place")
    ).drop("prefix", "place")


def _candidate_filter(similarity: SimilarityConfig) -> Column:
    """Return the size and positional filter: the position of two sets' first shared token bounds their overlap."""
    return similarity.reached(least("rest_a", "rest_b"), col("size_a"), col("size_b"))


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(
        *(name if name == "token" else f"{name}_{suffix}" for name in df.columns)
    )


def _aggregate_groups(members: DataFrame) -> DataFrame:
    """Return one row per group and component, with the `node` and `centrality` of its most central member."""
    most_central = F.max(struct("centrality", "node")).alias("head")
    return (
        members.groupBy("group", "component", "size", "prefix")
        .agg(most_central)
        .select("*", "head.*")
        .drop("head")
    )


def _filter_to_index_prefix(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the shorter indexing prefix, which must share a token with any similar set of equal or greater size."""
    return postings.filter(similarity.reached(col("rest"), col("size"), col("size")))


def _find_hub_pairs(
    members: DataFrame, similarity: SimilarityConfig, num_hubs: int
) -> DataFrame:
    """For each prefix token, pair its `num_hubs` most central group representatives with those in other components."""
    postings = _build_postings(_aggregate_groups(members).drop("group"), similarity)
    centrality_window = Window.partitionBy("token").orderBy(
        desc("centrality"), expr("-rest / size"), "node"
    )
    hubs = postings.withColumn("place", row_number().over(centrality_window)).filter(
        col("place") <= num_hubs
    )
    pairs = lookup(
        _suffix_columns(postings, "b"), _suffix_columns(hubs, "a"), ["token"]
    )
    endpoints = [
        struct(col(f"node_{side}").alias("node"), col(f"component_{side}").alias("of"))
        for side in "ab"
    ]
    pairs = pairs.filter("component_a != component_b").filter(
        _candidate_filter(similarity)
    )
    ordered_pairs = pairs.select(
        least(*endpoints).alias("a"), greatest(*endpoints).alias("b")
    ).select("a.*", "b.*")
    return ordered_pairs.toDF(
        "node_a", "component_a", "node_b", "component_b"
    ).distinct()


def _max_components_per_token(members: DataFrame, similarity: SimilarityConfig) -> int:
    """Return the maximum number of components indexed under any one token."""
    indexed = (
        _filter_to_index_prefix(_build_postings(members, similarity), similarity)
        .select("token", "component")
        .distinct()
    )
    return indexed.groupBy("token").count().agg(F.max("count")).first()[0] or 0


def _find_candidate_pairs(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return all cross-component member pairs whose groups pass the filters. Side `a` is no larger than side `b`.

    A token's postings are first joined to one summary row per component, which avoids a quadratic
    self-join of the postings within a large component.
    """
    postings = _build_postings(
        _aggregate_groups(members).drop("node", "centrality"), similarity
    )
    indexed = _filter_to_index_prefix(postings, similarity)
    summaries = postings.groupBy("token", "component").agg(
        F.min("size").alias("size"), F.max("rest").alias("rest")
    )
    candidates = (
        _suffix_columns(indexed, "a")
        .join(_suffix_columns(summaries, "b"), "token")
        .filter("component_a != component_b")
    )
    candidates = candidates.filter(_candidate_filter(similarity)).drop(
        "size_b", "rest_b"
    )

    matches = candidates.join(_suffix_columns(postings, "b"), ["token", "component_b"])
    pairs = matches.filter(_candidate_filter(similarity)).filter("size_a <= size_b")
    pairs = pairs.select("group_a", "component_a", "group_b", "component_b").distinct()
    for side in "ab":
        group_members = _suffix_columns(
            members.select("group", "component", "node"), side
        )
        pairs = pairs.join(group_members, [f"group_{side}", f"component_{side}"])
    return pairs.drop("group_a", "group_b")


def _merge_components(
    members: DataFrame,
    pairs: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Verify `pairs` on their full shingle sets, merge matching components and materialize the updated `members`."""
    pairs = materialize(pairs, "pairs")
    if not (num_pairs := pairs.count()):
        return members
    candidate_nodes = broadcast_if_small(
        pairs.select(explode(array("node_a", "node_b")).alias("node")), 2 * num_pairs
    )
    shingles = (
        shingle_sets.join(candidate_nodes, "node", "left_semi")
        .select("node", "shingles")
        .hint("merge")
    )
    for side in "ab":
        pairs = lookup(pairs, _suffix_columns(shingles, side), [f"node_{side}"])
    overlap = size(array_intersect("shingles_a", "shingles_b")).cast("long")
    is_similar = similarity.reached(
        overlap, size("shingles_a").cast("long"), size("shingles_b")
    )
    edges = materialize(
        pairs.filter(is_similar)
        .select("component_a", "component_b")
        .toDF("a", "b")
        .distinct(),
        "links",
    )
    merged = lookup(
        members,
        find_connected_components(edges).toDF("component", "united"),
        ["component"],
    )
    return materialize(
        merged.withColumn("component", coalesce("united", "component")).drop("united"),
        "members",
    )
