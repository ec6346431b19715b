"""Match URLs against allowlists and blocklists by hash prefix, using only built-in Spark functions.

A rule is a host plus a path prefix. Each URL is expanded into candidate keys that combine its host suffixes
(split at dots) with its path prefixes. Candidates are equi-joined to the rules on a four-byte SHA-256 prefix,
and each match is verified against the full digest. This avoids a cross join between URLs and rules.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    inline,
    left,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    translate,
    unhex,
)
from pyspark.sql.types import StructType

from nightgate.llm.frames import unique_column_name
from nightgate.operators.keyed import broadcast_if_small, lookup
from nightgate.session import create_local_df

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_REGEX = r"://([^/?#]*)([^?#]*)"


def build_url_rules(
    spark: SparkSession, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """A short list of rules such as `example.org/es/` as a table. Long lists can be any table of these columns."""
    rows = [
        {"rule": rule, "verdict": verdict}
        for verdict, rules in ((ALLOW, allow), (BLOCK, block))
        for rule in rules
    ]
    return create_local_df(
        spark, rows, StructType.fromDDL("rule string, verdict string")
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add the `host` and `path` parsed from `url`, the best matching `rule`, and the `verdict` to each row of `pages`.

    The host runs from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased. The path runs from
    there to `?` or `#`. Both are empty if the URL is null or has no `://`. A rule matches its host and all
    subdomains when its path is a prefix of the URL's. The longest rule takes precedence; ties go to block rules,
    then to the longer host. If no rule matches, `rule` is null and the verdict is `default`. Rules without a
    host or a valid verdict are ignored. Duplicate rows are kept, and existing output columns are overwritten.
    """
    index, shapes = _build_rule_index(rules, prefix_bytes)
    host = _ascii_lower(
        coalesce(regexp_extract("url", _HOST_AND_PATH_REGEX, 1), lit(""))
    )
    path = coalesce(regexp_extract("url", _HOST_AND_PATH_REGEX, 2), lit(""))

    # Truncate to the longest host suffix and path prefix any rule uses, then match each distinct stem once.
    max_labels, max_path_length = (max(sizes) for sizes in zip(*shapes))
    host_suffix = substring_index("host", ".", -max_labels)
    path_prefix = left("path", lit(max_path_length))
    stem_col = unique_column_name(pages, "stem")
    best_col = unique_column_name(pages, "best")
    parsed = pages.withColumns({"host": host, "path": path})
    parsed = parsed.withColumn(
        stem_col, struct(host_suffix.alias("host"), path_prefix.alias("path"))
    )

    matches = _match_best_rules(
        parsed.select(col(stem_col).alias("stem")).distinct(),
        index,
        shapes,
        prefix_bytes,
    )
    results = {
        "rule": col(best_col)["rule"],
        "verdict": coalesce(col(best_col)["verdict"], lit(default)),
    }
    return (
        lookup(parsed, matches.toDF(stem_col, best_col), [stem_col])
        .withColumns(results)
        .drop(stem_col, best_col)
    )


def _build_rule_index(
    rules: DataFrame, prefix_bytes: int
) -> tuple[DataFrame, list[tuple[int, int]]]:
    """Return the rules grouped by hash prefix, and their distinct shapes as (host label count, path length)."""
    host = _ascii_lower(substring_index("rule", "/", 1))
    valid = rules.filter(col("verdict").isin(ALLOW, BLOCK) & (host != ""))
    parsed = valid.select(
        host.alias("host"), substr("rule", F.length(host) + 1).alias("path"), "verdict"
    ).distinct()
    shapes = (
        parsed.select(size(split("host", r"\.")), F.length("path")).distinct().collect()
    )

    rule = concat("host", "path")
    precedence = struct(F.length(rule), col("verdict") == BLOCK, F.length("host"))
    entry = struct(
        precedence.alias("precedence"),
        rule.alias("rule"),
        "verdict",
        _sha256(rule).alias("digest"),
    )
    prefix = substring(_sha256(rule), 1, prefix_bytes).alias("prefix")
    index = parsed.groupBy(prefix).agg(collect_list(entry).alias("entries"))
    return broadcast_if_small(index), sorted(map(tuple, shapes)) or [(1, 0)]


def _match_best_rules(
    stems: DataFrame, index: DataFrame, shapes: list[tuple[int, int]], prefix_bytes: int
) -> DataFrame:
    """Return the highest-precedence rule per matched stem. A host or path shorter than a shape is used in full."""
    shapes_sql = ", ".join(
        f"named_struct('labels', {labels}, 'length', {length})"
        for labels, length in shapes
    )
    candidate_key = expr(
        "concat(substring_index(stem.host, '.', -labels), left(stem.path, length))"
    )
    expanded = stems.select("stem", inline(expr(f"array({shapes_sql})")))
    digests = expanded.select("stem", _sha256(candidate_key).alias("own"))
    prefix_matches = digests.join(
        index, substring("own", 1, prefix_bytes) == col("prefix")
    )
    matches = prefix_matches.select(
        "stem", "own", explode("entries").alias("entry")
    ).filter("entry.digest = own")
    return matches.groupBy("stem").agg(F.max("entry").alias("best"))


def _sha256(expression: Column) -> Column:
    return unhex(sha2(expression, 256))


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
