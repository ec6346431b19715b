from __future__ import annotations

import re
from itertools import product

import pytest

from nightgate.llm import duckdb_sql, queries
from nightgate.llm.url_filter import apply_url_rules, build_url_rules
from tests.llm.corpus import table, with_conflicting_columns
from tests.support.compare import assert_matches_sql, assert_same_rows, get_final_plan

# Synthetic hosts, paths and rules.
HOSTS = [
    "example.org",
    "A.b.EXAMPLE.org",
    "badexample.org",
    "org",
    ".org",
    "example.org:80",
    "É.com",
    "x.net",
    "",
]
PATHS = [
    "",
    "/",
    "/es/",
    "/es",
    "/ES/1",
    "/en/1",
    "/en/12?a=/es/",
    "/en/2#/de/",
    "?/de/",
    "/de/x://y",
]
PATHS.append("/" + "p" * 50_000)
ALLOWLIST = [
    "org/",
    "com/de/x",
    "x.net",
    "b.example.org/e",
    "example.org/es/",
    *(f"x.net/{n}" for n in range(600)),
]
BLOCK = [
    "example.org/es/",
    "example.org/en/1",
    "COM/de/",
    "org/ES/1",
    "com/de/",
    "/no-host",
    "",
]


def by_comparing_with_every_rule(url: str | None) -> tuple:
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = []
    for verdict, rule in [*product(["allow"], ALLOWLIST), *product(["block"], BLOCK)]:
        rule_host = rule.partition("/")[0].lower()
        rule_path = rule[len(rule_host) :]
        if (
            rule_host
            and (host == rule_host or host.endswith(f".{rule_host}"))
            and path.startswith(rule_path)
        ):
            matching_rules.append(
                (len(rule), verdict, len(rule_host), rule_host + rule_path)
            )
    _, verdict, _, rule = max(matching_rules, default=(0, "block", 0, None))
    return url, host, path, rule, verdict


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_verdicts_match_brute_force_despite_hash_prefix_collisions(spark, prefix_bytes):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        *(f"https://{host}{path}" for host, path in product(HOSTS, PATHS)),
    ] * 2
    pages_df = with_conflicting_columns(
        table(spark, "url string", zip(urls)), "host", "verdict", "stem", "best"
    )
    verdicts_df = apply_url_rules(
        pages_df, build_url_rules(spark, ALLOWLIST, BLOCK), "block", prefix_bytes
    )
    assert_same_rows(
        verdicts_df.select("url", "host", "path", "rule", "verdict"),
        map(by_comparing_with_every_rule, urls),
    )
    assert {*verdicts_df.columns} == {*pages_df.columns, "path", "rule"}


def test_invalid_rules_use_default_verdict_and_empty_input_returns_no_rows(spark):
    pages_df = table(spark, "url string", [("http://a.org/",)])
    invalid_rules_df = table(
        spark, "rule string, verdict string", [(None, "block"), ("org/", None)]
    )
    assert_same_rows(
        apply_url_rules(pages_df, invalid_rules_df).select("rule", "verdict"),
        [(None, "allow")],
    )
    assert (
        apply_url_rules(pages_df.limit(0), build_url_rules(spark, ALLOWLIST)).collect()
        == []
    )


def test_query_matches_sql_and_uses_only_equi_joins(spark, corpus_dir):
    verdicts_df = queries.page_verdicts(spark, corpus_dir)
    assert_matches_sql(verdicts_df, duckdb_sql.PAGE_VERDICTS, corpus_dir)
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow|html", get_final_plan(verdicts_df)
    )
