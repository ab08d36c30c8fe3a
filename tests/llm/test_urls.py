"""Tests for URL rule matching against a linear scan, and against reference SQL on edge-case URLs."""

import random

import pytest
from pyspark.sql.functions import lit

from beatcast.llm.jobs import URL_RULES
from beatcast.llm.jobs_sql import URL_VERDICTS
from beatcast.llm.urls import ALLOW, BLOCK, UrlRule, build_trie, apply_url_rules
from tests.comparing import assert_tables_equal
from tests.llm.corpus import CONFLICTING_COLUMNS, run_sql

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "https://example.org",
    "https://example.org?x=/es/",
    "HTTP://WWW.Example.ORG/es/#/en/1",
    "https://example.org/ES/",
    "https://example.org/es",
    "https://example.org/en/123/more",
    "https://example.org/en/123/more",
    "https://notexample.org/es/",
    "https://example.org.net/es/",
    "https://user@ÉXAMPLE.com:80/de/",
    "https://com/de/\nhttp://org/",
    "https://" + "a." * 20_000 + "com/fr" + "/b" * 20_000,
]


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def test_trie_lookup_matches_linear_scan(spark):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, rng.choice(["", "/", "/"]) and "/" + "".join(
            rng.choices("xy/", k=rng.randint(0, 4))
        )

    rules = [
        UrlRule(rng.choice([ALLOW, BLOCK]), *generate_host_and_path())
        for _ in range(80)
    ]
    pages_df = pages(
        spark, ["http://" + "".join(generate_host_and_path()) for _ in range(1000)]
    )
    for row in apply_url_rules(pages_df, rules, default=BLOCK).collect():
        host_rules = (
            rule for rule in rules if f".{row.host}".endswith(f".{rule.host}")
        )
        matching_rules = [rule for rule in host_rules if row.path.startswith(rule.path)]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
            default=None,
        )
        assert (row.rule, row.verdict) == (
            (best_rule.host + best_rule.path, best_rule.verdict)
            if best_rule
            else (None, BLOCK)
        )


@pytest.mark.parametrize("urls", [EDGE_CASE_URLS, []], ids=["odd", "empty"])
def test_edge_case_verdicts_match_reference_sql(spark, urls):
    pages_df = pages(spark, urls)
    verdicts_df = apply_url_rules(
        pages_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit(1))), URL_RULES
    )
    assert_tables_equal(
        verdicts_df.select("page_id", "host", "path", "rule", "verdict"),
        run_sql(URL_VERDICTS, pages=pages_df),
    )


@pytest.mark.parametrize(
    "rules",
    [
        URL_RULES,
        [UrlRule("maybe", "org")],
        [UrlRule(ALLOW, "org", "es")],
        [UrlRule(ALLOW, "")],
    ],
)
def test_rejects_too_many_or_malformed_rules(rules):
    with pytest.raises(ValueError):
        build_trie(rules, max_rules=4)
