"""Tests for the URL filter against a brute-force scan of all rules."""

import random
import re

import pytest
from pyspark.sql.functions import col

from martwright.llm.queries import URL_RULES
from martwright.llm.url_filter import classify_urls, create_rule_table
from tests.comparison import assert_rows
from tests.llm.corpora import make_documents_df

EDGE_CASE_URLS = [
    (1, None),
    (2, ""),
    (3, "example.com/en/"),
    (4, "http://example.com"),
    (5, "HTTP://WWW.Example.COM/en/?q=http://a.net/es/"),
    (6, "http://notexample.com/en/#x"),
    (7, "http://example.com:8080/en/"),
    (8, "http://É.example.net/fr/\n/x"),
    (9, "://.com//"),
    (10, "http://" + "a." * 20_000 + "net/es/" + "b/" * 20_000),
    (None, "http://a.net/es/1"),
    (11, "http://a.net/es/1"),
    (11, "http://a.net/es/1"),
]


def reference_url_decision(url: str | None, rules: list[tuple], default: str) -> tuple:
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (
            len(domain + path_prefix),
            action == "block",
            len(domain),
            domain + path_prefix,
            action,
        )
        for action, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return host, path, *(max(matching_rules)[3:] if matching_rules else (None, default))


def assert_url_decisions(spark, pages, rules, default="allow", **options):
    pages_df = make_documents_df(spark, pages).withColumns(
        {"page_id": col("doc_id"), "url": col("text")}
    )
    result_df = classify_urls(
        pages_df, create_rule_table(spark, rules), default, **options
    )
    assert_rows(
        result_df,
        [
            (page_id, *reference_url_decision(url, rules, default))
            for page_id, url in pages
        ],
    )


def test_handles_edge_case_urls(spark):
    assert_url_decisions(spark, EDGE_CASE_URLS, URL_RULES)


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_many_rules_with_ties_and_colliding_prefixes(spark, prefix_bytes):
    rng = random.Random(3)

    def generate_host(max_labels: int) -> str:
        return ".".join(rng.choices(("a", "b", "ab"), k=rng.randint(1, max_labels)))

    def generate_path(max_chars: int) -> str:
        return "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_chars)))

    rules = [
        (rng.choice(("allow", "block")), generate_host(3), generate_path(4)[:-1])
        for _ in range(150)
    ]
    pages = [(n, f"https://{generate_host(4)}{generate_path(6)}") for n in range(500)]
    assert_url_decisions(spark, pages, rules, prefix_bytes=prefix_bytes)


def test_handles_empty_rules_or_pages(spark):
    assert_url_decisions(spark, EDGE_CASE_URLS, [], default="block")
    assert_url_decisions(spark, [], URL_RULES)
