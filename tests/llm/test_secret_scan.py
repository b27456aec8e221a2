"""Tests for secret scanning against a Python regex reference. All credentials are fake."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from martwright.llm import secret_scan, spans
from martwright.llm.secret_scan import ENCODINGS, find_secrets, redact_secrets
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_native_projection,
    make_documents_df,
    generate_prose,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
TEXT_FRAGMENTS = [
    *'token API_KEY ſecret = " AKIA A1B2C3D4 0a1b2c3d 😀 é'.split(),
    " : ",
    " ",
]
NON_SECRET_TOKENS = (
    "AbstractSingletonProxyFactoryBean getElementsByTagNameNS2 usr/local/lib/python3/site-packages "
    "Donaudampfschifffahrtsgesellschaft 2024-annual-report-final-v2 MAX_RETRY_COUNT_PER_HOST_V2 "
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789 A1A1A1A1A1A1A1A1A1A1A1A1A1A1 "
    "com/questions/1234567/how-to-sort-a-list 31415926535897932384626433832795 "
    "TheQuickBrownFoxJumpsOverTheLazyDog x86_64-unknown-linux-gnu"
).split()


def by_rule(text: str) -> list[tuple]:
    findings = [
        (m.start(), 0, "assign", m.end())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) > 5
    ]
    token_rules = ((1, "access", "AKIA[A-Z0-9]+", 20), (2, "hex", "[0-9a-f]+", 24))
    for rank, kind, pattern, min_length in token_rules:
        matches = re.finditer(pattern, text)
        findings += [
            (m.start(), rank, kind, m.end()) for m in matches if len(m[0]) >= min_length
        ]
    return [(kind, start, end) for start, _, kind, end in sorted(findings)]


def test_rule_based_findings_match_reference_regexes(spark):
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(TEXT_FRAGMENTS, k=150))) for n in range(200)
    ] + EDGE_CASE_ROWS
    rows.append((300, "😀 password=hunter22 " * 3000 + "f" * 100_000))
    findings_df = find_secrets(make_documents_df(spark, rows))
    assert_native_projection(findings_df)
    actual = [
        (row.doc_id, *((f.kind, f.start, f.end) for f in row.findings if f.by_rule))
        for row in findings_df.collect()
    ]
    assert Counter(actual) == Counter((n, *by_rule(text or "")) for n, text in rows)


def test_detects_random_keys_but_not_ordinary_tokens(spark):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(ENCODINGS[encoding], k=36))
        for encoding in list(ENCODINGS) * 25
    ]
    tokens = keys + NON_SECRET_TOKENS
    texts = [
        f"{generate_prose(n, 30)} {token} {generate_prose(n, 9)}"
        for n, token in enumerate(tokens)
    ]
    findings_by_id = dict(
        find_secrets(make_documents_df(spark, list(enumerate(texts)))).collect()
    )
    hits = [
        any(texts[n][f.start : f.end] == key for f in findings_by_id[n])
        for n, key in enumerate(keys)
    ]
    assert np.mean(hits) >= 0.95
    assert not [
        f
        for n in range(len(keys), len(texts))
        for f in findings_by_id[n]
        if not f.by_rule
    ]


def test_detects_and_redacts_keys_embedded_in_paths_and_names(spark):
    # All URLs and keys are synthetic.
    templates = [
        ("base62", "😀 example.com/v1/access_key/{} é"),
        ("base62", "example.com/v1/access_key_{}/rotate-now"),
        (
            "base62",
            "example.com/accounts/settings/security/credentials/personal/active/{}",
        ),
        ("base64url", "example.com/v1/access_key/{}/rotate"),
        ("base64", "backups/signing_key_{}-old"),
    ]
    rng = random.Random(3)
    cases = [
        (template, "".join(rng.choices(ENCODINGS[encoding], k=40)))
        for encoding, template in templates * 40
    ]
    texts = [template.format(key) for template, key in cases]
    docs = make_documents_df(spark, list(enumerate(texts)))
    findings_by_id = dict(find_secrets(docs).collect())
    redacted_by_id = dict(redact_secrets(docs).select("doc_id", "text").collect())

    def is_detected_and_redacted(doc_id: int, template: str, key: str) -> bool:
        matched_values = [
            texts[doc_id][f.start : f.end] for f in findings_by_id[doc_id]
        ]
        if key.isalnum():
            return matched_values == [key] and redacted_by_id[
                doc_id
            ] == template.format("[SECRET]")
        # Separators inside and around a key are indistinguishable, so a span may extend beyond the key.
        is_redacted = (
            key[:6] not in redacted_by_id[doc_id]
            and key[-6:] not in redacted_by_id[doc_id]
        )
        return is_redacted and any(key in value for value in matched_values)

    hits = [is_detected_and_redacted(n, *case) for n, case in enumerate(cases)]
    assert np.reshape(hits, (-1, len(templates))).mean(axis=0).min() >= 0.95


def test_randomness_statistics_match_reference_formulas(spark):
    token = "3F9A0C77E1B2D4580AAF61C3"
    stats = spark.range(1).select(secret_scan.randomness_tests(lit(token))).first()[0]
    values = np.array([int(symbol, 16) for symbol in token])
    z_scores = (values - 7.5) / np.arange(16).std()
    n_transitions = np.count_nonzero(np.diff(values > 7))
    n_digits = np.count_nonzero(values < 10)
    n_vowels = token.count("A") + token.count("E")
    observed = np.array([n_digits, n_vowels, 24 - n_digits - n_vowels])
    expected = np.array([15, 3, 6])
    assert stats.encoding == "upper_hex"
    assert stats.runs == pytest.approx((2 * n_transitions - 23) ** 2 / 23)
    assert stats.serial == pytest.approx((z_scores[1:] @ z_scores[:-1]) ** 2 / 23)
    assert stats.cells == pytest.approx(((observed - expected) ** 2 / expected).sum())


def test_benjamini_hochberg_selects_up_to_largest_passing_rank(spark):
    candidates = [{"p_value": p} for p in (0.9, 0.029, 0.028, 0.001, 0.045)]
    candidates_col = spans.nested_literal(candidates, "array<struct<p_value:double>>")
    significant = (
        spark.range(1)
        .select(secret_scan.benjamini_hochberg(candidates_col, 0.05)["p_value"])
        .first()[0]
    )
    assert significant == [0.029, 0.028, 0.001]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    secret = "token=" + "0a1b2c3d" * 4
    rows_with_secrets = [
        (1, f"\ufeff😀 {secret}\ufeff é {secret}"),
        (2, f"{secret} x " * 1000),
    ]
    docs = make_documents_df(spark, rows_with_secrets + EDGE_CASE_ROWS)
    expected_rows = [
        (n, text.replace(secret, "[SECRET]")) for n, text in rows_with_secrets
    ] + EDGE_CASE_ROWS
    redacted_df = redact_secrets(docs)
    assert redacted_df.dtypes == docs.dtypes
    assert_rows(redacted_df, make_documents_df(spark, expected_rows).collect())


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_documents_df(spark, [])).collect() == []
