"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from martwright.llm.personal_data import (
    find_personal_data,
    fit_span_model,
    redact_personal_data,
)
from martwright.llm.personal_examples import generate_example_texts
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_native_projection,
    make_documents_df,
)

TEXT_FRAGMENTS = (
    "a.b @ x.org - + _ . 1.2 .255 .256 .007 4111 1111 0000 +49 (30) 😀 é".split()
    + [" "]
)


def is_luhn_valid(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
    ) % 10 == 0


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 12 <= len(extract_digits(v)) <= 19
        and is_luhn_valid(extract_digits(v)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= len(extract_digits(v)) <= 15),
}


def by_rule(text: str) -> list[tuple]:
    findings = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        # Without this guard, the email regex would backtrack for minutes on a very long run of digits.
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(findings)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_example_texts(spark))


def test_rule_based_findings_match_reference_regexes(spark, model):
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(TEXT_FRAGMENTS, k=200))) for n in range(300)
    ] + EDGE_CASE_ROWS
    rows += [
        (400, "😀 a@b.cd_e@f.gh 4111 1111 1111 1111, " * 1500),
        (401, "1-" * 200_000 + "1a"),
    ]
    findings_df = find_personal_data(make_documents_df(spark, rows), model)
    assert_native_projection(findings_df)
    actual = [
        (row.doc_id, *((f.kind, f.start, f.end) for f in row.findings if f.by_rule))
        for row in findings_df.collect()
    ]
    assert Counter(actual) == Counter((n, *by_rule(text or "")) for n, text in rows)
    assert {span[0] for row in actual for span in row[1:]} == set(REFERENCE_RULES)


def test_held_out_precision_and_recall(spark, model):
    examples = generate_example_texts(spark, 1000, seed=99).collect()
    docs = make_documents_df(
        spark, [(n, example.text) for n, example in enumerate(examples)]
    )
    findings_by_id = dict(find_personal_data(docs, model).collect())
    is_flagged = np.array([bool(findings_by_id[n]) for n in range(len(examples))])
    has_pii = np.array([bool(example.personal) for example in examples])
    assert is_flagged[has_pii].mean() >= 0.95 and has_pii[is_flagged].mean() >= 0.95


def test_redaction_depends_on_context(spark, model):
    expected_by_text = {
        "Please phone Kim on 415-555-0132 tonight.": "Please phone Kim on [PII] tonight.",
        "Your order 415-555-0132 has shipped.": "Your order 415-555-0132 has shipped.",
        "Kim was born 12.03.1984 in Bonn.": "Kim was born [PII] in Bonn.",
        "The law took effect on 12.03.1984.": "The law took effect on 12.03.1984.",
        "😀 kim [at] example [dot] org, +49 30 555 0100": "😀 [PII], [PII]",
        "The town has 2500000 people.": "The town has 2500000 people.",
    }
    docs = make_documents_df(spark, [*enumerate(expected_by_text), *EDGE_CASE_ROWS])
    expected_df = make_documents_df(
        spark, [*enumerate(expected_by_text.values()), *EDGE_CASE_ROWS]
    )
    assert_rows(redact_personal_data(docs, model), expected_df.collect())


def test_empty_input_returns_no_rows(spark, model):
    assert find_personal_data(make_documents_df(spark, []), model).collect() == []
