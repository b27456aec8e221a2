"""Tests for the licence classifier on synthetic paragraphs held out from its training data."""

import pytest

from martwright.llm import licence_notices
from martwright.llm.licence_scan import find_licences, fit_licence_model
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_native_projection,
    make_documents_df,
    generate_prose,
)

LICENCE_NOTICES = {
    "Our code is released under the MIT license, see the file COPYING.": "mit",
    'Licensed under the Apache License, Version 2.0 (the "License");': "apache",
    "// SPDX-License-Identifier: GPL-2.0-only": "gpl",
    "This work is licensed under the GNU General Public License, version 3.": "gpl",
    "The parser is distributed under the terms of the GNU Lesser\nGeneral Public License.": "lgpl",
    "The server is licensed under the GNU Affero General Public License v3.": "agpl",
    "Photos on this blog are licensed under CC BY-SA 4.0 unless noted.": "cc-by-sa",
    "The data set is licensed under CC BY-NC 4.0.": "cc-by-nc",
    "The figure is licensed under CC BY 4.0.": "cc-by",
    "© 2019 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "Widget is released under the BSD 3-Clause License.": "bsd",
    "These fonts are licensed under the Mozilla Public License.": "mpl",
    "All tables are released under the CC0 1.0 Universal waiver.": "public-domain",
}
TEXTS_WITHOUT_NOTICES = (
    "He studied at MIT and lost his license to fly.",
    "Apache tribes kept their rights to the reserved land.",
    "The general was released under public pressure.",
    "Wir fahren mit dem Auto mit.",
)


@pytest.fixture(scope="module")
def model(spark):
    return fit_licence_model(
        licence_notices.generate_example_paragraphs(spark), licence_notices.templates()
    )


def test_classifies_held_out_notices_without_false_positives(spark, model):
    lines = [*LICENCE_NOTICES, *TEXTS_WITHOUT_NOTICES]
    rows = [
        (n, f"{generate_prose(n, 44)}\n\n{line}\n\n{generate_prose(-n, 22)}")
        for n, line in enumerate(lines)
    ]
    result_df = find_licences(make_documents_df(spark, rows), model)
    assert_native_projection(result_df)
    actual = {lines[row.doc_id]: row.licences for row in result_df.collect()}
    assert actual == {
        line: [LICENCE_NOTICES[line]] if line in LICENCE_NOTICES else []
        for line in lines
    }


def test_prediction_without_notice_wording_is_not_confirmed(spark, model):
    text = "Version 2.0 Apache: a License Apache fans discuss."
    (row,) = find_licences(
        make_documents_df(spark, [(1, text)]), model, min_probability=0
    ).collect()
    assert [(n.family, n.confirmed) for n in row.notices] == [("apache", False)]
    assert row.licences == []


def test_handles_edge_cases_and_notices_at_end_of_long_text(spark, model):
    long_text = (
        f"{generate_prose(0, 33)}\n" * 3000
        + "All rights reserved.\nReleased under the MIT License."
    )
    result_df = find_licences(
        make_documents_df(spark, [(1, long_text), *EDGE_CASE_ROWS]), model
    )
    summary_df = result_df.selectExpr(
        "doc_id", "array_join(licences, ',')", "array_max(notices.paragraph)"
    )
    assert_rows(
        summary_df,
        [(1, "mit,proprietary", 3001), *((n, "", None) for n, _ in EDGE_CASE_ROWS)],
    )


def test_empty_input_returns_no_rows(spark, model):
    assert find_licences(make_documents_df(spark, []), model).collect() == []
