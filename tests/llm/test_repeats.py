"""Tests for the sparse suffix array against a brute-force sliding-window index."""

import random
from collections import Counter, defaultdict

import pytest

from martwright.llm.repeats import remove_repeats, find_repeats
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_words


def reference_repeats(rows: list[tuple], window_size: int) -> Counter:
    occurrences_by_window = defaultdict(list)
    for row in sorted(set(rows), key=lambda row: row[0] or -1):
        words = (row[1] or "").split()
        for pos in range(len(words) - window_size + 1):
            occurrences_by_window[tuple(words[pos : pos + window_size])].append(
                (row, pos)
            )
    repeated_positions = defaultdict(set)
    later_positions = defaultdict(set)
    for occurrences in occurrences_by_window.values():
        for rank, (row, pos) in enumerate(occurrences if len(occurrences) > 1 else []):
            repeated_positions[row].update(range(pos, pos + window_size))
            later_positions[row].update(range(pos, pos + window_size) if rank else ())
    return Counter(
        (row[0], frozenset(repeated_positions[row]), frozenset(later_positions[row]))
        for row in rows
    )


def collect_repeats(spark, rows: list[tuple], window_size: int) -> Counter:
    def expand_spans(spans) -> frozenset:
        return frozenset(pos for span in spans for pos in range(span.start, span.end))

    result_rows = find_repeats(make_documents_df(spark, rows), window_size).collect()
    return Counter(
        (r.row.doc_id, expand_spans(r.repeated), expand_spans(r.later))
        for r in result_rows
    )


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_repeats_near_minimum_length_match_reference(spark):
    rng = random.Random(4)
    source_words = generate_words(0, 300)
    rows = [
        (500, "echo " * 400),
        (501, " ".join(generate_words(9, 60_000) + source_words[:50])),
    ]
    for n in range(1, 120):
        start = rng.randrange(240)
        length = rng.choice((30, 49, 50, 51, 60))
        words = (
            generate_words(n, n % 70)
            + source_words[start : start + length]
            + generate_words(-n, 5)
        )
        rows.append((n, " ".join(words)))
    rows += [
        (None, " ".join(source_words[100:170])),
        *[(600, " ".join(generate_words(600, 90)))] * 2,
    ]
    assert collect_repeats(spark, rows + EDGE_CASE_ROWS, 50) == reference_repeats(
        rows + EDGE_CASE_ROWS, 50
    )


def test_finds_non_adjacent_repeats(spark, tiny_batches):
    rows = [(n, " ".join(generate_words(n, 60, 2))) for n in range(1, 50)]
    assert collect_repeats(spark, rows, 13) == reference_repeats(rows, 13)


def test_remove_repeats_keeps_first_occurrence(spark):
    passage = " ".join(generate_words(3, 55))
    rows = [
        (1, f"first {passage}"),
        (2, f"😀 before\n{passage}  after"),
        (3, passage),
        *EDGE_CASE_ROWS,
    ]
    docs = make_documents_df(spark, rows)
    expected_df = make_documents_df(
        spark, [rows[0], (2, "😀 before\nafter"), (3, ""), *EDGE_CASE_ROWS]
    )
    assert_rows(remove_repeats(docs, find_repeats(docs)), expected_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(make_documents_df(spark, [])).collect() == []
