"""Test greedy string tiling against a brute-force reference, and the leak detection built on it."""

import random
import re

import numpy as np
import pytest

from martwright.llm import decontamination
from martwright.llm.decontamination import find_leaks, greedy_string_tiling
from martwright.llm.words import mix64
from martwright.sources.tables import create_local_df
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_words

BENCHMARK_ITEM = generate_words(1, 40)


def reference_tiles(item: list, text: list, min_match: int) -> list[tuple]:
    item, text, tiles = list(item), list(text), []

    def get_match_length(i: int, j: int) -> int:
        pairs = list(zip(item[i:], text[j:]))
        return next(
            (n for n, (a, b) in enumerate(pairs) if a is None or a != b), len(pairs)
        )

    while True:
        match_starts = (
            (i, j) for i, a in enumerate(item) for j, b in enumerate(text) if a == b
        )
        neg_length, i, j = min(
            ((-get_match_length(i, j), i, j) for i, j in match_starts),
            default=(0, 0, 0),
        )
        if -neg_length < min_match:
            return tiles
        tiles.append((i, j, -neg_length))
        item[i : i - neg_length] = text[j : j - neg_length] = [None] * -neg_length


def make_benchmark_df(spark, items: list[tuple]):
    return create_local_df(spark, items, "item_id long, text string")


@pytest.mark.parametrize("min_match", [1, 3, 20])
def test_tiling_matches_reference_implementation(min_match):
    rng = random.Random(min_match)
    for _ in range(60):
        item = rng.choices(range(1, rng.randint(2, 6)), k=rng.randint(0, 50))
        spans = [sorted(rng.choices(range(51), k=2)) for _ in range(3)]
        text = [token for start, end in spans for token in (*item[start:end], 3)]
        hashes = [mix64(np.array(tokens, np.uint64)) for tokens in (item, text)]
        assert greedy_string_tiling(*hashes, min_match) == reference_tiles(
            item, text, min_match
        )


def test_detects_verbatim_reordered_and_edited_items(spark):
    filler = " ".join(generate_words(2, 60_000))
    reordered = [
        " ".join(BENCHMARK_ITEM[start : start + 8]) for start in (24, 0, 32, 16, 8)
    ]
    leaked = [
        (1, f"😀 {' '.join(BENCHMARK_ITEM)} tail"),
        (2, " and then ".join(reordered).upper()),
        (
            3,
            ", ".join(
                "other" if n % 9 == 8 else word for n, word in enumerate(BENCHMARK_ITEM)
            ),
        ),
        (4, f"{filler} {' '.join(BENCHMARK_ITEM)}"),
        (None, " ".join(BENCHMARK_ITEM)),
        *[(904, " ".join(BENCHMARK_ITEM))] * 2,
    ]
    clean = [
        (5, filler),
        (6, " ".join(BENCHMARK_ITEM[:10] * 9)),
        (7, " ".join(sorted(BENCHMARK_ITEM))),
        *EDGE_CASE_ROWS,
    ]
    docs = make_documents_df(spark, leaked + clean)
    items = [
        (1, " ".join(BENCHMARK_ITEM)),
        (1, " ".join(BENCHMARK_ITEM)),
        (2, None),
        (3, ""),
        (4, "the same row"),
    ]
    leaks = find_leaks(docs, make_benchmark_df(spark, items))

    ((tile,),) = leaks.filter("row.doc_id = 1").select("tiles").first()
    assert leaked[0][1][tile.start : tile.end] == " ".join(BENCHMARK_ITEM)
    report = decontamination.summarise_contamination(docs, leaks).selectExpr(
        "doc_id", "size(item_ids)"
    )
    assert_rows(
        report,
        [(doc_id, 1) for doc_id, _ in leaked] + [(doc_id, 0) for doc_id, _ in clean],
    )
    assert_rows(
        decontamination.drop_contaminated(docs, leaks),
        make_documents_df(spark, clean).collect(),
    )


@pytest.mark.parametrize(
    "tuning", [{}, {"filter_bits": 64}, {"rare_seed_uses": 1}], ids=str
)
def test_find_leaks_matches_all_pairs_tiling(spark, tuning):
    items = [(n, " ".join(generate_words(n, 12, 4))) for n in range(8)]
    rows = [(n, " ".join(generate_words(n, 30, 4))) for n in range(10, 40)]

    def compute_coverage(item: str, text: str) -> float:
        tiles = reference_tiles(*(re.findall(r"\w+", side) for side in (item, text)), 3)
        return sum(length for _, _, length in tiles) / 12

    pairs = [
        (doc_id, item_id, compute_coverage(item, text))
        for doc_id, text in rows
        for item_id, item in items
    ]
    leaks = find_leaks(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        3,
        0.5,
        **tuning,
    )
    expected = [pair for pair in pairs if pair[2] >= 0.5]
    assert_rows(leaks.select("row.doc_id", "item_id", "coverage"), expected)


@pytest.mark.parametrize("shared, joined", [(8, range(8, 17)), (9, range(17))])
def test_boilerplate_seeds_are_joined_only_if_they_can_reach_min_coverage(
    spark, shared, joined
):
    """17 seeds span 20 tokens. The first 8 cover 11 tokens; the first 9 reach the threshold of 12."""
    rows = [
        (n, [pos if pos < shared else 100 * n + pos for pos in range(17)])
        for n in range(30)
    ]
    items = create_local_df(spark, rows, "item long, seeds array<long>")
    seeds = decontamination.select_signature_seeds(items, 4, 0.6, 8).filter("item = 0")
    skipped_tokens = 0 if 0 in joined else 11
    assert_rows(seeds, [(0, 20, skipped_tokens, seed, 1) for seed in joined])


def test_boilerplate_counts_towards_coverage(spark):
    boilerplate = generate_words(3, 11)
    items = [(n, " ".join(boilerplate + generate_words(100 + n, 9))) for n in range(30)]
    rows = [
        (1, " ".join(boilerplate)),
        (2, " ".join(generate_words(107, 9)[-4:] + boilerplate)),
    ]
    leaks = find_leaks(make_documents_df(spark, rows), make_benchmark_df(spark, items))
    assert_rows(leaks.select("row.doc_id", "item_id", "coverage"), [(2, 7, 0.75)])


@pytest.mark.parametrize(
    "rows, items", [([], [(1, " ".join(BENCHMARK_ITEM))]), (EDGE_CASE_ROWS, [])]
)
def test_empty_corpus_or_benchmark_returns_no_leaks(spark, rows, items):
    assert (
        find_leaks(
            make_documents_df(spark, rows), make_benchmark_df(spark, items)
        ).collect()
        == []
    )
