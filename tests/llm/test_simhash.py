"""Tests for SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from martwright.llm import simhash
from martwright.llm.components import connected_components
from martwright.sources.files import work_folder
from martwright.sources.tables import create_local_df
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_words,
    label_connected_components,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    shingles = [words[pos : pos + 3] for pos in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def generate_clustered_values(seed: int, count: int) -> list[int]:
    """Generate three random 64-bit values, then more within five bit flips of an earlier one."""
    rng = random.Random(seed)
    values = [rng.getrandbits(64) for _ in range(3)]
    while len(values) < count:
        bits_to_flip = rng.sample(range(64), rng.randint(1, 5))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in bits_to_flip))
    return sorted(set(values), key=signed)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return cumulative one-word revisions of a long text, unrelated texts, and edge-case rows."""
    words, versions = generate_words(0, 900), []
    for n in range(40):
        words[n * 20] = f"Edit{n}"
        versions.append((100 - n, " ".join(words)))
    unrelated_rows = [(n, " ".join(generate_words(n, n))) for n in range(1, 30)]
    return [
        *versions,
        *unrelated_rows,
        (200, " ".join(generate_words(7, 70_000, 300))),
        *EDGE_CASE_ROWS,
    ]


@pytest.fixture(scope="module")
def expected(rows) -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = label_connected_components(
        len(rows), lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2
    )

    def get_group_id(root: int) -> int | None:
        return min(
            (n for (n, _), r in zip(rows, roots) if r == root and n), default=None
        )

    return [
        (n, signed(fingerprint), get_group_id(root), root)
        for (n, _), fingerprint, root in zip(rows, fingerprints, roots)
    ]


def test_groups_match_brute_force(spark, rows, expected):
    assert_rows(
        simhash.find_near_duplicate_groups(make_documents_df(spark, rows)),
        [e[:3] for e in expected],
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark, rows, expected):
    docs = make_documents_df(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(group_id,) for group_id, _ in {e[2:] for e in expected}],
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_hamming_search_matches_brute_force(radius):
    values = generate_clustered_values(radius, 200) * 2
    bucket_starts = np.where(np.arange(len(values)) < 70, 0, 70)
    pair_batches = simhash.find_pairs_within_radius(
        np.array(values, np.uint64), bucket_starts, radius
    )
    assert {tuple(pair) for pairs in pair_batches for pair in pairs.T} == {
        (i, j)
        for i in range(len(values))
        for j in range(bucket_starts[i], i)
        if (values[i] ^ values[j]).bit_count() <= radius
    }


def test_splitting_oversized_buckets_preserves_links(spark):
    values = generate_clustered_values(5, 400)
    roots = label_connected_components(
        len(values), lambda i, j: (values[i] ^ values[j]).bit_count() <= 2
    )
    fingerprints_df = create_local_df(
        spark, [(signed(value),) for value in values], "fingerprint long"
    )
    with work_folder(spark, "test") as scratch:
        components_df = connected_components(
            simhash.find_hamming_links(fingerprints_df, scratch, max_bucket=4), scratch
        )
        expected_rows = [
            (signed(values[n]), signed(values[r]))
            for n, r in enumerate(roots)
            if n != r
        ]
        assert_rows(components_df, expected_rows)


def test_long_shuffled_chain_resolves_to_single_root(spark):
    nodes = random.Random(0).sample(range(300), 300)
    edges_df = create_local_df(
        spark, [*zip(nodes, nodes[1:]), (500, 500)], "a long, b long"
    )
    with work_folder(spark, "test") as scratch:
        assert_rows(
            connected_components(edges_df, scratch), [(n, 0) for n in range(1, 300)]
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        simhash.find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    )
