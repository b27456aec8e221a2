"""Tests for edit-distance fingerprints, LSH banding, and edit-distance verification."""

import random
from bisect import bisect_left

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from martwright.llm import edit_links, fingerprints
from martwright.llm.components import find_tree_roots
from martwright.llm.fingerprints import edit_fingerprints, find_near_duplicate_classes
from martwright.sources.files import work_folder
from martwright.sources.tables import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_words,
    generate_prose,
    label_connected_components,
)


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng = random.Random(seed)
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(("", "#", "#" + text[pos])) + text[pos + 1 :]
    return text


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_bounded_edit_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(500):
        left, right = (
            "".join(rng.choices("ab😀", k=rng.randrange(12))) for _ in range(2)
        )
        distance = edit_distance(left, right)
        for limit in range(13):
            assert edit_links.edit_distance(left, right, limit) == min(
                distance, limit + 1
            )


@pytest.mark.parametrize("columns", [1, 7, 1024])
def test_banded_myers_distance_is_exact_for_dissimilar_texts(monkeypatch, columns):
    monkeypatch.setattr(edit_links, "_BLOCK_COLUMNS", columns)
    rng = random.Random(columns)
    for _ in range(80):
        left, right = (
            "".join(rng.choices("ab😀", k=rng.randrange(60))) for _ in range(2)
        )
        distance = edit_distance(left, right)
        for limit in (
            0,
            distance // 2,
            max(distance - 1, 0),
            distance,
            distance + 1,
            70,
        ):
            assert edit_links._myers_distance(left, right, limit) == min(
                distance, limit + 1
            )
            assert edit_links.edit_distance(left, right, limit) == min(
                distance, limit + 1
            )


def test_fingerprint_covers_full_text_and_is_independent_of_partitioning(spark):
    long_text = generate_prose(0, 40_000)
    rows = [(n, generate_prose(n, n)) for n in range(1, 90)]
    rows += [(100, long_text), (101, long_text[:-20_000] + "x" * 20_000)]
    single_partition_rows = edit_fingerprints(
        make_documents_df(spark, rows + EDGE_CASE_ROWS, partitions=1)
    ).collect()
    multi_partition_rows = edit_fingerprints(
        make_documents_df(spark, rows + EDGE_CASE_ROWS, partitions=9)
    ).collect()
    assert sorted(single_partition_rows, key=repr) == sorted(
        multi_partition_rows, key=repr
    )
    assert len(single_partition_rows) == len(rows + EDGE_CASE_ROWS)
    fingerprint_by_id = {row.doc_id: row.fingerprint for row in single_partition_rows}
    assert fingerprint_by_id[901] == fingerprint_by_id[902] == b""
    assert (
        fingerprint_by_id[100] != fingerprint_by_id[101]
        and len(fingerprint_by_id[100]) < 600
    )


def test_similarity_decreases_with_edit_count(spark):
    pairs = [
        (k, generate_prose(n, 300), apply_random_edits(generate_prose(n, 300), k, n))
        for k in (0, 2, 30)
        for n in range(40)
    ]
    pairs += [
        (999, generate_prose(n, 300), generate_prose(-n - 50, 300)) for n in range(40)
    ]
    pairs += [(-1, "", ""), (-2, "", "text")]
    fingerprint_cols = [
        fingerprints.fingerprint(col(name)).alias(name) for name in "ab"
    ]
    fingerprints_df = create_local_df(
        spark, pairs, "edits int, a string, b string"
    ).select("edits", *fingerprint_cols)
    avg_similarity = avg(fingerprints.fingerprint_similarity(col("a"), col("b")))
    mean_by_edits = dict(fingerprints_df.groupBy("edits").agg(avg_similarity).collect())
    assert mean_by_edits[0] == mean_by_edits[-1] == 1 and mean_by_edits[-2] == 0
    assert mean_by_edits[2] > 0.9 > mean_by_edits[30] > 0.2 > 0.1 > mean_by_edits[999]


def test_clusters_only_near_duplicate_texts(spark):
    originals = [(n, generate_prose(n, 100 + 5 * n)) for n in range(100)]
    copies = [(1000 + n, apply_random_edits(text, 2, n)) for n, text in originals]
    large_cluster = [
        (2000 + n, apply_random_edits(originals[99][1], 1, n)) for n in range(150)
    ]
    rows = originals + copies + large_cluster + EDGE_CASE_ROWS
    result_rows = find_near_duplicate_classes(make_documents_df(spark, rows)).collect()
    cluster_ids = dict(result_rows)
    assert len(result_rows) == len(rows)
    assert all(
        cluster_ids[n] == n and cluster_ids[1000 + n] in (n, 1000 + n)
        for n, _ in originals
    )
    assert np.mean([cluster_ids[1000 + n] == n for n, _ in originals]) >= 0.9
    assert np.mean([cluster_ids[n] == 99 for n, _ in large_cluster]) >= 0.98
    assert (cluster_ids[902], cluster_ids[903], cluster_ids[None]) == (901, 903, None)


def edit_to_threshold(text: str, seed: int) -> str:
    """Replace, delete and insert words until one more edit would cross the similarity threshold."""
    rng, words = random.Random(seed), text.split()
    edit_ranks = rng.sample(range(len(words)), len(words))
    new_words = generate_words(10_000 + seed, len(words))
    replacements = [
        rng.choice(([new], [], [old, new])) for old, new in zip(words, new_words)
    ]

    def apply_edits(num_edits: int) -> str:
        parts = (
            new if rank < num_edits else [old]
            for old, new, rank in zip(words, replacements, edit_ranks)
        )
        return " ".join(word for part in parts for word in part)

    def exceeds_distance_limit(num_edits: int) -> bool:
        limit = max(len(text), len(apply_edits(num_edits))) // 5
        return edit_links.edit_distance(text, apply_edits(num_edits), limit) > limit

    return apply_edits(
        bisect_left(range(len(words)), True, key=exceeds_distance_limit) - 1
    )


def test_clusters_short_and_long_copies_at_similarity_threshold(spark):
    lengths = [12, 60, 300, 2000]
    originals = [(n, generate_prose(n, lengths[n % 4])) for n in range(240)]
    reworded = [(1000 + n, edit_to_threshold(text, n)) for n, text in originals[:120]]
    prefix_removed = [(1000 + n, text[len(text) // 5 :]) for n, text in originals[120:]]
    docs = make_documents_df(spark, originals + reworded + prefix_removed)
    cluster_ids = dict(find_near_duplicate_classes(docs).collect())
    assert all(
        cluster_ids[n] == n and cluster_ids[1000 + n] in (n, 1000 + n)
        for n, _ in originals
    )
    is_matched = np.reshape(
        [cluster_ids[1000 + n] == n for n, _ in originals], (2, -1, len(lengths))
    )
    assert is_matched.mean(axis=1).min() >= 0.9


def test_members_not_matching_their_pivot_still_link_to_each_other(spark):
    prefix = generate_prose(1, 2000)
    rows = [
        (10 * n + m, prefix + str(n) * 9 + str(m)) for n in range(4) for m in range(3)
    ]
    clusters_df = find_near_duplicate_classes(
        make_documents_df(spark, rows), min_similarity=1 - 2.5 / len(prefix)
    )
    assert dict(clusters_df.collect()) == {n: n // 10 * 10 for n, _ in rows}


def cluster_in_buckets(spark, texts: list[str], bands: list[int]) -> list[int]:
    """Return the smallest index in each text's cluster, with text n in bucket `bands[n]`."""
    members_df = create_local_df(
        spark, [(b, n) for n, b in enumerate(bands)], "band long, key long"
    )
    texts_df = create_local_df(spark, list(enumerate(texts)), "key long, text string")
    with work_folder(spark, "test") as scratch:
        roots = dict(
            edit_links.link_buckets(members_df, texts_df, 0.8, scratch).collect()
        )
    return [roots.get(n, n) for n in range(len(texts))]


def test_pivot_clustering_matches_brute_force(spark):
    rng, texts, bands = random.Random(4), [], []
    for band in range(150):
        variants = ["".join(rng.choices("abcdefgh", k=rng.randint(25, 40)))]
        for _ in range(6):
            variants.append(
                apply_random_edits(
                    rng.choice(variants), rng.randint(1, 11), rng.random()
                )
            )
        texts += rng.sample(variants, len(variants))
        bands += [band] * len(variants)

    def is_linked(i: int, j: int) -> bool:
        limit = max(len(texts[i]), len(texts[j])) // 5
        return bands[i] == bands[j] and edit_distance(texts[i], texts[j]) <= limit

    assert cluster_in_buckets(spark, texts, bands) == label_connected_components(
        len(texts), is_linked
    )


def test_clustering_with_prepass_matches_brute_force_in_overlapping_buckets(spark):
    rng, texts, bands = random.Random(5), [], []
    for group_id in range(40):
        variants = ["".join(rng.choices("abcdefgh", k=rng.randint(25, 40)))]
        for _ in range(6):
            variants.append(
                apply_random_edits(
                    rng.choice(variants), rng.randint(1, 11), rng.random()
                )
            )
        texts += rng.sample(variants, len(variants))
        bands += [
            {4 * group_id + band for band in rng.sample(range(4), 2)} for _ in variants
        ]

    def is_linked(i: int, j: int) -> bool:
        limit = max(len(texts[i]), len(texts[j])) // 5
        return bool(bands[i] & bands[j]) and edit_distance(texts[i], texts[j]) <= limit

    memberships = [
        (band, n) for n, text_bands in enumerate(bands) for band in text_bands
    ]
    members_df = create_local_df(spark, memberships, "band long, key long")
    texts_df = create_local_df(spark, list(enumerate(texts)), "key long, text string")
    with work_folder(spark, "test") as scratch:
        known_roots_df = edit_links.link_to_most_frequent_pivot(
            members_df, texts_df, 0.8, scratch
        )
        roots = dict(
            edit_links.link_buckets(
                members_df, texts_df, 0.8, scratch, known_roots_df
            ).collect()
        )
    assert [roots.get(n, n) for n in range(len(texts))] == label_connected_components(
        len(texts), is_linked
    )


@pytest.fixture
def measurements(monkeypatch) -> list[int]:
    """Record the number of pairs compared in each pivot pass."""
    pair_counts = []
    original_measured = edit_links._measured

    def measured_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_measured(pairs_df, *args)

    monkeypatch.setattr(edit_links, "_measured", measured_spy)
    return pair_counts


def test_two_large_clusters_in_one_bucket_need_linear_comparisons(spark, measurements):
    originals = [generate_prose(n, 100) for n in range(2)]
    texts = [apply_random_edits(originals[n % 2], 3, n) for n in range(600)]
    assert cluster_in_buckets(spark, texts, [0] * 600) == [0, 1] * 300
    # The first pivot resolves its own cluster; the other cluster is then compared with two pivots.
    assert measurements == [600, 2 * 300]


def test_edit_distance_fast_paths_match_reference():
    rng = random.Random(6)
    for n in range(150):
        left = generate_prose(n, 8) * rng.randint(1, 3)
        right = apply_random_edits(left[rng.randrange(15) :], rng.randrange(9), n)
        distance = edit_distance(left, right)
        for limit in {0, max(distance - 1, 0), distance, distance + 9}:
            assert edit_links.is_within_edit_distance(left, right, limit) == (
                distance <= limit
            )
            assert edit_links.is_within_edit_distance(right, left, limit) == (
                distance <= limit
            )
            assert edit_links._ukkonen_distance(left, right, limit) == min(
                distance, limit + 1
            )


def cluster_with_pivot_prepass(spark, texts: list[str], bands: list[int]) -> list[int]:
    """Like `cluster_in_buckets`, but first compare each text with its most frequent pivot."""
    members_df = create_local_df(
        spark, [(b, n) for n, b in enumerate(bands)], "band long, key long"
    )
    texts_df = create_local_df(spark, list(enumerate(texts)), "key long, text string")
    with work_folder(spark, "test") as scratch:
        known_roots_df = edit_links.link_to_most_frequent_pivot(
            members_df, texts_df, 0.8, scratch
        )
        roots = dict(
            edit_links.link_buckets(
                members_df, texts_df, 0.8, scratch, known_roots_df
            ).collect()
        )
    return [roots.get(n, n) for n in range(len(texts))]


def test_small_bucket_of_unrelated_pairs_skips_pivot_passes(spark, measurements):
    texts = [apply_random_edits(generate_prose(n // 2, 50), 2, n) for n in range(40)]
    assert cluster_with_pivot_prepass(spark, texts, [0] * 40) == [
        n // 2 * 2 for n in range(40)
    ]
    assert measurements == []


def test_bucket_with_many_unresolved_pairs_uses_pivot_pass(spark, measurements):
    large_bucket = [
        apply_random_edits(generate_prose(n % 2, 100), 3, n) for n in range(600)
    ]
    small_bucket = [
        generate_prose(5, 50),
        generate_prose(6, 50),
        apply_random_edits(generate_prose(6, 50), 2, 0),
    ]
    cluster_ids = cluster_with_pivot_prepass(
        spark, large_bucket + small_bucket, [0] * 600 + [1] * 3
    )
    assert cluster_ids == [0, 1] * 300 + [600, 601, 601]
    assert measurements == [600]


def test_candidate_pairs_are_not_duplicated_across_buckets(spark, monkeypatch):
    cluster_texts = [apply_random_edits(generate_prose(0, 20), 2, n) for n in range(90)]
    other_texts = [
        apply_random_edits(generate_prose(1 + n // 2, 15 + n // 4), 2, n)
        for n in range(70)
    ]
    memberships = [
        (band, n) for band in range(40) for n in range(160) if n % 40 != band
    ]
    members_df = create_local_df(spark, memberships, "band long, key long")
    texts_df = create_local_df(
        spark, list(enumerate(cluster_texts + other_texts)), "key long, text string"
    )
    known_roots_df = create_local_df(
        spark, [(n, 0) for n in range(1, 90)], "node long, root long"
    )
    join_row_counts = []
    original_join = edit_links.join_lookup

    def join_spy(*args, **kwargs):
        joined_df = original_join(*args, **kwargs)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(edit_links, "join_lookup", join_spy)
    with work_folder(spark, "test") as scratch:
        roots = dict(
            edit_links.link_buckets(
                members_df, texts_df, 0.8, scratch, known_roots_df
            ).collect()
        )
    assert [roots.get(n, n) for n in range(160)] == [0] * 90 + [
        n // 2 * 2 for n in range(90, 160)
    ]
    assert max(join_row_counts) <= 2 * len(memberships)
    lengths = list(map(len, cluster_texts + other_texts))
    length_pairs = [(lengths[i], lengths[j]) for j in range(90, 160) for i in range(j)]
    assert (
        join_row_counts[-1]
        == sum(abs(a - b) <= max(a, b) // 5 for a, b in length_pairs)
        < len(length_pairs)
    )


def test_finds_root_of_every_node_in_deep_trees(spark):
    parents_df = create_local_df(
        spark, [(n, n - 2) for n in range(2, 40)], "node long, parent long"
    )
    with work_folder(spark, "test") as scratch:
        assert dict(find_tree_roots(parents_df, scratch).collect()) == {
            n: n % 2 for n in range(2, 40)
        }


def test_empty_input_returns_no_rows(spark):
    docs = make_documents_df(spark, [])
    assert (
        edit_fingerprints(docs).collect()
        == find_near_duplicate_classes(docs).collect()
        == []
    )
