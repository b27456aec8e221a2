"""Group near-duplicate documents by the Hamming distance of their 64-bit SimHash fingerprints.

By the pigeonhole principle, two fingerprints within distance `radius` agree on at least one of any
`radius + 1` disjoint sets of bits, so they share a bucket. Oversized buckets are split the same
way on their remaining bits, without losing any matches. Within a bucket, distances are computed
64 at a time using bit slicing.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    map_from_entries,
    row_number,
    struct,
)

from martwright.llm.components import connected_components
from martwright.llm.corpus import row_key, unique_column_name, stored, text_or_empty
from martwright.llm.spans import nested_literal
from martwright.sources.files import Location, work_folder

SHINGLE_WORDS = 3
RADIUS = 2
MAX_BUCKET = 4096
_HASH_SEED = 42
_BITS = _LANES = 64
_SHINGLE_BATCH_SIZE = 1 << 16
_ALL_ONES = np.uint64(2**64 - 1)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id`, the connected component's smallest id.

    Returns one row per input row, including duplicates, and ignores other columns. Null and empty
    texts have fingerprint 0 and are matched like any other; long texts are not truncated. Rows
    with a null id are matched too, but `component_id` is null only if no member has an id.
    `max_bucket` limits the work per task and does not affect the result.
    """
    fingerprints, groups = _fingerprint_and_group(
        docs, shingle_words, radius, max_bucket
    )
    return fingerprints.join(groups, "fingerprint").select(
        "row.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, with all its columns.

    Null ids sort last, and ties are broken by the text hash. Among rows with the same id and
    text, an arbitrary one is kept.
    """
    _, groups = _fingerprint_and_group(docs, shingle_words, radius, MAX_BUCKET)
    key_col = unique_column_name(docs, "row")
    row_num_col = unique_column_name(docs, "copy")
    canonical_keys = groups.filter("is_root").select(col("first").alias(key_col))
    # Cast the join keys to exactly the same type so the join reuses the window's shuffle.
    numbered = docs.withColumn(
        key_col, row_key().cast(canonical_keys.schema[key_col].dataType)
    ).withColumn(
        row_num_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return (
        numbered.filter(col(row_num_col) == 1)
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col, row_num_col)
    )


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of a text as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Only A-Z are
    lowercased, and words are split on ASCII whitespace. A text with fewer than `shingle_words`
    words is treated as a single shingle.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = [_fingerprint(text.as_py(), shingle_words) for text in texts]
        return pa.array(fingerprints, pa.int64())

    return compute_fingerprints(text.cast("binary"))


def find_hamming_links(
    fingerprints: DataFrame,
    scratch_dir: Location,
    radius: int = RADIUS,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Return edges (`a`, `b`) that connect distinct near-duplicate fingerprints.

    The edges form the same connected components as all pairs within `radius` would, but each
    bucket emits at most one edge per member.
    """
    if not 0 <= radius < _BITS or max_bucket < 2**radius:
        raise ValueError(
            "the radius must be from 0 to 63, and a bucket must hold 2 ** radius"
        )
    bucket_key = ["mask", "bits"]
    pending, masks, finalized = (
        fingerprints.withColumn("mask", lit(0).cast("long")),
        {0},
        [],
    )
    while masks:
        refined_masks = [
            {"mask": mask, "parts": _refine_mask(mask, radius)}
            for mask in sorted(masks)
        ]
        mask_lookup = map_from_entries(
            nested_literal(refined_masks, "array<struct<mask:long,parts:array<long>>>")
        )
        members = pending.select(
            "fingerprint", explode(mask_lookup[col("mask")]).alias("mask")
        )
        members = members.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))
        if finalized:
            members = stored(members.distinct(), "members", scratch_dir)
        bucket_sizes = members.groupBy(bucket_key).count()
        oversized = stored(
            bucket_sizes.filter(col("count") > max_bucket), "large", scratch_dir
        )
        finalized.append(members.join(oversized, bucket_key, "left_anti"))
        pending = members.join(oversized, bucket_key, "left_semi")
        masks = set(oversized.agg(collect_set("mask")).first()[0])
    members = reduce(DataFrame.unionByName, finalized).repartition(*bucket_key)
    return members.sortWithinPartitions(*bucket_key, "fingerprint").mapInArrow(
        lambda batches: _link_buckets(batches, radius), "a long, b long"
    )


def find_pairs_within_radius(
    values: np.ndarray, bucket_starts: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield index pairs (i, j) with `bucket_starts[i] <= j < i` and Hamming distance <= `radius`.

    Values are bit-sliced in blocks of 64: plane b of a block holds bit b of each value. A probe
    compares one value with one block. Its 64 distances are bit-sliced counters, initialized to
    overflow at `radius + 1`. A probe is pruned once all its lanes have overflowed.
    """
    planes = _bit_planes(values)
    probe, block = _probes(bucket_starts)
    block_start = block * _LANES
    excluded = _low_lane_masks(bucket_starts[probe] - block_start) | ~_low_lane_masks(
        probe - block_start
    )
    counter_width = radius.bit_length()
    initial = 2**counter_width - 1 - radius
    counters = [
        np.full(len(probe), _ALL_ONES * (initial >> i & 1))
        for i in range(counter_width)
    ]
    for bit, plane in enumerate(planes):
        carry = plane[block] ^ (
            ((values[probe] >> np.uint64(bit)) & np.uint64(1)) * _ALL_ONES
        )
        for i, counter_bit in enumerate(counters):
            counters[i], carry = counter_bit ^ carry, counter_bit & carry
        excluded |= carry
        active = excluded != _ALL_ONES
        probe, block, excluded, *counters = (
            a[active] for a in (probe, block, excluded, *counters)
        )
        if not len(probe):
            return
    for lane in range(_LANES):
        is_match = (excluded >> np.uint64(lane)) & np.uint64(1) == 0
        yield np.stack([probe[is_match], block[is_match] * _LANES + lane])


def _fingerprint_and_group(
    docs: DataFrame, shingle_words: int, radius: int, max_bucket: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and the canonical row key of each fingerprint's group."""
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints = stored(docs.select(row_key().alias("row"), fingerprint), "simhash")
    sort_key = struct(isnull("row.doc_id").alias("unnamed"), "row")
    with work_folder(docs.sparkSession, "simhash-links") as scratch_dir:
        vertices = fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("rank")
        )
        vertices = stored(vertices, "distinct", scratch_dir)
        edges = find_hamming_links(
            vertices.select("fingerprint"), scratch_dir, radius, max_bucket
        )
        roots = connected_components(edges, scratch_dir).toDF("fingerprint", "root")
        components = vertices.join(roots, "fingerprint", "left")
        components = components.withColumn("root", coalesce("root", "fingerprint"))
        canonical_keys = components.groupBy("root").agg(
            F.min("rank")["row"].alias("first")
        )
        groups = components.join(
            stored(canonical_keys, "firsts", scratch_dir), "root"
        ).select(
            "fingerprint", "first", (col("root") == col("fingerprint")).alias("is_root")
        )
        return fingerprints, stored(groups, "simhash-groups")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, _BITS)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Split the unset bits of `mask` into `radius + 1` bands and return `mask` extended by each."""
    bit_values = [1 << bit for bit in range(_BITS - 1)] + [-(1 << (_BITS - 1))]
    unset_bits = [bit_value for bit_value in bit_values if not mask & bit_value]
    return [mask + sum(unset_bits[band :: radius + 1]) for band in range(radius + 1)]


def _link_buckets(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for values, bucket_starts in _rebatch_by_bucket(batches):
        roots = np.arange(len(values))
        for pairs in find_pairs_within_radius(
            values.view(np.uint64), bucket_starts, radius
        ):
            roots = _union_sets(roots, pairs)
        non_root = values != values[roots]
        yield pa.record_batch({"a": values[non_root], "b": values[roots[non_root]]})


def _rebatch_by_bucket(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Align sorted batches to bucket boundaries, yielding fingerprints and their bucket offsets."""
    buffered = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [buffered, [batch[c].to_numpy() for c in ("mask", "bits", "fingerprint")]]
        )
        is_bucket_start = np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0))
        bucket_starts = np.maximum.accumulate(
            np.arange(len(is_bucket_start)) * is_bucket_start
        )
        yield rows[2, : bucket_starts[-1]], bucket_starts[: bucket_starts[-1]]
        buffered = rows[:, bucket_starts[-1] :]
    yield buffered[2], np.zeros(buffered.shape[1], np.int64)


def _bit_planes(values: np.ndarray) -> np.ndarray:
    """Transpose each block of 64 values. Entry [b, k] holds bit b of every value in block k."""
    padded = np.pad(values, (0, -len(values) % _LANES))
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, _BITS)
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        np.uint64
    )


def _probes(bucket_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pair each value's index with every block that contains an earlier member of its bucket."""
    indices = np.arange(len(bucket_starts))
    counts = np.where(
        bucket_starts < indices,
        (indices - 1) // _LANES - bucket_starts // _LANES + 1,
        0,
    )
    probe = np.repeat(indices, counts)
    block_offset = np.arange(len(probe)) - np.repeat(np.cumsum(counts) - counts, counts)
    return probe, bucket_starts[probe] // _LANES + block_offset


def _low_lane_masks(counts: np.ndarray) -> np.ndarray:
    masks = np.array([2**count - 1 for count in range(_LANES + 1)], np.uint64)
    return masks[np.clip(counts, 0, _LANES)]


def _union_sets(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Merge the sets connected by `pairs` (union-find). Each set's root is its smallest member."""
    while ((pair_roots := roots[pairs])[0] != pair_roots[1]).any():
        np.minimum.at(roots, pair_roots.max(axis=0), pair_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
