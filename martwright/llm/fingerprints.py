"""Embed edit distance into Hamming distance and use the fingerprints to find near-duplicates.

This is the CGK embedding (Chakraborty, Goldenberg and Koucky, 2016). At each step, a random walk
emits the current character, and a random bit for that step and character, shared by all texts,
decides whether it advances. After an insertion or deletion, two walks diverge until they realign,
so their outputs differ in few positions. A fingerprint samples the output of the whole walk at
geometrically increasing intervals, so its size is logarithmic in the text length.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    md5,
    pmod,
    substring,
    unhex,
    xxhash64,
)

from martwright.llm.anchors import anchor_band_keys
from martwright.llm.corpus import stored, text_or_empty
from martwright.llm.edit_links import link_buckets, link_to_most_frequent_pivot
from martwright.llm.words import iter_chunks, code_points, mix64
from martwright.operators.joins import join_lookup, split_by_bloom_filter, union_all
from martwright.sources.files import Location, work_folder

MIN_SIMILARITY = 0.8
WALKS = 2
# Each walk is sampled at every initial step, then this many times per doubling of its length.
SAMPLES = 16
BANDS_PER_WALK = 4
BAND_SAMPLES = 16

_CLASS_SAMPLES = 4
_RANDOM_BIT_STEPS = 1024
# Sentinel emitted once a walk passes the end of its text. Characters map to 1 through 255.
_END_MARKER = 0
_CHUNK_BYTES = 1 << 25
# Below this many active walks, vectorization costs more than it saves.
_FEW_WALKS = 24
# Above this many walks per batch, the working set no longer fits in the CPU cache.
_MANY_WALKS = 1024
# Shuffle the band keys in this many passes to limit peak disk usage.
_BAND_TURNS = 3


def edit_fingerprints(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `n_chars` and the binary `fingerprint` of each document's full text.

    Returns one row per input row, including duplicates and null ids. Other columns are ignored.
    Identical texts have identical fingerprints; a null or empty text has an empty fingerprint.
    """
    n_chars = length(text_or_empty()).cast("long").alias("n_chars")
    return docs.select(
        "doc_id", n_chars, fingerprint(text_or_empty()).alias("fingerprint")
    )


def fingerprint(text: Column) -> Column:
    """Compute a fingerprint with one byte per sampled step and walk, until all walks have ended."""

    @arrow_udf("binary")
    def embed(texts: pa.Array) -> pa.Array:
        fingerprints = [
            fp
            for chunk in iter_chunks(texts, _CHUNK_BYTES)
            for fp in _embed(texts[chunk])
        ]
        return pa.array(fingerprints, pa.binary())

    return embed(text)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate one minus the normalized Hamming distance of two embeddings from their fingerprints.

    Each sample is weighted by the number of steps it represents. Two empty texts have similarity 1.
    """

    @arrow_udf("double")
    def compare(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        fingerprints = left_batch.to_pylist() + right_batch.to_pylist()
        width = max(map(len, fingerprints))
        padded = b"".join(fp.ljust(width, bytes([_END_MARKER])) for fp in fingerprints)
        a, b = np.frombuffer(padded, np.uint8).reshape(2, len(left_batch), width)
        strides = 2.0 ** np.maximum(np.arange(width) // (WALKS * SAMPLES) - 1, 0)
        distance, n_active = (
            np.einsum("ij,j", m, strides) for m in (a != b, a | b != _END_MARKER)
        )
        return pa.array(1 - distance / np.maximum(n_active, 1))

    return compare(left, right)


def find_near_duplicate_classes(
    docs: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return `doc_id` and `class_id`, the smallest id in its connected component of near-duplicates.

    Texts that share a band key are candidates. They are linked if their edit distance is at most
    `1 - min_similarity` times the longer length. Fingerprint bands find texts a few edits apart;
    anchor bands find those with different words or passages, down to `MIN_SIMILARITY`. Both are
    probabilistic and miss pairs with edits in nearly every word. Identical texts always share a class.

    Returns one row per input row, including duplicates. Other columns are ignored. Null text is
    treated as empty. `class_id` is null only if no member of the class has an id.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    texts = texts.withColumn("key", unhex(substring(md5("text"), 1, 24)))
    doc_keys = stored(texts.select("doc_id", "key"), "text-keys")
    with work_folder(docs.sparkSession, "edit-links") as scratch_dir:
        text = col("text")
        bands = concat(
            _band_keys(fingerprint(text)), anchor_band_keys(text, min_similarity)
        )
        bands_df = texts.select("key", bands.alias("bands"))
        with work_folder(docs.sparkSession, "bands") as bands_dir:
            members = _bucket_members(stored(bands_df, "bands", bands_dir), scratch_dir)
        candidate_keys = stored(members.select("key").distinct(), "wanted", scratch_dir)
        prefiltered, _ = split_by_bloom_filter(texts, candidate_keys)
        candidates = prefiltered.join(candidate_keys, "key", "left_semi")
        candidates = stored(
            candidates.select("key", "text").distinct(), "texts", scratch_dir
        )
        pivot_links = link_to_most_frequent_pivot(
            members, candidates, min_similarity, scratch_dir
        )
        roots = link_buckets(
            members, candidates, min_similarity, scratch_dir, pivot_links
        )
        doc_roots = doc_keys.join(roots.toDF("key", "root"), "key", "left")
        doc_roots = doc_roots.select("doc_id", coalesce("root", "key").alias("root"))
        class_ids = doc_roots.groupBy("root").agg(F.min("doc_id").alias("class_id"))
        return stored(
            join_lookup(doc_roots, class_ids, "root").drop("root"), "edit-classes"
        )


def _sampled_steps() -> Iterator[int]:
    """Yield 0, 1, 2, ..., doubling the stride after each block of `SAMPLES` except the first."""
    step = 0
    while True:
        yield step
        step += 1 << max((step // SAMPLES).bit_length() - 1, 0)


def _embed(texts: pa.Array) -> list[bytes]:
    """Fingerprint a batch of texts, vectorizing each walk step across the batch."""
    buffer, offsets = bytearray(), []
    for text in texts:
        offsets.append(len(buffer))
        buffer += ((code_points(text.as_py()) % 255).astype(np.uint8) + 1).tobytes()
        buffer.append(_END_MARKER)
    counters = np.arange(WALKS * _RANDOM_BIT_STEPS * 256, dtype=np.uint64)
    random_bits = (
        (mix64(counters) >> np.uint64(63))
        .astype(np.uint8)
        .reshape(WALKS, _RANDOM_BIT_STEPS, 256)
    )
    random_bits[:, :, _END_MARKER] = 0
    walk_outputs = [_walk(buffer, np.array(offsets), moves) for moves in random_bits]
    samples = np.zeros((len(texts), max(map(len, walk_outputs)), WALKS), np.uint8)
    for walk, output in enumerate(walk_outputs):
        samples[:, : len(output), walk] = np.transpose(output)
    return [row.tobytes().rstrip(bytes([_END_MARKER])) for row in samples]


def _walk(
    buffer: bytearray, positions: np.ndarray, moves: np.ndarray
) -> list[np.ndarray]:
    """Run one walk to the end of every text and return the symbols at the sampled steps."""
    symbols = np.frombuffer(buffer, np.uint8)
    byte_moves = [row.tobytes() for row in moves]
    array_moves = list(moves.astype(np.intp))
    samples = []
    for start, stop in pairwise(_sampled_steps()):
        samples.append(symbols[positions])
        active = np.flatnonzero(samples[-1])
        if not len(active):
            return samples
        if len(active) >= _FEW_WALKS:
            for batch in np.array_split(active, len(active) // _MANY_WALKS + 1):
                cursors = positions[batch]
                for step in range(start, stop):
                    cursors += array_moves[step % _RANDOM_BIT_STEPS].take(
                        symbols.take(cursors)
                    )
                positions[batch] = cursors
            continue
        interval_moves = [
            byte_moves[step % _RANDOM_BIT_STEPS] for step in range(start, stop)
        ]
        for text_index in active:
            cursor = int(positions[text_index])
            for move in interval_moves:
                cursor += move[buffer[cursor]]
            positions[text_index] = cursor


def _band_keys(fingerprints: Column) -> Column:
    """Compute a fingerprint's LSH band keys. Each hashes samples spread across one whole walk.

    The sample positions depend on the fingerprint's size class. A text at the upper boundary of
    its class also gets the keys for the next class, so it can match slightly longer texts.
    """

    def get_sample_indices(size_class: int) -> np.ndarray:
        steps = np.fromiter(_sampled_steps(), np.int64, size_class * _CLASS_SAMPLES + 2)
        bands = np.arange(WALKS * BANDS_PER_WALK)[:, None]
        slots = np.arange(BAND_SAMPLES)
        jitter = mix64((bands * BAND_SAMPLES + slots + 1).astype(np.uint64)) / 2.0**64
        target_steps = (slots + jitter) * steps[-1] / BAND_SAMPLES
        return (
            np.searchsorted(steps, target_steps, "right") - 1
        ) * WALKS + bands % WALKS

    @arrow_udf("array<long>")
    def compute_keys(batch: pa.Array) -> pa.Array:
        index_cache = {}

        def hash_bands(fp: bytes) -> Iterator[int]:
            n_samples = len(fp) // WALKS
            symbols = np.frombuffer(fp + bytes([_END_MARKER]), np.uint8)
            for size_class in {
                n_samples // _CLASS_SAMPLES,
                (n_samples + 1) // _CLASS_SAMPLES,
            }:
                if size_class not in index_cache:
                    index_cache[size_class] = get_sample_indices(size_class)
                for band, samples in enumerate(
                    symbols.take(index_cache[size_class], mode="clip")
                ):
                    yield xxhash.xxh64_intdigest(
                        samples.tobytes(), size_class << 16 | band
                    ) >> 1

        return pa.array(
            [list(hash_bands(fp)) for fp in batch.to_pylist()], pa.list_(pa.int64())
        )

    return compute_keys(fingerprints)


def _bucket_members(bands_df: DataFrame, scratch_dir: Location) -> DataFrame:
    """Return `band` and `key` for each member of a bucket with more than one distinct text."""
    entries = bands_df.select("key", explode("bands").alias("band"))
    key_hash = xxhash64("key")

    def run_pass(pass_index: int) -> DataFrame:
        members = entries.filter(pmod("band", lit(_BAND_TURNS)) == pass_index)
        buckets = members.groupBy("band").agg(
            (F.min(key_hash) != F.max(key_hash)).alias("mixed")
        )
        shared_bands = stored(
            buckets.filter("mixed").select("band"), "mixed", scratch_dir
        )
        return stored(
            members.join(shared_bands, "band", "left_semi").distinct(),
            "members",
            scratch_dir,
        )

    return union_all(map(run_pass, range(_BAND_TURNS)))
