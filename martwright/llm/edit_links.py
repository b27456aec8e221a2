"""Cluster the texts in each bucket by edit distance, avoiding all-pairs joins on large buckets.

Bucket members are compared with a pivot, and those within the threshold join its component. By the
triangle inequality, a member near the pivot cannot match one far from it, so a single comparison
resolves most members. Only the unresolved ones are compared with further pivots.

Each pivot iteration takes dozens of shuffles. When precomputed components leave a bucket with few
unresolved pairs, it is cheaper to verify them all at once.
"""

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    bool_and,
    ceil,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from martwright.llm.components import (
    merge_components,
    connected_components,
    find_tree_roots,
)
from martwright.llm.corpus import stored
from martwright.llm.words import code_points
from martwright.operators.joins import join_lookup
from martwright.sources.files import Location, work_folder

# Distances are computed up to this multiple of the limit. The margin lets members be pruned.
_DISTANCE_LIMIT_FACTOR = 1.25
_BLOCK_COLUMNS = 1024
# Cap Ukkonen's algorithm at one edit per this many characters, so a failed attempt is cheap.
_CHARS_PER_EDIT = 256
# After a mismatch, greedy alignment resumes where this many characters match again.
_RESYNC_CHARS = 12
# Buckets with more members outside the largest component, or more unresolved pairs, use pivots.
_SMALL_BUCKET_MAX_PIVOTS = 128
_SMALL_BUCKET_MAX_PAIRS = 1 << 17


def link_to_most_frequent_pivot(
    members: DataFrame, texts: DataFrame, min_similarity: float, scratch: Location
) -> DataFrame:
    """Precompute components for `link_buckets` by comparing each text with its most frequent pivot.

    Near-duplicates share many buckets and would otherwise be compared with the pivot of each one.
    """
    pivots = members.groupBy("band").agg(F.min("key").alias("pivot"))
    pivot_pairs = join_lookup(members, pivots, "band").filter(
        col("key") != col("pivot")
    )
    pair_counts = pivot_pairs.groupBy("key", "pivot").count()
    top_pivot = F.max(struct("count", "pivot"))["pivot"].alias("pivot")
    candidates = pair_counts.groupBy("key").agg(top_pivot)
    candidates = candidates.withColumns(
        {"root": col("key"), "pivot_root": col("pivot")}
    )
    # Each text has a single pivot with a smaller key, so these links form a forest.
    return find_tree_roots(
        _verify_class_links(candidates, texts, min_similarity), scratch
    )


def link_buckets(
    members: DataFrame,
    texts: DataFrame,
    min_similarity: float,
    scratch: Location,
    known: DataFrame | None = None,
) -> DataFrame:
    """Return the components (`node`, `root`) that verifying all pairs in each bucket would give.

    `members` has `band` and `key`, and `texts` has the `text` for each key. Two texts are linked if
    their edit distance is at most `1 - min_similarity` times the longer length. Any `known`
    components are extended, and a bucket contained in one of them needs no comparisons.

    A near-duplicate cluster of any size costs one comparison per member. The number of pivots
    doubles with each iteration, so even a bucket of unrelated texts takes few iterations.
    """
    roots = members.select(col("key").alias("node"), col("key").alias("root")).limit(0)
    candidates, num_pivots = members, 1
    if known is not None:
        roots, oversized = _link_small_buckets(
            members, texts, min_similarity, scratch, known
        )
        members = oversized.select("band", "key")
        candidates = oversized.filter("root != largest")
    while not candidates.isEmpty():
        salt = pmod(xxhash64("key"), lit(num_pivots)).alias("lane")
        pivots = (
            candidates.groupBy("band", salt)
            .agg(F.min("key").alias("pivot"))
            .drop("lane")
        )
        # Texts that are resolved in all of their buckets are not needed in later iterations.
        texts = texts.join(members.select("key").distinct(), "key", "left_semi")
        texts = stored(texts, "texts", scratch)
        with work_folder(members.sparkSession, "pivots") as iter_dir:
            pairs = stored(
                join_lookup(members.drop("root"), pivots, "band"), "spokes", iter_dir
            )
            distances = stored(
                _measured(pairs, texts, min_similarity), "measured", iter_dir
            )
            links = distances.filter("linked").select("key", "pivot").union(roots)
            roots = stored(
                connected_components(links.toDF("a", "b"), iter_dir), "roots", scratch
            )
            if distances.filter("not linked").isEmpty():
                break
            members = stored(
                _get_unresolved_members(pairs, distances, roots), "unsettled", scratch
            )
        candidates = stored(_exclude_largest_class(members), "challengers", scratch)
        num_pivots *= 2
    return roots


def edit_distance(text: str, other: str, limit: int) -> int:
    """Return the Levenshtein distance, capped at `limit + 1`."""
    text, other = _strip_common_affixes(text, other)
    cutoff = min(limit, 2 * isqrt(len(text)), len(text) // _CHARS_PER_EDIT)
    edits = _ukkonen_distance(text, other, cutoff)
    return (
        edits
        if edits <= cutoff or cutoff == limit
        else _myers_distance(text, other, limit)
    )


def is_within_edit_distance(text: str, other: str, limit: int) -> bool:
    """Check whether the edit distance is at most `limit`. Any alignment within it is sufficient."""
    if abs(len(text) - len(other)) > limit:
        return False
    text, other = _strip_common_affixes(text, other)
    return (
        _has_greedy_alignment(text, other, limit)
        or edit_distance(text, other, limit) <= limit
    )


def _strip_common_affixes(text: str, other: str) -> tuple[str, str]:
    """Strip the common prefix and suffix, which do not affect the edit distance."""
    prefix_len = _common_prefix_length(text, 0, other, 0)
    suffix_len = _common_prefix_length(
        text[prefix_len:][::-1], 0, other[prefix_len:][::-1], 0
    )
    return (
        text[prefix_len : len(text) - suffix_len],
        other[prefix_len : len(other) - suffix_len],
    )


def _has_greedy_alignment(text: str, other: str, limit: int) -> bool:
    """Check whether `limit` edits can rewrite the gaps between greedily matched substrings."""
    i = j = pos = 0
    while pos + _RESYNC_CHARS <= len(text) and pos - i <= limit:
        match_pos = other.find(
            text[pos : pos + _RESYNC_CHARS], j, j + limit + _RESYNC_CHARS
        )
        if match_pos < 0:
            pos += _RESYNC_CHARS // 2
            continue
        while pos > i and match_pos > j and text[pos - 1] == other[match_pos - 1]:
            pos, match_pos = pos - 1, match_pos - 1
        match_len = _common_prefix_length(text, pos, other, match_pos)
        # A short match far ahead is more likely a repeated phrase than the true alignment.
        if (match_pos - j) - (pos - i) > 2 * match_len:
            pos += match_len
            continue
        limit -= max(pos - i, match_pos - j)
        i = pos + match_len
        j = match_pos + match_len
        pos = pos + match_len
    return max(len(text) - i, len(other) - j) <= limit


def _myers_distance(text: str, other: str, limit: int) -> int:
    """Compute `edit_distance` for dissimilar texts with the bit-parallel algorithm (Myers, 1999).

    Each column of the DP matrix is stored as bit vectors of its +1 and -1 deltas, restricted to the
    band reachable in `limit` edits. Values never decrease along the last cell's diagonal, which
    allows early termination.
    """
    shorter, longer = sorted((text, other), key=len)
    points = code_points(longer)
    length_diff = len(longer) - len(shorter)
    edits = length_diff
    slack = (limit - length_diff) // 2
    v_pos = v_neg = top_score = low = high = 0

    def sum_deltas(rows: int) -> int:
        return (v_pos & (1 << rows) - 1).bit_count() - (
            v_neg & (1 << rows) - 1
        ).bit_count()

    def build_match_mask(character: str) -> int:
        bits = np.packbits(points[low:high] == ord(character), bitorder="little")
        return int.from_bytes(bits.tobytes(), "little")

    for start in range(0, len(shorter), _BLOCK_COLUMNS):
        if edits > limit:
            break
        block = shorter[start : start + _BLOCK_COLUMNS]
        target_row = start + len(block) + length_diff
        dropped = max(start - slack, 0) - low
        added = min(target_row + slack, len(longer)) - high
        v_pos |= ((1 << added) - 1) << (high - low)
        top_score += sum_deltas(dropped) + len(block)
        v_pos, v_neg, low, high = (
            v_pos >> dropped,
            v_neg >> dropped,
            low + dropped,
            high + added,
        )
        band_mask = (1 << (high - low)) - 1
        matches = {c: build_match_mask(c) for c in set(block)}
        for character in block:
            match_or_neg = matches[character] | v_neg
            diag_zero = (((match_or_neg & v_pos) + v_pos) ^ v_pos) | match_or_neg
            h_pos = (v_neg | ((diag_zero | v_pos) ^ band_mask)) << 1 | 1
            v_pos = (
                (v_pos & diag_zero) << 1 | ((h_pos | diag_zero) ^ band_mask)
            ) & band_mask
            v_neg = h_pos & diag_zero & band_mask
        edits = top_score + sum_deltas(target_row - low)
    return min(edits, limit + 1)


def _ukkonen_distance(text: str, other: str, limit: int) -> int:
    """Compute `edit_distance` for similar texts, in time quadratic in the distance.

    For each edit count, extends every diagonal as far as possible (Ukkonen, 1985).
    """
    target = len(other) - len(text)
    if abs(target) > limit:
        return limit + 1
    # Distinct sentinels stop diagonals at the end of a text. Negative diagonals index from the end.
    a = np.append(code_points(text), -1)
    b = np.append(code_points(other), -2)
    furthest = np.full(2 * limit + 3, -1)
    for edits in range(limit + 1):
        slack = limit - edits
        low = max(-edits, target - slack, -len(text))
        high = min(edits, target + slack, len(other))
        diags = np.arange(low, high + 1)
        pos = np.maximum(
            np.maximum(furthest[diags], furthest[diags + 1]) + 1, furthest[diags - 1]
        )
        pos = np.minimum(pos, np.minimum(len(text), len(other) - diags))
        for _ in range(3):
            pos += a[pos] == b[pos + diags]
        for k in np.flatnonzero(a[pos] == b[pos + diags]):
            pos[k] += _common_prefix_length(
                text, int(pos[k]), other, int(pos[k] + diags[k])
            )
        furthest[diags] = pos
        if furthest[target] == len(text):
            return edits
    return limit + 1


def _common_prefix_length(text: str, i: int, other: str, j: int) -> int:
    length, step = 0, 1
    while step:
        chunk = text[i + length : i + length + step]
        if len(chunk) == step and other.startswith(chunk, j + length):
            length, step = length + step, 2 * step
        else:
            step //= 2
    return length


def _measured(spokes: DataFrame, texts: DataFrame, min_similarity: float) -> DataFrame:
    """Compute `edits`, the key's `allowed` edits and `linked` for each (`key`, `pivot`) pair.

    When `exact` is false, `edits` is a lower bound.
    """

    @arrow_udf("long")
    def distance_udf(
        key_texts: pa.Array, pivot_texts: pa.Array, limits: pa.Array
    ) -> pa.Array:
        rows = zip(key_texts, pivot_texts, limits)
        return pa.array(
            [edit_distance(*(v.as_py() for v in row)) for row in rows], pa.int64()
        )

    pairs = spokes.select("key", "pivot").filter(col("key") != col("pivot"))
    pairs = _with_texts(pairs, texts, min_similarity)
    limit = greatest("key_allowed", "pivot_allowed")
    max_distance = ceil(limit * _DISTANCE_LIMIT_FACTOR)
    return pairs.withColumn(
        "edits", distance_udf("key_text", "pivot_text", max_distance)
    ).select(
        "key",
        "pivot",
        "edits",
        col("key_allowed").alias("allowed"),
        (col("edits") <= max_distance).alias("exact"),
        (col("edits") <= limit).alias("linked"),
    )


def _verify_class_links(
    pairs: DataFrame, texts: DataFrame, min_similarity: float
) -> DataFrame:
    """Return `root` and `pivot_root` for component pairs where some `key` matches its `pivot`.

    Once a task has linked two components, it skips their remaining pairs in the same batch.
    """

    @arrow_udf("boolean")
    def is_new_link(*columns: pa.Array) -> pa.Array:
        linked, results = set(), []
        for root, pivot_root, *args in zip(*columns):
            root_pair = root.as_py(), pivot_root.as_py()
            results.append(
                root_pair not in linked
                and is_within_edit_distance(*(v.as_py() for v in args))
            )
            if results[-1]:
                linked.add(root_pair)
        return pa.array(results, pa.bool_())

    limit = greatest("key_allowed", "pivot_allowed")
    is_link = is_new_link.asNondeterministic()(
        "root", "pivot_root", "key_text", "pivot_text", limit
    )
    return (
        _with_texts(pairs, texts, min_similarity)
        .filter(is_link)
        .select("root", "pivot_root")
    )


def _with_texts(pairs: DataFrame, texts: DataFrame, min_similarity: float) -> DataFrame:
    """Deduplicate the pairs and join the text and allowed edits for both `key` and `pivot`."""
    # Pairs are tiny but expensive to process, so Spark must not coalesce small partitions.
    num_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = pairs.repartition(num_partitions, "key", "pivot").distinct()
    allowed = _allowed_edits(F.length("text"), min_similarity)
    for side in ("key", "pivot"):
        lookup = texts.select("key", "text", allowed).toDF(
            side, f"{side}_text", f"{side}_allowed"
        )
        pairs = join_lookup(pairs, lookup, side)
    return pairs


def _allowed_edits(length: Column, min_similarity: float) -> Column:
    return floor((1 - min_similarity) * length + 1e-9)


def _get_unresolved_members(
    spokes: DataFrame, distances: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return `band`, `key` and `root` of members that may match another component in their bucket.

    Pivots are resolved, as are members of a pivot's component that are too far from every member
    outside it.
    """
    pairs = spokes.join(distances, ["key", "pivot"], "left")
    for key_col, root_col in (("key", "root"), ("pivot", "pivot_root")):
        pairs = join_lookup(pairs, roots.toDF(key_col, root_col), key_col, "left")
        pairs = pairs.withColumn(root_col, coalesce(root_col, key_col))
    edits, allowed = col("edits"), col("allowed")
    distance_bounds = (
        pairs.filter("root != pivot_root")
        .groupBy("band", "pivot")
        .agg(F.min(edits).alias("nearest"), F.min(edits - allowed).alias("inmost"))
    )
    may_match = (
        ~col("exact") | (edits + allowed >= col("nearest")) | (edits >= col("inmost"))
    )
    is_unresolved = (col("key") != col("pivot")) & isnotnull("nearest") & may_match
    joined = join_lookup(pairs, distance_bounds, ["band", "pivot"], "left")
    members = joined.groupBy("band", "key", "root").agg(
        bool_and(is_unresolved).alias("is_open")
    )
    return members.filter("is_open").drop("is_open")


def _link_small_buckets(
    members: DataFrame,
    texts: DataFrame,
    min_similarity: float,
    scratch: Location,
    roots: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Verify buckets with few unresolved pairs; return updated `roots` and other buckets' members.

    Members outside the largest component are first compared with one representative of it, so most
    of them need no comparison with the rest of that component.
    """
    unresolved = _get_multi_class_bucket_members(members, roots, scratch)
    candidates = unresolved.filter("root != largest")
    pairs = candidates.selectExpr(
        "key", "root", "leader AS pivot", "largest AS pivot_root"
    )
    roots = merge_components(
        roots, _verify_class_links(pairs, texts, min_similarity), scratch
    )
    unresolved = _get_multi_class_bucket_members(
        unresolved.select("band", "key"), roots, scratch
    )
    lengths = texts.select("key", F.length("text").alias("chars"))
    small_buckets = stored(
        unresolved.filter("has_few_pairs").join(lengths, "key"), "small", scratch
    )
    links = _verify_class_links(
        _generate_candidate_pairs(small_buckets, min_similarity, scratch),
        texts,
        min_similarity,
    )
    return merge_components(roots, links, scratch), unresolved.filter(
        "not has_few_pairs"
    )


def _get_multi_class_bucket_members(
    members: DataFrame, roots: DataFrame, scratch: Location
) -> DataFrame:
    """Return `band`, `key` and `root` for members of buckets that span multiple components.

    Each row also has the bucket's `largest` component, that component's `size` and representative
    (`leader`) in the bucket, and `has_few_pairs`, which flags buckets with few unresolved pairs.
    """
    labelled = join_lookup(members, roots.toDF("key", "root"), "key", "left")
    labelled = stored(
        labelled.withColumn("root", coalesce("root", "key")), "rooted", scratch
    )
    num_pivots = F.sum("count") - F.max("count")
    is_small = (num_pivots <= _SMALL_BUCKET_MAX_PIVOTS) & (
        num_pivots <= _SMALL_BUCKET_MAX_PAIRS / F.sum("count")
    )
    sizes = labelled.groupBy("band", "root").agg(
        expr("count(*) count"), F.min("key").alias("key")
    )
    largest = F.max(struct("count", "root", "key"))
    bucket_stats = sizes.groupBy("band").agg(
        largest["root"].alias("largest"),
        largest["count"].alias("size"),
        largest["key"].alias("leader"),
        is_small.alias("has_few_pairs"),
        (num_pivots > 0).alias("divided"),
    )
    unresolved_buckets = stored(
        bucket_stats.filter("divided").drop("divided"), "divided", scratch
    )
    return stored(
        join_lookup(labelled, unresolved_buckets, "band"), "unsettled", scratch
    )


def _generate_candidate_pairs(
    members: DataFrame, min_similarity: float, scratch: Location
) -> DataFrame:
    """Return `key`, `root`, `pivot` and `pivot_root` for cross-component pairs that share a bucket.

    Similar texts share many buckets, so pairs are not generated per bucket. Instead, each bucket
    encodes the members outside its largest component as a bitmap, and pairs are read from the union
    of each member's bucket bitmaps. Pairs whose length difference (`chars`) alone exceeds the
    allowed edits are skipped.
    """
    pivots = members.filter("root != largest")
    pivot_bits = stored(_assign_pivot_bits(pivots), "seats", scratch)
    bucket_bits = pivots.selectExpr("band", "key AS pivot").join(pivot_bits, "pivot")
    bitmaps = bucket_bits.groupBy("band", "word").agg(bit_or("bit").alias("bits"))
    grouped = join_lookup(members, bitmaps, "band").groupBy(
        "key", "root", "chars", "word"
    )
    bits_if_largest = bit_or(expr("if(root = largest, bits, 0)")).alias("from_inside")
    member_bitmaps = grouped.agg(bit_or("bits").alias("bits"), bits_if_largest)
    # Two pivots appear in each other's bitmaps, so the one with the smaller root emits the pair.
    is_candidate = expr("(if(root < pivot_root, bits, from_inside) & bit) != 0")
    allowed = _allowed_edits(greatest("chars", "pivot_chars"), min_similarity)
    length_filter = F.abs(col("chars") - col("pivot_chars")) <= allowed
    pairs = join_lookup(
        member_bitmaps, pivot_bits, "word", also=is_candidate & length_filter
    )
    return pairs.select("key", "root", "pivot", "pivot_root")


def _assign_pivot_bits(pivots: DataFrame) -> DataFrame:
    """Assign each `pivot` a unique bitmap position, given by `word` and `bit`.

    Pivots compared with the same largest component tend to share buckets, so they share words.
    """
    largest_root = F.max(struct("size", "largest"))["largest"].alias("rival")
    distinct_pivots = pivots.groupBy("key", "root", "chars").agg(largest_root)
    bit_index = row_number().over(Window.partitionBy("rival").orderBy("key")) - 1
    return distinct_pivots.withColumn("seat", bit_index).selectExpr(
        "key AS pivot",
        "root AS pivot_root",
        "chars AS pivot_chars",
        "struct(rival, seat div 64 AS number) AS word",
        "shiftleft(1L, seat % 64) AS bit",
    )


def _exclude_largest_class(members: DataFrame) -> DataFrame:
    """Return the members outside each bucket's largest component.

    Every unresolved pair includes at least one of them. Single-component buckets yield no rows.
    """
    sizes = members.groupBy("band", "root").count()
    largest = sizes.groupBy("band").agg(
        F.max(struct("count", "root"))["root"].alias("largest")
    )
    return join_lookup(members, largest, "band").filter("root != largest")
