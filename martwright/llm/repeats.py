"""Find exact duplicate passages in the corpus using a sparse suffix array.

1. Each window of `min_words` words is anchored at its minimiser, the n-gram with the smallest
   hash. Identical windows select the same anchor, and adjacent windows usually share one, so
   about one suffix in eighteen is kept.
2. Suffixes whose head (leading n-gram) occurs more than once are range-partitioned and sorted.
   The ranges spread even a single very frequent passage across many tasks to avoid skew.
3. Adjacent suffixes in sort order are compared, and each match is extended left and right.

Two copies of a window can be separated in sort order by a suffix that shares only their right
context, or fall in different batches. Only those are resolved by hash, so no repeat is missed.
Words are split on whitespace and compared by hash; case and punctuation are significant.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    isnull,
    size,
    struct,
    when,
)

from martwright.llm import spans
from martwright.llm.corpus import (
    row_key,
    unique_column_name,
    stored,
    text_or_empty,
    with_text,
)
from martwright.llm.words import (
    WordBatch,
    WordSplitter,
    iter_chunks,
    group_into_lists,
    mix64,
    window_hashes,
)
from martwright.operators.joins import join_lookup
from martwright.sources.files import Location, work_folder

MIN_WORDS = 50
_SUFFIX_BATCH_SIZE = 20_000


def find_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return each row's `row` key, `n_words`, and `repeated` and `later` word spans.

    A word is `repeated` if it is in a window of `min_words` words that also occurs elsewhere, in
    the same or another document. It is `later` if such a window is not the first occurrence,
    ordered by id and then position. Null ids sort first, and the text hash breaks ties.

    Returns one row per input row and ignores other columns. Rows with the same id and text count
    as one document, not as repeats of each other. Null, empty and short texts have no spans.
    """
    if min_words < 3:
        raise ValueError("a passage needs at least three words")
    texts = docs.select(row_key().alias("row"), text_or_empty().alias("text"))
    anchors = texts.select(
        "row", _extract_anchors(col("text"), min_words).alias("found")
    )
    anchors = stored(anchors.select("row", "found.*"), "anchors")
    with work_folder(docs.sparkSession, "suffixes") as scratch_dir:
        suffixes = _extract_suffixes(
            texts.join(_find_shared_anchors(anchors, scratch_dir), "row"), min_words
        )
        compared = stored(
            _compare_neighbours(_sorted(suffixes), min_words), "compared", scratch_dir
        )
        resolved = compared.filter(isnull("window")).drop("window")
        matches = resolved.unionByName(
            _resolve_by_hash(compared.filter("window is not null"), scratch_dir)
        )
        span = struct("start", "end")
        spans_by_row = matches.groupBy("row").agg(
            spans.merge_spans(collect_set(span)).alias("repeated"),
            spans.merge_spans(collect_set(when(col("later"), span))).alias("later"),
        )
        spans_by_row = stored(spans_by_row, "repeats")
    joined = anchors.select("row", "n_words").join(spans_by_row, "row", "left")
    return joined.withColumns(
        {name: coalesce(name, array()) for name in ("repeated", "later")}
    )


def remove_repeats(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """Remove the `later` spans found by `find_repeats`, keeping all rows and columns of `docs`.

    Each span is removed along with its trailing whitespace. Null texts stay null.
    """

    @arrow_udf("string")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        splitter = WordSplitter()

        def remove_spans(text: str | None, word_spans: list[dict] | None) -> str | None:
            if not word_spans:
                return text
            starts = np.append(splitter.split([text]).starts, len(text))
            bounds = [
                0,
                *(
                    starts[span[field]]
                    for span in word_spans
                    for field in ("start", "end")
                ),
                None,
            ]
            return "".join(
                text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            )

        for texts, span_lists in batches:
            yield pa.array(
                map(remove_spans, texts.to_pylist(), span_lists.to_pylist()), texts.type
            )

    join_key = unique_column_name(docs, "row")
    spans_col = unique_column_name(docs, "later")
    removals = (
        repeats.filter(size("later") > 0)
        .select("row", "later")
        .distinct()
        .toDF(join_key, spans_col)
    )
    joined = docs.withColumn(join_key, row_key()).join(
        stored(removals, "cuts"), join_key, "left"
    )
    return with_text(joined, remove_spans_udf("text", spans_col)).drop(
        join_key, spans_col
    )


def _head_word_count(min_words: int) -> int:
    return min_words // 3


def _minimisers(words: WordBatch, min_words: int) -> tuple[np.ndarray, ...]:
    """Return each anchor's position, head hash, and the first and last window that select it."""
    heads = window_hashes(words.hashes, _head_word_count(min_words))
    # Pack the position into the low 32 bits so that ties resolve to the leftmost head.
    min_keys = heads >> np.uint64(32) << np.uint64(32) | np.arange(
        len(heads), dtype=np.uint64
    )
    width = 1
    heads_per_window = min_words - _head_word_count(min_words) + 1
    while width < heads_per_window:
        step = min(width, heads_per_window - width)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        width += step
    windows = words.window_starts(min_words)
    anchors = (min_keys[windows] & np.uint64(0xFFFFFFFF)).view(np.int64)
    is_first = np.diff(anchors, prepend=-1) != 0
    is_last = np.diff(anchors, append=-1) != 0
    return (
        anchors[is_first],
        heads[anchors[is_first]].view(np.int64),
        windows[is_first],
        windows[is_last],
    )


def _extract_anchors(text: Column, min_words: int) -> Column:
    """Return a text's `n_words` and anchor `heads`. A head repeated in it is listed twice."""

    def process_chunk(words: WordBatch) -> pa.Array:
        positions, heads, _, _ = _minimisers(words, min_words)
        text_indices = words.owners[positions]
        heads = heads[np.lexsort((heads, text_indices))]
        keep_mask = np.ones(len(heads), bool)
        keep_mask[2:] = (heads[2:] != heads[:-2]) | (
            text_indices[2:] != text_indices[:-2]
        )
        head_lists = group_into_lists(
            text_indices[keep_mask], len(words.counts), heads[keep_mask]
        )
        return pa.StructArray.from_arrays(
            [words.counts, head_lists], ["n_words", "heads"]
        )

    @arrow_udf("struct<n_words:long,heads:array<long>>")
    def anchors_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        splitter = WordSplitter()
        for texts in batches:
            yield pa.concat_arrays(
                [process_chunk(words) for words in splitter.split_batch(texts)]
            )

    return anchors_udf(text)


def _find_shared_anchors(anchors: DataFrame, scratch_dir: Location) -> DataFrame:
    """Return each document's `heads` that occur more than once in the corpus."""
    heads = anchors.select("row", explode("heads").alias("head"))
    shared_heads = heads.groupBy("head").count().filter("count > 1").select("head")
    heads = heads.join(stored(shared_heads, "shared", scratch_dir), "head", "left_semi")
    return stored(
        heads.groupBy("row").agg(collect_set("head").alias("heads")),
        "heads",
        scratch_dir,
    )


def _extract_suffixes(texts: DataFrame, min_words: int) -> DataFrame:
    """Extract the suffix at each shared anchor, with the context its windows cover on each side.

    `left` and `right` hold a 32-bit hash per word, ordered outwards from the head and zero-padded.
    """
    head_words = _head_word_count(min_words)
    offsets = np.arange(min_words - head_words)

    def process_chunk(
        words: WordBatch, rows: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        anchors = _minimisers(words, min_words)
        shared_indices = np.flatnonzero(
            np.isin(anchors[1], rows["heads"].flatten().to_numpy())
        )
        word_hashes = np.maximum(words.hashes.astype(np.uint32), 1)
        text_indices = words.owners
        for batch_indices in np.array_split(
            shared_indices, len(shared_indices) // _SUFFIX_BATCH_SIZE + 1
        ):
            positions, heads, first_window, last_window = (
                values[batch_indices] for values in anchors
            )
            left_pos = positions[:, None] - 1 - offsets
            right_pos = positions[:, None] + head_words + offsets
            left = word_hashes.take(left_pos, mode="clip") * (
                left_pos >= first_window[:, None]
            )
            right = word_hashes.take(right_pos, mode="clip") * (
                right_pos < last_window[:, None] + min_words
            )
            yield pa.record_batch(
                {
                    "row": rows["row"].take(text_indices[positions]),
                    "position": (
                        positions - words.bounds[text_indices[positions]]
                    ).astype(np.int32),
                    "head": heads,
                    "left": pa.array(
                        [context.tobytes() for context in left], pa.binary()
                    ),
                    "right": pa.array(
                        [context.tobytes() for context in right], pa.binary()
                    ),
                }
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter()
        for batch in batches:
            for rows in iter_chunks(batch["text"]):
                yield from process_chunk(
                    splitter.split(batch["text"][rows].to_pylist()), batch[rows]
                )

    fields = "position int, head long, left binary, right binary"
    return texts.mapInArrow(process_partition, _schema_with_row_key(texts, fields))


def _sorted(suffixes: DataFrame) -> DataFrame:
    """Range-partition by head, salted with a hash to spread hot keys, and sort each partition.

    The partition count is fixed, as equal suffixes compress so well that Spark would coalesce them.
    """
    num_partitions = int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = suffixes.repartitionByRange(
        num_partitions, "head", F.hash("row", "position")
    )
    return partitioned.sortWithinPartitions("head", "right", "left")


def _compare_neighbours(sorted_suffixes: DataFrame, min_words: int) -> DataFrame:
    """Return confirmed repeated or `later` spans, plus unresolved spans with a `window` hash."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _compare_batch(batch, min_words)

    fields = "start int, end int, later boolean, window long"
    return sorted_suffixes.mapInArrow(
        process_partition, _schema_with_row_key(sorted_suffixes, fields)
    )


def _compare_batch(batch: pa.RecordBatch, min_words: int) -> Iterator[pa.RecordBatch]:
    heads = batch["head"].to_numpy()
    positions = batch["position"].to_numpy()
    left, right = (
        np.frombuffer(b"".join(batch[side].to_pylist()), np.uint32).reshape(
            len(batch), -1
        )
        for side in ("left", "right")
    )
    context_size = left.shape[1]
    rank = _corpus_rank(batch)
    left_match = _common_prefix_lengths(left)
    right_match = np.where(heads[1:] == heads[:-1], _common_prefix_lengths(right), -1)
    left_size = np.count_nonzero(left, axis=1)
    right_size = np.count_nonzero(right, axis=1)
    at_batch_boundary = (heads == heads[0]) | (heads == heads[-1])
    multipliers = mix64(np.arange(1, context_size + 2, dtype=np.uint64))

    def build_spans(
        indices, max_before, min_before, is_later=False, hashes=None
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "row": batch["row"].take(indices),
                "start": (positions[indices] - max_before).astype(np.int32),
                "end": (positions[indices] - min_before + min_words).astype(np.int32),
                "later": np.full(len(indices), is_later),
                "window": (
                    pa.nulls(len(indices), pa.int64()) if hashes is None else hashes
                ),
            }
        )

    # Entry [n, i] refers to the window that starts n words before the anchor of suffix i.
    repeated, later = np.zeros((2, context_size + 1, len(batch)), bool)
    for before in range(context_size + 1):
        after = context_size - before
        same_right = right_match >= after
        is_run_start = np.append(True, ~(same_right & (left_match >= before)))
        run_starts = np.flatnonzero(is_run_start)
        run_ids = np.cumsum(is_run_start) - 1
        min_rank = np.minimum.reduceat(rank, run_starts)[run_ids]
        later[before] = rank > min_rank
        repeated[before] = np.maximum.reduceat(rank, run_starts)[run_ids] > min_rank

        may_continue = np.pad(same_right[run_starts[1:] - 1], 1)
        is_unresolved = (
            (may_continue[:-1] | may_continue[1:])[run_ids] | at_batch_boundary
        ) & (rank == min_rank)
        unresolved = np.flatnonzero(
            is_unresolved & (left_size >= before) & (right_size >= after)
        )
        parts = [
            heads[unresolved].view(np.uint64),
            left[unresolved, :before],
            right[unresolved, :after],
        ]
        hashes = (np.column_stack(parts) @ multipliers + np.uint64(before)).view(
            np.int64
        )
        yield build_spans(unresolved, before, before, hashes=hashes)

    # All windows of a suffix contain its head, so their union is one contiguous span.
    for is_later, mask in ((False, repeated & ~later), (True, later)):
        indices = np.flatnonzero(mask.any(axis=0))
        mask = mask[:, indices]
        yield build_spans(
            indices,
            context_size - mask[::-1].argmax(axis=0),
            mask.argmax(axis=0),
            is_later,
        )


def _common_prefix_lengths(contexts: np.ndarray) -> np.ndarray:
    """Return the longest common prefix length, in words, of each pair of adjacent contexts."""
    is_match = (contexts[1:] == contexts[:-1]) & (contexts[1:] != 0)
    return np.logical_and.accumulate(is_match, axis=1).sum(axis=1)


def _corpus_rank(batch: pa.RecordBatch) -> np.ndarray:
    """Dense-rank suffixes by row key and position. Suffixes of duplicate rows share a rank."""
    columns = [*batch["row"].flatten(), batch["position"]]
    keys = np.stack(
        [pc.rank(column, tiebreaker="dense").to_numpy() for column in columns]
    )
    keys[0, columns[0].is_null().to_numpy(zero_copy_only=False)] = 0
    order = np.lexsort(keys[::-1])
    rank = np.empty(len(batch), np.int64)
    rank[order] = np.cumsum(np.append(False, np.diff(keys[:, order]).any(axis=0)))
    return rank


def _resolve_by_hash(unresolved: DataFrame, scratch_dir: Location) -> DataFrame:
    position = struct("row", "start")
    shared_hashes = (
        unresolved.groupBy("window").count().filter("count > 1").select("window")
    )
    unresolved = unresolved.join(
        stored(shared_hashes, "windows", scratch_dir), "window", "left_semi"
    )
    unresolved = stored(unresolved, "doubtful", scratch_dir)
    bounds = unresolved.groupBy("window").agg(
        F.min(position).alias("first"), F.max(position).alias("last")
    )
    return join_lookup(unresolved, bounds.filter("first != last"), "window").select(
        "row", "start", "end", (position != col("first")).alias("later")
    )


def _schema_with_row_key(df: DataFrame, fields: str) -> str:
    return f"row {df.schema['row'].dataType.simpleString()}, {fields}"
