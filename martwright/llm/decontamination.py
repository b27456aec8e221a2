"""Detect documents that contain a benchmark item, even with reordered sentences or light edits.

Documents and items are joined on seeds, which are n-grams of `min_match` tokens. Candidate pairs
that share enough seeds are verified with greedy string tiling (Wise, 1993), which repeatedly marks
the longest common token sequence still unmarked in both. Tiles may appear in any order, and the
score is the fraction of the item they cover. Tokens are lowercased alphanumeric sequences.

Boilerplate, such as a template shared by all questions in a benchmark, is excluded from the join
whenever it cannot cover an item on its own. It would pair every item with a fraction of the corpus.
"""

from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    arrow_udf,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
)

from martwright.llm.corpus import row_key, unique_column_name, stored, text_or_empty
from martwright.llm.spans import let
from martwright.llm.words import (
    WordBatch,
    WordSplitter,
    group_into_lists,
    window_hashes,
)
from martwright.operators.joins import join_lookup
from martwright.sources.files import work_folder

MIN_MATCH = 4
MIN_COVERAGE = 0.6
# Size of the Bloom filter that drops most seeds before the join: 16 MB for any benchmark size.
FILTER_BITS = 1 << 27
# Seeds that occur more often than this in the benchmark are treated as boilerplate.
RARE_SEED_FREQUENCY = 8
_INITIAL_SEARCH_LENGTH = 16
_TILES_SCHEMA = "array<struct<item_start:int,tokens:int,start:int,end:int>>"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    filter_bits: int = FILTER_BITS,
    rare_seed_uses: int = RARE_SEED_FREQUENCY,
) -> DataFrame:
    """Return one row per document and benchmark item with coverage of at least `min_coverage`.

    The output columns are the document's `row` key, `item_id`, `coverage` and `tiles`. Tile offsets
    are in tokens for the item and in code points for the document. `benchmark` has `item_id` and
    `text` columns and may be of any size. `rare_seed_uses` and `filter_bits` (a power of two) only
    affect performance.

    Texts that are null, empty or shorter than `min_match` tokens never match, on either side.
    Rows are deduplicated by id and text. Long texts are not truncated.
    """
    items = benchmark.select(
        row_key("item_id").alias("item"), text_or_empty().alias("item_text")
    )
    items = items.distinct().withColumn(
        "seeds", _seed_hashes(col("item_text"), min_match)
    )
    with work_folder(docs.sparkSession, "leak-search") as scratch:
        items = stored(items, "items", scratch)
        item_seeds = select_signature_seeds(
            items, min_match, min_coverage, rare_seed_uses
        )
        item_seeds = stored(item_seeds, "seeds", scratch)
        bloom_filter = _build_seed_bloom_filter(item_seeds, filter_bits)

        texts = docs.select(row_key().alias("row"), text_or_empty().alias("text"))
        candidates = texts.withColumn(
            "seeds", _seed_hashes(col("text"), min_match, bloom_filter)
        )
        candidates = stored(candidates.filter(size("seeds") > 0), "suspects", scratch)
        doc_seeds = candidates.select("row", explode("seeds").alias("seed"))

        # Every tiled token belongs to a shared seed, which gives an upper bound on coverage.
        pairs = (
            join_lookup(doc_seeds, item_seeds, "seed")
            .groupBy("row", "item", "item_tokens")
            .agg((F.max("stock_tokens") + F.sum("count") * min_match).alias("at_most"))
            .filter(col("at_most") / col("item_tokens") >= min_coverage)
        )
        pairs = pairs.join(candidates.select("row", "text").distinct(), "row")
        pairs = join_lookup(pairs, items.select("item", "item_text"), "item")
        tiled = pairs.withColumn(
            "tiles", _compute_tiles(col("item_text"), col("text"), min_match)
        )
        num_covered = aggregate(
            "tiles.tokens", lit(0), lambda acc, tokens: acc + tokens
        )
        leaks = tiled.select(
            "row",
            "item.item_id",
            (num_covered / col("item_tokens")).alias("coverage"),
            "tiles",
        )
        return stored(leaks.filter(col("coverage") >= min_coverage), "leaks")


def summarise_contamination(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return `doc_id`, `contaminated`, the sorted leaked `item_ids` and their maximum `coverage`.

    Produces one row per input row, including duplicates and null ids. Other input columns are
    ignored. Clean documents have an empty `item_ids` array and a coverage of 0.
    """
    doc_leaks = leaks.groupBy("row").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("most"),
    )
    return join_lookup(
        docs.select(row_key().alias("row")), doc_leaks, "row", "left"
    ).select(
        "row.doc_id",
        col("most").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("most", lit(0.0)).alias("coverage"),
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop documents that appear in `leaks`, preserving all columns."""
    key = unique_column_name(docs, "row")
    return docs.join(
        leaks.select(col("row").alias(key)), row_key() == col(key), "left_anti"
    )


def select_signature_seeds(
    items: DataFrame, min_match: int, min_coverage: float, rare_seed_uses: int
) -> DataFrame:
    """Select seeds for each item such that any document covering it must share at least one.

    `items` has each `item` and its ordered `seeds`. The most frequent seeds are excluded as long as
    the tokens they span (`stock_tokens`) stay below `min_coverage` of `item_tokens`. Returns one
    row per remaining `seed`, with its `count` in the item.
    """
    seeds = items.select("item", posexplode("seeds").alias("place", "seed"))
    seeds = join_lookup(
        seeds, seeds.groupBy("seed").agg(count("*").alias("uses")), "seed"
    )
    ordered_seeds = sort_array(collect_list(struct("place", "seed", "uses")))

    def get_token_freqs(seed_freqs: Column) -> Column:
        """Return the highest frequency of any seed containing each token, sorted descending."""

        def get_max_freq(position: Column) -> Column:
            width = least(position, lit(min_match))
            return array_max(F.slice(seed_freqs, position - width + 1, width))

        positions = sequence(lit(1), size(seed_freqs) + min_match - 1)
        return sort_array(transform(positions, get_max_freq), asc=False)

    def prune_seeds(token_freqs: Column) -> Column:
        cutoffs = F.filter(
            token_freqs, lambda _, i: (i + 1) / size(token_freqs) >= min_coverage
        )
        return let(
            greatest(get(cutoffs, 0), lit(rare_seed_uses)),
            lambda max_freq: struct(
                size(token_freqs).alias("item_tokens"),
                size(F.filter(token_freqs, lambda n: n > max_freq)).alias(
                    "stock_tokens"
                ),
                F.filter("seeds", lambda seed: seed["uses"] <= max_freq)["seed"].alias(
                    "telling"
                ),
            ),
        )

    grouped = seeds.groupBy("item").agg(ordered_seeds.alias("seeds"))
    pruned = grouped.select(
        "item", inline(array(let(let(col("seeds.uses"), get_token_freqs), prune_seeds)))
    )
    pruned = pruned.withColumn("seed", explode("telling")).drop("telling")
    return pruned.groupBy(pruned.columns).count()


def greedy_string_tiling(
    item: np.ndarray, text: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Tile two arrays of token hashes and return (item start, text start, length) for each tile.

    Longer matches are marked first, with ties broken by earliest position in the item and then in
    the text. The search length is halved once no match of that length remains.
    """
    item_free = np.ones(len(item), bool)
    text_free = np.ones(len(text), bool)
    tiles = []
    search_len = 2 * max(_INITIAL_SEARCH_LENGTH, min_match)
    while search_len > min_match:
        search_len = max(search_len // 2, min_match)
        heap = list(_maximal_matches(item, item_free, text, text_free, search_len))
        heapify(heap)
        while heap:
            neg_length, i, j = heappop(heap)
            length = -neg_length
            free = item_free[i : i + length] & text_free[j : j + length]
            if free.all():
                item_free[i : i + length] = text_free[j : j + length] = False
                tiles.append((i, j, length))
                continue
            # This match overlaps an earlier tile, so requeue its unmarked segments.
            bounds = np.flatnonzero(np.diff(free, prepend=False, append=False)).tolist()
            for start, end in zip(bounds[::2], bounds[1::2]):
                if end - start >= search_len:
                    heappush(heap, (start - end, i + start, j + start))
    return tiles


def _maximal_matches(
    item: np.ndarray,
    item_free: np.ndarray,
    text: np.ndarray,
    text_free: np.ndarray,
    min_len: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield (-length, i, j) for each maximal unmarked match of at least `min_len` tokens."""

    def get_free_windows(
        tokens: np.ndarray, free: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes = window_hashes(tokens, min_len)
        marked_counts = np.append(0, np.cumsum(~free))
        starts = np.flatnonzero(marked_counts[min_len:] == marked_counts[: len(hashes)])
        return starts, hashes[starts]

    item_starts, item_hashes = get_free_windows(item, item_free)
    if not len(item_starts):
        return
    starts_by_hash = defaultdict(list)
    for i, window_hash in zip(item_starts.tolist(), item_hashes.tolist()):
        starts_by_hash[window_hash].append(i)
    text_starts, text_hashes = get_free_windows(text, text_free)
    is_shared = np.isin(text_hashes, item_hashes)
    for j, window_hash in zip(
        text_starts[is_shared].tolist(), text_hashes[is_shared].tolist()
    ):
        for i in starts_by_hash[window_hash]:
            if (
                i
                and j
                and item_free[i - 1]
                and text_free[j - 1]
                and item[i - 1] == text[j - 1]
            ):
                continue
            max_len = min(len(item) - i, len(text) - j)
            item_span = slice(i, i + max_len)
            text_span = slice(j, j + max_len)
            is_match = (
                (item[item_span] == text[text_span])
                & item_free[item_span]
                & text_free[text_span]
            )
            length = int(np.append(is_match, False).argmin())
            if length >= min_len:
                yield -length, i, j


def _seed_hashes(
    text: Column, min_match: int, bloom_filter: Broadcast | None = None
) -> Column:
    """Return all seed hashes of a text or, given a Bloom filter, the distinct ones that pass it."""

    def hash_chunk(words: WordBatch) -> pa.Array:
        starts = words.window_starts(min_match)
        row_indices = words.owners[starts]
        hashes = window_hashes(words.hashes, min_match)[starts].view(np.int64)
        if bloom_filter is not None:
            cells = bloom_filter.value[(hashes >> 12) & (len(bloom_filter.value) - 1)]
            mask = (cells >> (hashes & 63)) & (cells >> (hashes >> 6 & 63)) & 1 == 1
            row_indices, hashes = np.unique(
                np.stack([row_indices[mask], hashes[mask]]), axis=1
            )
        return group_into_lists(row_indices, len(words.counts), hashes)

    @arrow_udf("array<long>")
    def seed_hashes_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        splitter = WordSplitter(folded=True)
        for texts in batches:
            yield pa.concat_arrays(
                [hash_chunk(words) for words in splitter.split_batch(texts)]
            )

    # Mark as nondeterministic so that filtering on the result does not evaluate the UDF twice.
    return seed_hashes_udf.asNondeterministic()(text)


def _build_seed_bloom_filter(item_seeds: DataFrame, num_bits: int) -> Broadcast:
    """Build and broadcast a Bloom filter in which each seed sets two bits of one 64-bit cell."""
    bitmap = np.zeros(num_bits // 64, np.int64)
    cell = shiftright("seed", 12).bitwiseAND(len(bitmap) - 1).alias("cell")
    bit_mask = expr(
        "shiftleft(1L, int(seed & 63)) | shiftleft(1L, int(seed >> 6 & 63))"
    )
    cells = item_seeds.groupBy(cell).agg(bit_or(bit_mask).alias("bits")).toArrow()
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return item_seeds.sparkSession.sparkContext.broadcast(bitmap)


def _compute_tiles(item_text: Column, text: Column, min_match: int) -> Column:
    def tile_pair(words: WordBatch) -> list[tuple[int, int, int, int]]:
        text_tokens, item_tokens = np.split(words.hashes, words.bounds[1:2])
        tiles = sorted(greedy_string_tiling(item_tokens, text_tokens, min_match))
        return [
            (i, n, int(words.starts[j]), int(words.ends[j + n - 1]))
            for i, j, n in tiles
        ]

    @arrow_udf(_TILES_SCHEMA)
    def tiles_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        splitter = WordSplitter(folded=True)
        tile_type = pa.struct(
            dict.fromkeys(("item_start", "tokens", "start", "end"), pa.int32())
        )
        for batch in batches:
            pairs = (
                splitter.split([text.as_py(), item.as_py()])
                for item, text in zip(*batch)
            )
            yield pa.array([tile_pair(words) for words in pairs], pa.list_(tile_type))

    return tiles_udf.asNondeterministic()(item_text, text)
