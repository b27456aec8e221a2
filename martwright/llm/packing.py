"""Pack tokenized documents into training sequences by concatenating and chunking them.

The first pass tokenizes each document and records its offset within its partition. A prefix sum of
the partition totals converts that to an offset in one global token stream, which the second pass
splits into fixed-length sequences. No tokens are shuffled, and only the last sequence can be short.
"""

import os
import struct
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    inline,
    least,
    lit,
    repeat,
    sequence,
    sort_array,
    spark_partition_id,
    substring,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from martwright.llm.corpus import stored, text_or_empty
from martwright.llm.words import iter_chunks
from martwright.sources.tables import create_local_df

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
VOCABULARY_FILE = "word_bpe_49k.json"
# Token ids are stored as binary: little-endian unsigned 32-bit integers.
ID_BYTES = 4
_ENCODE_BATCH_BYTES = 1 << 14
_CHUNK_BYTES = 1 << 23
_WORD_CACHE_BYTES = 1 << 26


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a `tokenizers` file, by default the word-level vocabulary in `TOKENIZER_DIR`."""
    tokenizer = Tokenizer.from_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    sequence_length: int = SEQUENCE_TOKENS,
    eos_id: int = END_OF_DOCUMENT,
    by_word: bool = False,
) -> DataFrame:
    """Split documents at sequence boundaries and return one row per segment.

    Each row has `doc_id`, the segment's `start` in the document, its `length` and `ids`, the
    document's `doc_tokens`, and the segment's `sequence_id` and `offset` in that sequence. Each
    document ends with `eos_id`.

    With `by_word`, texts are split on whitespace and each word's token ids are cached. This is
    many times faster, and gives the same ids if the tokenizer discards whitespace.

    Rows are packed in input order, so shuffle them first to mix sources. Every row is packed,
    including duplicates and null ids. Other columns are ignored. A null or empty text encodes
    to just `eos_id`, and a long text spans as many sequences as needed.
    """
    probe = pa.array(["one two\n three"])
    if by_word and _encode_by_word(tokenizer, [], probe) != _encode(tokenizer, probe):
        raise ValueError(
            "this tokenizer encodes white space, so it cannot work word by word"
        )
    tokens = stored(_tokenize_documents(docs, tokenizer, eos_id, by_word), "tokens")
    # Safe to broadcast: one small row per input partition is less than Spark's scheduling metadata.
    with_offsets = tokens.join(broadcast(_compute_partition_offsets(tokens)), "part")
    doc_start = col("part_start") + col("local_start")
    doc_end = doc_start + col("doc_tokens")
    seq_len = lit(sequence_length)
    seq_ids = sequence(
        *(call_function("div", pos, seq_len) for pos in (doc_start, doc_end - 1))
    )

    def build_segment(seq_id):
        begin = greatest(doc_start, seq_id * seq_len)
        end = least(doc_end, (seq_id + 1) * seq_len)
        start, length = begin - doc_start, end - begin
        ids = substring(
            "ids", start.cast("int") * ID_BYTES + 1, length.cast("int") * ID_BYTES
        )
        return F.struct(
            start.alias("start"),
            length.alias("length"),
            ids.alias("ids"),
            "doc_tokens",
            seq_id.alias("sequence_id"),
            (begin - seq_id * seq_len).alias("offset"),
        )

    return with_offsets.select("doc_id", inline(transform(seq_ids, build_segment)))


def assemble_sequences(
    segments: DataFrame, sequence_length: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Assemble `sequence_id`, `ids`, `n_tokens` and the `boundaries` needed for attention masks.

    A short sequence is padded to `sequence_length`, unless its length is a power of two.
    """
    boundary = F.struct("offset", "length", "doc_id", "start")
    sequences = segments.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(boundary)).alias("boundaries"),
    )
    pad_length = when(
        bit_count("n_tokens") > 1, sequence_length - col("n_tokens")
    ).otherwise(0)
    padding = unhex(
        repeat(lit(struct.pack("<I", pad_id).hex()), pad_length.cast("int"))
    )
    return sequences.withColumn("ids", concat("ids", padding))


def _tokenize_documents(
    docs: DataFrame, tokenizer: Tokenizer, eos_id: int, by_word: bool
) -> DataFrame:
    """Return each document's token ids, partition id and token offset within that partition."""
    # Workers keep broadcast values between tasks, so the word cache is reused as well.
    broadcast_state = docs.sparkSession.sparkContext.broadcast((tokenizer, []))
    eos_bytes = struct.pack("<I", eos_id)

    def encode(texts: pa.Array) -> pa.Array:
        model, word_cache = broadcast_state.value
        ids = (
            _encode_by_word(model, word_cache, texts)
            if by_word
            else _encode(model, texts)
        )
        return pc.binary_join_element_wise(ids, eos_bytes, b"")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        position = 0
        for batch in batches:
            for chunk in iter_chunks(batch["text"], _CHUNK_BYTES):
                doc_ids, partition_ids, texts = batch[chunk].columns
                ids = encode(texts)
                counts = pc.binary_length(ids).to_numpy().astype(np.int64) // ID_BYTES
                offsets = position + np.cumsum(counts) - counts
                position += counts.sum()
                yield pa.record_batch(
                    [doc_ids, partition_ids, ids, counts, offsets], schema.names
                )
                pa.default_memory_pool().release_unused()

    texts = docs.select(
        "doc_id", spark_partition_id().alias("part"), text_or_empty().alias("text")
    )
    schema = StructType(texts.schema.fields[:2])
    schema.add("ids", "binary").add("doc_tokens", "long").add("local_start", "long")
    return texts.mapInArrow(tokenize, schema)


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    def iter_token_ids() -> Iterator[list[int]]:
        for chunk in iter_chunks(texts, _ENCODE_BATCH_BYTES):
            encoded = tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            yield from (encoding.ids for encoding in encoded)

    return pa.array(
        (struct.pack(f"<{len(ids)}I", *ids) for ids in iter_token_ids()), pa.binary()
    )


def _encode_by_word(
    tokenizer: Tokenizer, word_cache: list[pa.Table], texts: pa.Array
) -> pa.Array:
    """Tokenize each distinct word missing from `word_cache` once, then concatenate ids per text."""
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.flatten().dictionary_encode()
    new_words, tables = dict_encoded.dictionary, []
    if word_cache:
        cached = pa.concat_tables(word_cache)
        tables.append(cached.filter(pc.is_in(cached["word"], new_words)))
        new_words = new_words.filter(pc.invert(pc.is_in(new_words, tables[0]["word"])))
    tables.append(pa.table({"word": new_words, "ids": _encode(tokenizer, new_words)}))
    # Frequent words appear early, so a full cache needs no eviction.
    if sum(table.nbytes for table in word_cache) < _WORD_CACHE_BYTES:
        word_cache.append(tables[-1])
    table = pa.concat_tables(tables)
    ids = (
        table["ids"]
        .combine_chunks()
        .take(pc.index_in(dict_encoded.dictionary, table["word"]))
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(words.offsets, ids.take(dict_encoded.indices)), b""
    )


def _compute_partition_offsets(tokens: DataFrame) -> DataFrame:
    totals = dict(sorted(tokens.groupBy("part").agg(F.sum("doc_tokens")).collect()))
    offsets = list(zip(totals, accumulate(totals.values(), initial=0)))
    return create_local_df(tokens.sparkSession, offsets, "part int, part_start long")
