"""Tests that packed sequences reproduce the exact token IDs of each full document."""

import os
from collections import Counter

import numpy as np
import pytest

from martwright.llm import packing
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_prose

ROWS = [
    *((n, generate_prose(n, n * 7)) for n in range(1, 25)),
    (50, generate_prose(50, 30_000)),
    (51, "It's 12,345.6 <|endoftext|>after \u0301accent\x1c\x85gap " + "x" * 500),
    *EDGE_CASE_ROWS,
]


def unpack_token_ids(blob: bytes) -> list[int]:
    return np.frombuffer(blob, "<u4").tolist()


@pytest.fixture(scope="module")
def byte_level():
    return packing.load_tokenizer(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@pytest.mark.parametrize("by_word", [True, False])
def test_pieces_are_contiguous_and_reconstruct_every_document(
    spark, byte_level, by_word
):
    tokenizer = packing.load_tokenizer() if by_word else byte_level
    pieces_df = packing.pack_documents(
        make_documents_df(spark, ROWS), tokenizer, 100, by_word=by_word
    )
    token_stream, rebuilt_docs = [], []
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        assert divmod(len(token_stream), 100) == (piece.sequence_id, piece.offset)
        assert (
            0 < piece.length == len(unpack_token_ids(piece.ids)) <= 100 - piece.offset
        )
        if piece.start == 0:
            rebuilt_docs.append([piece.doc_id, piece.doc_tokens])
        assert (piece.doc_id, piece.start) == (
            rebuilt_docs[-1][0],
            len(rebuilt_docs[-1]) - 2,
        )
        rebuilt_docs[-1] += unpack_token_ids(piece.ids)
        token_stream += unpack_token_ids(piece.ids)
    tokenized_docs = [
        (n, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for n, text in ROWS
    ]
    assert Counter(map(tuple, rebuilt_docs)) == Counter(
        (n, len(ids) + 1, *ids, 2) for n, ids in tokenized_docs
    )

    sequences = (
        packing.assemble_sequences(pieces_df, 100).orderBy("sequence_id").collect()
    )
    assert [
        token_id
        for row in sequences
        for token_id in unpack_token_ids(row.ids)[: row.n_tokens]
    ] == token_stream


@pytest.mark.parametrize("count, length", [(4, 4), (5, 16), (16, 16)])
def test_short_sequence_is_padded_unless_length_is_power_of_two(spark, count, length):
    pieces_df = packing.pack_documents(
        make_documents_df(spark, [(1, "")] * count), packing.load_tokenizer(), 16
    )
    (sequence,) = packing.assemble_sequences(pieces_df, 16, pad_id=7).collect()
    assert unpack_token_ids(sequence.ids) == [2] * count + [7] * (length - count)


def test_by_word_rejects_whitespace_preserving_tokenizer(spark, byte_level):
    with pytest.raises(ValueError, match="white space"):
        packing.pack_documents(make_documents_df(spark, ROWS), byte_level, by_word=True)


def test_empty_input_returns_no_rows(spark):
    assert (
        packing.pack_documents(
            make_documents_df(spark, []), packing.load_tokenizer()
        ).collect()
        == []
    )
