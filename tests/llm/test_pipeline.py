"""Tests for the pipeline stages and queries on a synthetic corpus with a case for each stage."""

import hashlib
import zlib

import numpy as np
import pytest

import corpus_pipeline
from martwright.llm import packing, queries
from martwright.llm.corpus import read_corpus_table, stored
from martwright.sources.tables import create_local_df
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_prose

BENCHMARK_ITEM = generate_prose(1000, 33)
# Synthetic test data: a fake credential and corrupted texts.
SECRET = "password = Xk29fjq0"
LOW_QUALITY_ROWS = [
    (100 + n, "### ".join(generate_prose(n, 60).split())) for n in range(8)
]

CLEAN_ROWS = [(n, generate_prose(n, 40 + n)) for n in range(60)] + [
    (60, generate_prose(60, 50_000))
]
DUPLICATE_ROWS = [(200, CLEAN_ROWS[5][1]), (201, CLEAN_ROWS[60][1] + " Postscript.")]
CONTAMINATED_ROW = (300, f"{generate_prose(300, 50)} {BENCHMARK_ITEM}")
ROW_WITH_SECRET = (400, f"{SECRET} {generate_prose(400, 80)}")
# The special-character row is one-third symbols, so append prose to make it pass the quality filter.
PIPELINE_EDGE_CASE_ROWS = [
    *EDGE_CASE_ROWS[:-1],
    (905, f"{EDGE_CASE_ROWS[-1][1]} {generate_prose(905, 60)}"),
]


def write_corpus(spark, output_dir, rows: list[tuple]) -> str:
    make_documents_df(spark, rows).write.parquet(f"{output_dir}/documents.parquet")
    benchmark_df = create_local_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    rows = [
        *CLEAN_ROWS,
        *LOW_QUALITY_ROWS,
        *DUPLICATE_ROWS,
        CONTAMINATED_ROW,
        ROW_WITH_SECRET,
        *PIPELINE_EDGE_CASE_ROWS,
    ]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows)


def test_each_stage_changes_only_its_target_rows(spark, corpus_dir):
    non_blank_rows = [
        row for row in PIPELINE_EDGE_CASE_ROWS if row[1] and row[1].strip()
    ]
    unchanged_rows = [*CLEAN_ROWS, *dict.fromkeys(non_blank_rows)]
    redacted_row = (400, ROW_WITH_SECRET[1].replace(SECRET, "[SECRET]"))
    expected_per_stage = [
        [
            *CLEAN_ROWS,
            *non_blank_rows,
            *DUPLICATE_ROWS,
            CONTAMINATED_ROW,
            ROW_WITH_SECRET,
        ],
        [*unchanged_rows, CONTAMINATED_ROW, ROW_WITH_SECRET],
        [*unchanged_rows, ROW_WITH_SECRET],
        [*unchanged_rows, redacted_row],
    ]
    docs = read_corpus_table(spark, corpus_dir, "documents")
    for (name, stage), rows in zip(corpus_pipeline.STAGES, expected_per_stage):
        docs = stored(stage(spark, docs, corpus_dir), name)
        expected_df = make_documents_df(spark, rows)
        assert docs.dtypes == expected_df.dtypes
        assert_rows(docs, expected_df.collect())

    pieces_df = (
        corpus_pipeline.pack(spark, docs, corpus_dir)
        .filter("doc_id = 400")
        .orderBy("start")
    )
    token_ids = np.frombuffer(
        b"".join(piece.ids for piece in pieces_df.collect()), "<u4"
    ).tolist()
    assert token_ids == [
        *packing.load_tokenizer().encode(redacted_row[1], add_special_tokens=False).ids,
        2,
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []


def test_reports_include_counts_and_checksums(spark, corpus_dir):
    def make_report_row(doc_id: int, findings: str) -> tuple:
        return (
            doc_id,
            int(bool(findings)),
            0,
            0,
            hashlib.sha256(findings.encode()).hexdigest(),
            findings,
        )

    report_df = queries.secret_report(spark, corpus_dir).filter("doc_id in (400, 901)")
    assert_rows(
        report_df,
        [make_report_row(400, f"assign:0:{len(SECRET)}"), make_report_row(901, "")],
    )
    (piece,) = queries.packed_pieces(spark, corpus_dir).filter("doc_id = 901").collect()
    assert piece[:5] == (901, 0, 1, zlib.crc32(b"\x02\0\0\0"), 1)
