"""Tests for the quality model against ground-truth labels that are not used in training."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from martwright.llm import quality
from martwright.llm.corpus import read_corpus_table
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_prose

# Transformations that produce synthetic, deliberately corrupted text.
TEXT_CORRUPTIONS = (
    lambda words: " | ".join(words),
    lambda words: "*** ".join(words),
    lambda words: "!! ".join(words[:15] * 6).upper(),
    lambda words: " ".join(word for word in words[:4] for _ in range(25)),
)


def test_held_out_accuracy_on_the_sample_corpus(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    scored_df = quality.score_quality(
        docs, quality.fit_quality_model(docs, training_rows=500)
    )
    labelled_df = scored_df.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    keep_rate_by_label = dict(
        labelled_df.groupBy("quality").agg(avg(col("keep").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] >= 0.99 and keep_rate_by_label[0] <= 0.05


def test_em_recovers_the_accuracies_of_simulated_labellers():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.9, 0.85, 0.8, 0.7, 0.95])
    is_good = rng.random((50_000, 1)) < 0.7
    predicted_good = is_good == (rng.random((50_000, 6)) < accuracies)
    votes = np.where(
        rng.random((50_000, 6)) < 0.2, quality.ABSTAIN, predicted_good * quality.GOOD
    )
    model = quality.fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.shares[1] == pytest.approx(0.7, abs=0.02)


def test_filter_drops_low_quality_and_blank_texts_but_keeps_other_edge_cases(spark):
    clean_rows = [(n, generate_prose(n, 3 + n)) for n in range(200)] + [
        (200, generate_prose(0, 100_000))
    ]
    low_quality_rows = [
        (300 + n, TEXT_CORRUPTIONS[n % 4](generate_prose(n, 80).split()))
        for n in range(40)
    ]
    low_quality_rows.append((400, generate_prose(1, 300) + " spam" * 20_000))
    docs = make_documents_df(spark, clean_rows + low_quality_rows + EDGE_CASE_ROWS)
    model = quality.fit_quality_model(docs)
    expected_rows = clean_rows + [
        (n, text) for n, text in EDGE_CASE_ROWS if text and text.strip()
    ]
    assert_rows(
        quality.filter_by_quality(docs, model),
        make_documents_df(spark, expected_rows).collect(),
    )
    assert quality.score_quality(docs, model).count() == docs.count()
    assert quality.fit_quality_model(docs.repartition(5)).weights == pytest.approx(
        model.weights
    )


def test_filter_keeps_all_rows_of_clean_corpus(spark):
    docs = make_documents_df(spark, [(n, generate_prose(n, 1 + n)) for n in range(150)])
    assert (
        quality.filter_by_quality(docs, quality.fit_quality_model(docs)).count() == 150
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_or_null_training_data(spark, rows):
    docs = make_documents_df(spark, rows)
    scored_df = quality.score_quality(docs, quality.fit_quality_model(docs))
    assert_rows(scored_df, [(n, 0.0, False) for n, _ in rows])
