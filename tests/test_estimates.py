"""Test sketch estimates against exact results and fitted models against quality thresholds."""

import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from martwright.analytics import queries as analytics
from martwright.analytics.clusters import assign_clusters
from martwright.analytics.delivery import LateDeliveryModel
from martwright.monitoring.queries import approx_query_percentiles
from martwright.plain_sql import load_statement
from martwright.quality.profiles import estimate_frequent_values
from martwright.quality.queries import approx_frequent_keys, approx_source_profile
from martwright.sources.tables import create_local_df
from tests.comparison import assert_same_rows, connect_duckdb


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fetch_reference_rows(data_dir: str, name: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(load_statement(name)).fetchall()


def index_by_key_pair(rows: list) -> dict:
    """Index rows by their first two columns, which must form a unique key."""
    rows_by_key = {(first, second): rest for first, second, *rest in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def is_near(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


def assert_frequency_estimates(estimated: dict, exact: dict) -> None:
    assert {
        key for key, (count, total) in exact.items() if count > 0.01 * total
    } <= set(estimated)
    for key, (estimate, total_rows) in estimated.items():
        count, total = exact[key]
        assert total_rows == total
        assert count >= 0.005 * total >= abs(estimate - count)


def test_source_profile(spark, data_dir):
    estimated = index_by_key_pair(approx_source_profile(spark, data_dir).collect())
    exact = index_by_key_pair(fetch_reference_rows(data_dir, "exact_source_profile"))
    assert len(estimated) == 29 and set(estimated) == set(exact)
    for column, (*counts, distinct_count) in estimated.items():
        assert counts == exact[column][:2] and is_near(distinct_count, exact[column][2])


def test_frequent_keys(spark, data_dir):
    estimated = index_by_key_pair(approx_frequent_keys(spark, data_dir).collect())
    assert_frequency_estimates(
        estimated, index_by_key_pair(fetch_reference_rows(data_dir, "exact_key_counts"))
    )


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    value = when(bucket < 11, -1).when(bucket < 15, -2).when(bucket < 990, col("id"))
    df = spark.range(200_000).select(value.alias("value"))
    counts = Counter(df.toArrow()["value"].drop_null().to_pylist())
    total = counts.total()
    exact = {("value", value): (count, total) for value, count in counts.items()}
    assert_frequency_estimates(
        index_by_key_pair(estimate_frequent_values(df, ["value"]).collect()), exact
    )


def test_active_customers(spark, data_dir):
    estimated = index_by_key_pair(
        analytics.approx_active_customers(spark, data_dir).collect()
    )
    exact = index_by_key_pair(fetch_reference_rows(data_dir, "exact_active_customers"))
    assert set(estimated) == set(exact)
    for group, (order_count, *estimates) in estimated.items():
        assert order_count == exact[group][0] and all(
            map(is_near, estimates, exact[group][1:])
        )


def test_query_percentiles(spark, data_dir):
    estimated = index_by_key_pair(approx_query_percentiles(spark, data_dir).collect())
    exact = index_by_key_pair(fetch_reference_rows(data_dir, "sorted_statement_times"))
    assert set(estimated) == set(exact)
    for group, (count, *estimates) in estimated.items():
        (durations,) = exact[group]
        assert count == len(durations) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            assert (
                estimate
                in durations[min_rank - 1 : math.ceil((quantile + 0.005) * count)]
            )


def test_customer_clusters_have_low_within_cluster_variance(spark, data_dir):
    rows = analytics.customer_clusters(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in rows], fetch_reference_rows(data_dir, "ordering_habits")
    )
    if rows:
        _, recency, frequency, monetary, labels = np.array(rows, dtype=float).T
        features = np.column_stack(
            [recency, np.log(frequency), np.log1p(monetary.clip(0))]
        )
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        clusters = [features[labels == label] for label in set(labels)]
        assert set(labels) <= set(range(5))
        assert (
            sum(len(cluster) * cluster.var(axis=0).sum() for cluster in clusters)
            <= 0.4 * features.size
        )


@pytest.mark.parametrize("kinds", [1, 2])
def test_fewer_distinct_feature_vectors_than_clusters(spark, kinds):
    schema = "recency_days int, order_count bigint, total_spent double"
    rfm_df = create_local_df(spark, [(n % kinds, 3, -1.0) for n in range(6)], schema)
    clusters = defaultdict(set)
    for row in assign_clusters(rfm_df).collect():
        clusters[row.cluster].add(row.recency_days)
    assert [len(members) for members in clusters.values()] == [1] * kinds


def test_late_delivery_model_scores_every_new_line(spark, data_dir):
    rows = fetch_reference_rows(data_dir, "delivery_outcomes")
    scored = analytics.late_delivery_model(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in scored], [row for is_new, *row in rows if is_new]
    )
    assert all(0 <= row.late_probability <= 1 for row in scored)

    holdout = [row[2:] for row in scored if row.is_late_delivery is not None]
    if len(holdout) >= 1000:
        labels, predicted = np.array(holdout, dtype=float).T
        base_rate = np.mean(
            [late for is_new, *_, late in rows if not is_new and late is not None]
        )
        assert np.mean((predicted - labels) ** 2) <= 0.8 * np.mean(
            (base_rate - labels) ** 2
        )


def test_saved_model_scores_known_and_unseen_suppliers(spark, tmp_path):
    schema = (
        "supplier_key bigint, ship_mode string, order_priority string, order_date date, "
        "commit_date date, is_late_delivery boolean"
    )
    rng = random.Random(3)
    features = ("AIR", "1-RUSH", date(1998, 1, 1), date(1998, 1, 15))
    train_rows = [
        (key, *features, rng.random() < risk)
        for key, risk in [(1, 0.1), (2, 0.9)] * 300
    ]
    LateDeliveryModel.train(create_local_df(spark, train_rows, schema), str(tmp_path))

    test_rows = [
        (1, *features, None),
        (3, *features, None),
        (2, *features, None),
        (None, "BALLOON", *[None] * 4),
    ]
    model = LateDeliveryModel.load(spark, str(tmp_path))
    scored_df = model.score(
        create_local_df(spark, test_rows, schema).drop("is_late_delivery")
    )
    risk = dict(scored_df.select("supplier_key", "late_probability").collect())
    assert risk[1] < 0.2 < risk[3] < 0.8 < risk[2]
    assert 0 < risk[None] < 1
