import random
import statistics
from datetime import datetime
from decimal import Decimal
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col, floor

from martwright.operators import checks, ordered
from martwright.operators.history import IS_OPEN_PARTITIONING, Scd2History
from martwright.operators.joins import deduplicate_with_counts, join_lookup
from martwright.sources.stored import RunTable
from martwright.sources.tables import create_local_df
from tests.comparison import assert_rows
from tests.stops import inject_publish_failures


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_standard_join(spark, how):
    df = create_local_df(
        spark, [(1, "a"), (1, "a"), (2, "b"), (None, "c")], "id int, own string"
    )
    lookup_df = create_local_df(
        spark, [(1, "x"), (1, "y"), (0, "z"), (None, "n")], "id int, tag string"
    )
    assert_rows(
        join_lookup(df, lookup_df, "id", how), df.join(lookup_df, "id", how).collect()
    )


@pytest.fixture(scope="module")
def series() -> dict:
    """Return ordered values by group: a large group with ties, a null key, and sizes 1 and 2."""
    rng = random.Random(1)
    values = [
        rng.choice([0.0, 1.5, -2.0, rng.lognormvariate(0, 4)]) for _ in range(200)
    ]
    return {"long": values, None: values[:51], "single": [3.0], "pair": [1.0, 1e9]}


@pytest.fixture(scope="module")
def series_rows(spark, series):
    rows = [
        (name, step, value)
        for name in series
        for step, value in enumerate(series[name])
    ]
    return create_local_df(spark, rows, "name string, step int, value double")


def test_running_total_accumulates_across_buckets(series, series_rows):
    totals_df = ordered.with_running_total(
        series_rows, ["name"], "step", floor(col("step") / 7), "value", "total"
    )
    expected = [
        (name, *step) for name in series for step in enumerate(accumulate(series[name]))
    ]
    assert_rows(totals_df.drop("value"), expected)


def test_medians_are_exact(series, series_rows):
    expected = [
        (name, len(values), statistics.median(values))
        for name, values in series.items()
    ]
    assert_rows(ordered.exact_medians(series_rows, ["name"], "value"), expected)


def test_counts_changes_within_and_across_buckets(series, series_rows):
    changes_df = ordered.count_changes(
        series_rows, ["name"], ["step"], floor(col("step") / 3), "value"
    )
    expected = [
        (name, sum(a != b for a, b in pairwise(series[name]))) for name in series
    ]
    assert_rows(changes_df, expected)


@pytest.mark.parametrize("is_collapsed", [False, True])
def test_checks_count_failures_and_only_not_null_rejects_nulls(spark, is_collapsed):
    rows = [(1, "a", 0), (2, "x", -1), (2, "x", -1), (3, "y", 11)]
    rows += [(None, None, None), (None, "a", 10)]
    df = create_local_df(spark, rows, "id int, kind string, size int")
    parents = {"known": create_local_df(spark, [(1,), (1,), (None,)], "key int")}
    expected = {
        checks.Unique("id"): 1,
        checks.Unique("kind"): 2,
        checks.NotNull("id"): 2,
        checks.AcceptedValues("kind", ("a",)): 2,
        checks.AcceptedRange("size", Decimal(0), Decimal(10)): 3,
        checks.ExpressionIsTrue("size", "small", "size < 100"): 0,
        checks.Relationship("id", "known", "key"): 3,
    }
    input_df = deduplicate_with_counts(df, *df.columns) if is_collapsed else df
    results_df = checks.run_checks(input_df, list(expected), parents)
    assert_rows(
        results_df, [(check.column, check.name, n) for check, n in expected.items()]
    )


DAY_1, DAY_2, DAY_3 = (datetime(1998, 7, day) for day in (1, 2, 3))
EXTRACTS = {
    DAY_1: [
        (1, "a", "old"),
        (2, "a", "old"),
        (3, None, "old"),
        (3, None, "old"),
        (None, "a", ""),
    ],
    DAY_2: [(1, "a", "new"), (3, "a", "new"), (4, "a", "one"), (4, "a", "other")],
    DAY_3: [(1, "A", "newer"), (2, "a", "back"), (3, None, "newer"), (4, "a", "clear")],
}
EXPECTED_VERSIONS = [
    (1, "a", "old", DAY_1, DAY_3),
    (1, "A", "newer", DAY_3, None),
    (2, "a", "old", DAY_1, None),
    (3, None, "old", DAY_1, DAY_2),
    (3, "a", "new", DAY_2, DAY_3),
    (3, None, "newer", DAY_3, None),
    (4, "a", "clear", DAY_3, None),
]


def make_states_df(spark, *days):
    rows = [(*row, day) for day in days for row in EXTRACTS[day]]
    schema = "id int, tracked string, note string, valid_from timestamp_ntz"
    return create_local_df(spark, rows, schema)


def test_incremental_scd2_matches_full_refresh_after_failure_and_replay(
    spark, tmp_path
):
    history = Scd2History("id", ("tracked",))
    table = RunTable(spark, f"{tmp_path}/h", IS_OPEN_PARTITIONING)
    full_refresh_df = history.versions(make_states_df(spark, *EXTRACTS))
    assert_rows(full_refresh_df.drop("scd_id", "updated_at"), EXPECTED_VERSIONS)

    history.apply(table, make_states_df(spark, DAY_1, DAY_2))
    closed_files = {
        file for file in table.read().inputFiles() if "is_open=false" in file
    }
    with inject_publish_failures("h"), pytest.raises(OSError):
        history.apply(table, make_states_df(spark, DAY_3))
    history.apply(table, make_states_df(spark, DAY_3))
    history.apply(table, make_states_df(spark, DAY_2, DAY_3))
    assert_rows(table.read(), full_refresh_df.collect())
    assert closed_files < set(table.read().inputFiles())
