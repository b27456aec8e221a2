"""Check that each query with reference SQL returns the same columns, types and rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from martwright.catalog import QUERIES
from martwright.plain_sql import has_statement, load_statement
from tests.comparison import assert_matches_sql

# Tested separately because their results are approximate, free-form or produced by multiple runs.
QUERIES_WITHOUT_SQL = {
    "approx_active_customers",
    "approx_frequent_keys",
    "approx_query_percentiles",
    "approx_source_profile",
    "change_review_build",
    "customer_clusters",
    "gated_daily_refresh",
    "late_delivery_model",
    "line_fact_compaction",
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run all selected test cases concurrently, since a single case uses only one core."""

    def compare(name: str, data_dir: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, load_statement(name)
        )

    cases = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    executor = ThreadPoolExecutor(6)
    yield {
        case: executor.submit(
            compare,
            case.callspec.params["name"],
            request.getfixturevalue(case.callspec.params["folder"]),
        )
        for case in cases
    }
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "folder", ["awkward_dir", "sample_dir", "odd_dir", "empty_dir"]
)
@pytest.mark.parametrize("name", [name for name in QUERIES if has_statement(name)])
def test_query_matches_reference_sql(request, comparisons, name, folder):
    comparisons[request.node].result()


def test_queries_without_reference_sql_match_allowlist():
    assert {name for name in QUERIES if not has_statement(name)} == QUERIES_WITHOUT_SQL
