"""Test the models and their data quality checks on a small, hand-verifiable dataset."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from martwright.analytics.queries import revenue_deduplicated
from martwright.models.dataset import Dataset
from martwright.quality.freshness import check_freshness
from martwright.quality.queries import orphan_lines, quality_report
from martwright.sources.tables import REPORT_TIME
from tests.comparison import assert_rows
from tests.datasets import (
    make_clean_tables,
    customer,
    make_table_df,
    line,
    order,
    write_data_folder,
)

COMMIT_DATE = date(1998, 7, 10)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> Dataset:
    one_day_late = {
        "l_commitdate": COMMIT_DATE,
        "l_receiptdate": COMMIT_DATE + timedelta(1),
    }
    on_time = {"l_commitdate": COMMIT_DATE, "l_receiptdate": COMMIT_DATE}
    tables = make_clean_tables() | {
        "raw_customer": [customer(1), customer(2, "MACHINERY", nation=99), customer(3)],
        "raw_orders": [
            order(10, 1, date(1998, 6, 30), "311.50", o_orderstatus="F"),
            order(11, 2, date(1998, 7, 1), "49.01", o_orderstatus="X"),
            order(12, 1, date(1998, 7, 2), "5.00"),
            order(13, 99, date(1998, 7, 3), "10.00"),
        ],
        "raw_lineitem": [
            line(10, 1, "100", "0.10", "0.05", **one_day_late),
            line(10, 2, "200", "0", "0.08", **on_time),
            line(11, 1, "50", "0.04", l_commitdate=COMMIT_DATE),
            line(13, 1, "10"),
            line(14, 1, "10"),
        ],
    }
    return Dataset(spark, write_data_folder(tmp_path_factory.mktemp("shop"), tables))


def test_order_fact(shop):
    totals_df = shop.fct_orders.drop(
        "customer_key", "order_date", "order_priority", "total_price"
    )
    expected = [
        (10, "fulfilled", 2, 2, 300, 10, 290, Decimal("20.5"), Decimal("310.5"), 1),
        (11, None, 1, 1, 50, 2, 48, 0, 48, 0),
        (13, "open", 1, 1, 10, 0, 10, 0, 10, 0),
    ]
    assert_rows(totals_df, expected)


def test_customers_keep_unknown_nations_and_count_orders_without_lines(shop):
    expected = [
        (1, "EUROPE", date(1998, 6, 30), 2),
        (2, None, date(1998, 7, 1), 1),
        (3, "EUROPE", None, 0),
    ]
    columns = ["customer_key", "region_name", "first_order_date", "lifetime_orders"]
    assert_rows(shop.dim_customers.select(*columns), expected)


def test_monthly_revenue_excludes_unknown_customers(shop):
    expected = [
        (date(1998, 6, 1), "EUROPE", "BUILDING", 1, 290, Decimal("310.5")),
        (date(1998, 7, 1), None, "MACHINERY", 1, 48, 48),
    ]
    assert_rows(shop.agg_monthly_revenue, expected)


def test_quality_report_matches_seeded_failures(spark, shop):
    report = quality_report(spark, shop.data_dir).collect()
    assert len(report) == 20
    assert {
        (row.relation, row.check_name): row.failures for row in report if row.failures
    } == {
        ("stg_orders", "relationships"): 1,
        ("fct_orders", "relationships"): 1,
        ("fct_orders", "matches_lines"): 1,
        ("dim_customers", "not_null"): 1,
    }
    assert_rows(orphan_lines(spark, shop.data_dir).select("order_key"), [(14,)])


def test_freshness_status_changes_only_above_thresholds(spark):
    day = 24 * 3600
    expected = {
        -5: "pass",
        day: "pass",
        day + 1: "warn",
        2 * day: "warn",
        2 * day + 1: "error",
    }
    load_times = [REPORT_TIME - timedelta(seconds=age) for age in expected]
    sources = {
        str(ts): make_table_df(spark, "raw_orders", [order(1, loaded=ts)])
        for ts in load_times
    }
    freshness_df = check_freshness(
        sources | {"empty": make_table_df(spark, "raw_orders", [])}, REPORT_TIME
    )
    assert dict(freshness_df.select("age_seconds", "status").collect()) == expected | {
        None: "error"
    }


def test_null_and_non_null_segments_count_as_conflict(spark, tmp_path):
    tables = make_clean_tables()
    tables["raw_customer"] += [customer(1), customer(2, None)]
    revenue_df = revenue_deduplicated(spark, write_data_folder(tmp_path, tables))
    assert_rows(
        revenue_df.select("market_segment", "net_revenue"),
        [("BUILDING", 150), (None, 100)],
    )
