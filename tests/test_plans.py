"""End-to-end pipeline tests on a small dataset. Landing files, valid or corrupt, are synthetic."""

from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import count, isnull

from martwright.models import marts
from martwright.monitoring import run_graphs, runs
from martwright.plain_sql import load_statement
from martwright.plans import review
from martwright.plans.bootstrap import get_raw_table_sizes, set_up_raw_layer
from martwright.plans.build import ERROR, FAIL, SKIPPED, BuildOptions, build_models
from martwright.plans.daily import run_daily_pipeline
from martwright.plans.project import MODELS
from martwright.plans.publish import build_and_publish, schema_name
from martwright.plans.queries import (
    change_review_build,
    gated_build,
    gated_daily_refresh,
)
from martwright.plans.run import RetryPolicy, StepFailed
from martwright.plans.warehouse import Warehouse
from martwright.sources.files import OwnFolder
from martwright.sources.landing import LandingArea
from martwright.sources.tables import read_sources
from tests import datasets
from tests.comparison import assert_matches_sql, assert_rows
from tests.datasets import (
    customer,
    make_table_df,
    write_landing_file,
    line,
    line_record,
    order,
    order_record,
)
from tests.stops import inject_publish_failures

JUNE = date(1998, 6, 1)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def sources(spark, clean_dir):
    return read_sources(spark, clean_dir)


def test_rerunning_setup_refreshes_master_data_and_keeps_loaded_rows(
    warehouse, sources
):
    set_up_raw_layer(warehouse, sources)
    warehouse.raw("orders").append(sources["orders"])
    set_up_raw_layer(warehouse, sources | {"customer": sources["customer"].limit(1)})
    sizes = {name: size for name, *size in get_raw_table_sizes(warehouse).collect()}
    assert [sizes["customer"], sizes["orders"], sizes["lineitem"]] == [
        [1, 8],
        [2, 11],
        [0, 18],
    ]


def test_failed_quality_check_leaves_downstream_tables_unchanged(
    spark, warehouse, sources, clean_dir
):
    first_build_df = gated_build(spark, clean_dir, warehouse.root.path)
    assert_matches_sql(first_build_df, clean_dir, load_statement("gated_build"))
    assert (
        spark.sql("SELECT sum(net_revenue) FROM agg_monthly_revenue").first()[0] == 250
    )
    assert_rows(warehouse.audit("assertions").groupBy("status").count(), [("pass", 20)])
    revenue_files = warehouse.read("agg_monthly_revenue").inputFiles()

    invalid_lines_df = make_table_df(spark, "raw_lineitem", [line(1, discount="0.50")])
    result = build_models(
        warehouse, sources | {"lineitem": invalid_lines_df}, BuildOptions(gate=True)
    )
    skipped = [
        "order_items_enriched",
        "fct_order_items",
        "fct_orders",
        "agg_monthly_revenue",
    ]
    assert (result.models_with(FAIL), result.models_with(SKIPPED)) == (
        ["stg_line_items"],
        skipped,
    )
    assert warehouse.read("agg_monthly_revenue").inputFiles() == revenue_files

    causes_df = (
        run_graphs.find_skip_causes(warehouse.runs())
        .groupBy("run_id", "cause_id")
        .count()
    )
    root_cause_id = "test.martwright.accepted_range_stg_line_items_discount_rate"
    assert_rows(causes_df, [(result.run_id, root_cause_id, len(skipped))])


def test_model_error_skips_only_downstream_models(warehouse, sources):
    def select_missing_column(*inputs):
        return inputs[0].select("no_such_column")

    models = [
        replace(m, define=select_missing_column) if m.name == "fct_order_items" else m
        for m in MODELS
    ]
    result = build_models(warehouse, sources, models=models)
    assert result.models_with(ERROR) == ["fct_order_items"]
    assert result.models_with(SKIPPED) == ["fct_orders", "agg_monthly_revenue"]
    assert runs.summary(warehouse.runs()).first().failed
    with pytest.raises(StepFailed, match="fct_order_items"):
        result.raise_errors()


def test_daily_pipeline_skips_corrupt_files_retries_and_resumes(
    spark, warehouse, sources, tmp_path
):
    failed_nodes = []
    policy = RetryPolicy(
        retries=2, on_failure=lambda node, error: failed_nodes.append(node)
    )
    landing = LandingArea(spark, tmp_path)
    set_up_raw_layer(warehouse, sources)

    write_landing_file(tmp_path, "orders/day1/a.csv.gz", order_record(1))
    write_landing_file(
        tmp_path, "orders/day1/faulty.csv.gz", order_record(7), order_record("K8")
    )
    write_landing_file(
        tmp_path,
        "lineitem/day1/a.csv.gz",
        line_record(1),
        line_record(2),
        line_record(7),
    )
    truncated_file = write_landing_file(
        tmp_path, "lineitem/day1/cut.csv.gz", line_record(1, 2)
    )
    truncated_file.write_bytes(truncated_file.read_bytes()[:-12])
    with inject_publish_failures("dim_parts", times=2):
        assert not run_daily_pipeline(warehouse, landing, policy=policy).models_with(
            FAIL
        )
    assert_rows(
        warehouse.read("agg_monthly_revenue"),
        [(JUNE, "EUROPE", "BUILDING", 1, 100, 100)],
    )

    write_landing_file(
        tmp_path, "orders/day2/a.csv.gz", order_record(2), order_record(3)
    )
    write_landing_file(
        tmp_path,
        "lineitem/day2/a.csv.gz",
        line_record(1, price="20.00"),
        line_record(3),
    )
    warehouse.raw("customer").replace(
        make_table_df(spark, "raw_customer", [customer(1, "AUTOMOBILE")])
    )
    with inject_publish_failures("fct_order_items") as attempts, pytest.raises(
        StepFailed
    ):
        run_daily_pipeline(warehouse, landing, policy=policy)
    assert (len(attempts), failed_nodes) == (3, ["model.martwright.fct_order_items"])

    # The corrected line item duplicates a key in staging and no longer matches the order total.
    resumed = run_daily_pipeline(warehouse, landing, policy=policy)
    assert resumed.models_with(FAIL) == ["stg_line_items", "fct_orders"]
    revenue_df = warehouse.read("agg_monthly_revenue")
    assert_rows(revenue_df, [(JUNE, "EUROPE", "AUTOMOBILE", 2, 120, 120)])
    history_df = warehouse.read("snap_customers").select(
        "market_segment", isnull("valid_to")
    )
    assert_rows(
        history_df, [("BUILDING", False), ("AUTOMOBILE", True), ("MACHINERY", True)]
    )
    freshness_df = (
        warehouse.audit("freshness").groupBy("status").agg(count("max_loaded_at"))
    )
    assert_rows(freshness_df, [("pass", 6)])


def test_gated_daily_run_skips_models_downstream_of_stale_source(
    spark, warehouse, sources, tmp_path
):
    set_up_raw_layer(warehouse, sources)
    write_landing_file(tmp_path, "orders/day1/a.csv.gz", order_record(1))
    result = run_daily_pipeline(
        warehouse, LandingArea(spark, tmp_path), BuildOptions(gate=True)
    )
    assert result.outcomes["dim_customers"].is_built
    assert result.models_with(SKIPPED)[0] == "stg_line_items"
    causes_df = (
        run_graphs.find_skip_causes(warehouse.runs()).groupBy("cause_id").count()
    )
    assert_rows(causes_df, [("source.martwright.lineitem", 5)])


def test_gated_daily_refresh_skips_models_then_catches_up(spark, tmp_path):
    first, second, third = (datasets.JULY + timedelta(days=n) for n in (0, 3, 4))
    tables = datasets.make_clean_tables() | {
        "vetted_customer": [
            customer(1, _loaded_at=first),
            customer(2, _loaded_at=third),
        ],
        "vetted_orders": [order(1), order(2, customer=2, loaded=second)],
        "vetted_lineitem": [line(1), line(2, loaded=third)],
    }
    data_dir = datasets.write_data_folder(tmp_path, tables)
    results_df = gated_daily_refresh(spark, data_dir, [first, second, third])

    def get_run_history(node: str) -> list[tuple]:
        return [
            tuple(row)[2:] for row in sorted(results_df.collect()) if row.node == node
        ]

    assert results_df.count() == 3 * 16
    assert [status for status, *_ in get_run_history("lineitem")] == [
        "pass",
        "error",
        "pass",
    ]
    assert get_run_history("stg_line_items")[1] == ("skipped", None, None, None)
    assert get_run_history("stg_orders")[1] == ("fail", 1, None, None)
    expected_history = [
        ("pass", 0, 1, 100),
        ("skipped", None, 1, 100),
        ("pass", 0, 2, 200),
    ]
    assert get_run_history("fct_orders") == expected_history


def test_another_session_reads_every_published_model_by_name(spark, tmp_path, sources):
    warehouse = Warehouse(spark, tmp_path / "it's a warehouse")
    set_up_raw_layer(warehouse, sources)
    for name in ("orders", "lineitem"):
        warehouse.raw(name).append(sources[name])
    build_and_publish(warehouse, "trial").raise_errors()
    correction_df = make_table_df(
        spark, "raw_lineitem", [line(2, price="7", loaded=datasets.AUGUST)]
    )
    warehouse.raw("lineitem").append(correction_df)
    assert spark.newSession().table("trial_staging.stg_line_items").count() == 4

    result = build_and_publish(warehouse, "trial").raise_errors()
    new_session = spark.newSession()
    for name, outcome in result.outcomes.items():
        published_df = new_session.table(
            f"{schema_name(outcome.model, 'trial')}.{name}"
        )
        assert published_df.dtypes[: len(outcome.rows.columns)] == outcome.rows.dtypes
        assert_rows(published_df.select(*outcome.rows.columns), outcome.rows.collect())
    assert (
        new_session.sql(
            "SELECT sum(net_amount) FROM trial_marts.fct_order_items"
        ).first()[0]
        == 157
    )
    assert not warehouse.table("fct_orders").exists()


def test_change_review_is_isolated_from_production_and_cleans_up(
    spark, warehouse, sources, tmp_path, monkeypatch
):
    def exclude_small_orders(items, orders):
        return (
            marts.order_fact(items, orders)
            .filter("net_amount > 100")
            .drop("order_priority")
        )

    build_models(warehouse, sources)
    review_dir = OwnFolder(spark, str(tmp_path), "review")
    monkeypatch.setattr(review, "work_folder", lambda spark, label: review_dir)
    files = sorted(tmp_path.rglob("*"))
    view_count = spark.sql("SHOW VIEWS").count()

    report_df = review.review_change(
        warehouse, sources, {"fct_orders": exclude_small_orders}
    )
    expected = [
        ("fct_orders", True, "pass", "order_priority", 2, 1, 1, 0, 0, 0),
        ("agg_monthly_revenue", False, "pass", "", 2, 1, 1, 0, 0, 0),
    ]
    assert_rows(report_df, expected)
    assert (sorted(tmp_path.rglob("*")), spark.sql("SHOW VIEWS").count()) == (
        files,
        view_count,
    )
    with pytest.raises(ValueError, match="existing models"):
        review.review_change(
            warehouse, sources, {"no_such_model": exclude_small_orders}
        )


def test_change_review_shows_order_deduplication_reduces_failures(spark, awkward_dir):
    report = {
        row.relation: row for row in change_review_build(spark, awkward_dir).collect()
    }
    assert "dim_parts" not in report and "agg_monthly_revenue" in report
    orders_diff = report["stg_orders"]
    assert orders_diff.rows_added == 0 < orders_diff.rows_removed
    assert (
        orders_diff.production_rows - orders_diff.rows_removed
        == orders_diff.proposed_rows
    )
    assert orders_diff.proposed_failures < orders_diff.production_failures
