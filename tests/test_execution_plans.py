"""Test the execution plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rand, when

from martwright.catalog import QUERIES
from martwright.models import marts
from martwright.models.dataset import Dataset
from martwright.operators.joins import join_lookup
from martwright.operators.upsert import filter_newer_than
from tests.datasets import (
    AUGUST,
    make_clean_tables,
    customer,
    line,
    order,
    write_data_folder,
)


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture(scope="module")
def cramped(spark):
    """Return a session that simulates large data: no auto-broadcast and an 8 KB skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    return session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_applies_between_aggregations_on_join_key(cramped, plan_of, how):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = cramped.range(30_000, numPartitions=8).select(
        key.alias("key"), rand(1).alias("value")
    )
    joined_df = join_lookup(df, df.groupBy("key").count(), "key", how)
    totals_df = joined_df.groupBy("key").agg(F.sum(F.hash(*joined_df.columns)))
    result_df = joined_df if how == "left_anti" else totals_df
    result_df.collect()
    assert "skew=true" in plan_of(result_df)


def test_skew_join_applies_before_grouping_items_by_order(cramped, clean_dir, plan_of):
    def generate_rows(template_df: DataFrame, order_key: Column) -> DataFrame:
        fields = template_df.drop("order_key").schema
        null_cols = [
            lit(None).cast(field.dataType).alias(field.name) for field in fields
        ]
        return cramped.range(90_000, numPartitions=8).select(
            order_key.alias("order_key"), *null_cols
        )

    dataset = Dataset(cramped, clean_dir)
    lines_df = generate_rows(
        dataset.stg_line_items, when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    lines_df = lines_df.withColumn("quantity", rand(1))
    totals_df = marts.order_totals(
        marts.order_items(lines_df, generate_rows(dataset.stg_orders, col("id")))
    )
    skewed_order_df = totals_df.filter("item_count > 1")
    assert [row.item_count for row in skewed_order_df.collect()] == [30_000]
    assert "skew=true" in plan_of(skewed_order_df)


def test_hot_key_in_every_table_is_counted_without_join_explosion(spark, tmp_path):
    copies = 40_000
    hot_key_rows = {
        "raw_orders": order(1),
        "raw_lineitem": line(1),
        "raw_customer": customer(1),
    }
    tables = make_clean_tables() | {
        name: [row] * copies for name, row in hot_key_rows.items()
    }
    data_dir = write_data_folder(tmp_path, tables)

    (revenue,) = QUERIES["agg_monthly_revenue"](spark, data_dir).collect()
    assert (revenue.order_count, revenue.net_revenue) == (copies**2, 100 * copies**4)
    duplicates_df = QUERIES["check_unique"](spark, data_dir).filter(
        "relation = 'fct_order_items'"
    )
    assert duplicates_df.first().n_records == copies**2
    assert (
        QUERIES["merge_rejected_keys"](spark, data_dir).first().n_records == copies**2
    )


def test_monthly_revenue_prunes_unused_columns(spark, sample_dir, plan_of):
    plan = plan_of(Dataset(spark, sample_dir).agg_monthly_revenue)
    scanned_cols = set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan)))
    )
    assert {name for name in scanned_cols if name[0] in "lo_"} == {
        "l_orderkey",
        "l_extendedprice",
        "l_discount",
        "l_tax",
        "o_orderkey",
        "o_custkey",
        "o_orderdate",
    }


def test_high_water_mark_filter_is_pushed_down_to_line_scan(spark, sample_dir, plan_of):
    delta_df = filter_newer_than(
        Dataset(spark, sample_dir).order_items_enriched, "_loaded_at", AUGUST
    )
    assert re.search(r"PushedFilters: .*GreaterThan\(_loaded_at", plan_of(delta_df))


@pytest.mark.parametrize(
    "name, wanted",
    [
        ("credits_by_day", r"PushedFilters: .*GreaterThanOrEqual\(start_time"),
        ("budget_thresholds", r"PushedFilters: .*EqualTo\(warehouse_name"),
        ("check_accepted_range", r"PushedFilters: .*LessThan\(l_discount"),
        ("slowest_queries", "TakeOrderedAndProject"),
        ("top_parts_by_region", r"row_number\(\), 10, Partial"),
    ],
)
def test_filters_and_limits_apply_before_shuffle(
    spark, sample_dir, plan_of, name, wanted
):
    assert re.search(wanted, plan_of(QUERIES[name](spark, sample_dir)))


@pytest.mark.parametrize(
    "name", ["run_summary", "run_problems", "run_slowest_nodes", "run_critical_path"]
)
def test_run_reports_avoid_redundant_parsing_and_shuffles(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert "Exchange" not in plan
    parsed_schemas = re.findall(r"from_json\((StructField\(seal.*?)concat", plan)
    assert (
        0
        < len(parsed_schemas)
        == len(set(parsed_schemas))
        == plan.count('concat({"seal')
    )


@pytest.mark.parametrize(
    "name", ["quality_report", "revenue_by_historic_segment", "credits_by_query_tag"]
)
def test_joins_need_no_broadcast_cross_join_or_python_udf(
    cramped, sample_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](cramped, sample_dir))
    assert not re.search("Broadcast|Cartesian|EvalPython", plan)


def test_quality_report_scans_lines_and_orders_at_most_twice(
    cramped, sample_dir, plan_of
):
    plan = plan_of(QUERIES["quality_report"](cramped, sample_dir))
    assert (
        plan.count("raw_lineitem.parquet") <= 2
        and plan.count("raw_orders.parquet") <= 2
    )
    assert "md5" not in plan
