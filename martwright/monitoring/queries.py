"""Entry points for monitoring reports over the log tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.monitoring import (
    credits,
    loads,
    run_graphs,
    run_trends,
    runs,
    statements,
)
from martwright.monitoring.credits import TRANSFORM_WAREHOUSE
from martwright.sources.tables import REPORT_TIME, read_table


def credits_by_warehouse(
    spark: SparkSession, sf_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return credit usage by warehouse for the last 30 days."""
    return credits.sum_credits_by_warehouse(
        read_table(spark, sf_dir, "metering_history"), as_of
    )


def credits_by_day(
    spark: SparkSession, sf_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the transform warehouse's daily credit usage for the last 30 days."""
    metering = read_table(spark, sf_dir, "metering_history")
    return credits.sum_credits_by_day(metering, TRANSFORM_WAREHOUSE, as_of)


def budget_thresholds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find when the transform warehouse reached each threshold of its monthly credit budget."""
    metering = read_table(spark, sf_dir, "metering_history")
    alerts = credits.find_budget_alerts(
        metering.filter(col("warehouse_name") == TRANSFORM_WAREHOUSE)
    )
    return alerts.select("month", "warehouse_name", "percent", "action", "reached_at")


def credit_spike_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find days when a warehouse's credits exceeded three times its trailing two-week mean."""
    return credits.find_spike_days(read_table(spark, sf_dir, "metering_history"))


def credits_by_query_tag(
    spark: SparkSession, sf_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Allocate the last 30 days of warehouse credits to workloads by query tag."""
    metering = read_table(spark, sf_dir, "metering_history")
    return credits.allocate_credits_by_workload(
        metering, read_table(spark, sf_dir, "query_history"), as_of
    )


def slowest_queries(
    spark: SparkSession, sf_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the 20 slowest model build statements from the last week."""
    history = read_table(spark, sf_dir, "query_history")
    return statements.get_slowest_statements(history, statements.BUILD_TAG, as_of)


def query_shape_costs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cost and partition pruning efficiency of each query pattern."""
    return statements.aggregate_costs_by_pattern(
        read_table(spark, sf_dir, "query_history")
    )


def approx_query_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate median and tail statement runtimes by warehouse and workload tag."""
    return statements.estimate_runtime_percentiles(
        read_table(spark, sf_dir, "query_history")
    )


def query_runtime_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find statements that took more than five times the runtime predicted from their size."""
    return statements.find_runtime_outliers(read_table(spark, sf_dir, "query_history"))


def failed_loads(
    spark: SparkSession, sf_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return file loads from the last week that did not fully succeed."""
    return loads.get_recent_failures(read_table(spark, sf_dir, "copy_history"), as_of)


def load_history(
    spark: SparkSession, sf_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return load attempts for order files from the last 24 hours."""
    return loads.get_recent_attempts(
        read_table(spark, sf_dir, "copy_history"), "ORDERS", as_of
    )


def unresolved_failed_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return files with failed loads and no subsequent successful load."""
    return loads.get_unresolved_failures(read_table(spark, sf_dir, "copy_history"))


def load_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile per-file row counts between the load log and the raw tables."""
    raw_tables = {
        "ORDERS": read_table(spark, sf_dir, "raw_orders"),
        "LINEITEM": read_table(spark, sf_dir, "raw_lineitem"),
    }
    return loads.reconcile_row_counts(
        read_table(spark, sf_dir, "copy_history"), raw_tables
    )


def run_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the node count, problem count and failure flag for each build run."""
    return runs.summary(read_table(spark, sf_dir, "run_artifacts"))


def run_problems(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the unsuccessful nodes across all build runs."""
    return runs.get_unsuccessful_entries(read_table(spark, sf_dir, "run_artifacts"))


def run_slowest_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five slowest nodes in each build run."""
    return runs.get_slowest_nodes(read_table(spark, sf_dir, "run_artifacts"))


def run_unreadable_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return build runs whose result document cannot be parsed, with the reason."""
    return runs.unreadable(read_table(spark, sf_dir, "run_artifacts"))


def run_node_reliability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure flakiness: how often each model or test fails, is skipped or changes outcome across runs."""
    return run_trends.compute_node_reliability(
        runs.explode_results(read_table(spark, sf_dir, "run_artifacts"))
    )


def run_node_slowdowns(
    spark: SparkSession, sf_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Compare each node's build time in the last week with its earlier baseline."""
    entries = runs.explode_results(read_table(spark, sf_dir, "run_artifacts"))
    return run_trends.compute_node_slowdowns(entries, as_of)


def run_skip_causes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trace each skipped node to the failed upstream models or tests that blocked it."""
    return run_graphs.find_skip_causes(read_table(spark, sf_dir, "run_artifacts"))


def run_critical_path(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each run's critical path, which is a lower bound on its build time."""
    return run_graphs.compute_critical_paths(read_table(spark, sf_dir, "run_artifacts"))
