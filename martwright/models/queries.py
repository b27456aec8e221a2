"""Entry points that run the models against a data directory.

Views are registered as temporary views under their model names. Tables are written to a new path
in the cluster's shared directory, then read back and returned.
"""

from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martwright.functions.times import timestamp_ntz_literal
from martwright.models import latest_orders, marts
from martwright.models.customer_history import (
    get_customers_as_of,
    history_table,
    take_snapshot,
)
from martwright.models.dataset import Dataset
from martwright.models.line_fact import LineFact
from martwright.models.staging import stage_customers
from martwright.operators.upsert import update_where
from martwright.sources.stored import new_scratch_path, new_scratch_table
from martwright.sources.tables import read_table

# Incremental models are replayed as of each of these times, followed by a final run on all data.
RUN_TIMES = (datetime(1998, 8, 1), datetime(1998, 9, 1))


def stg_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage order headers with business column names and a decoded status."""
    return _materialize_as_view(spark, sf_dir, "stg_orders")


def stg_line_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage order lines with business column names and a surrogate key."""
    return _materialize_as_view(spark, sf_dir, "stg_line_items")


def stg_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage customers with business column names."""
    return _materialize_as_view(spark, sf_dir, "stg_customers")


def stg_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage parts with business column names."""
    return _materialize_as_view(spark, sf_dir, "stg_parts")


def stg_suppliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage suppliers with business column names."""
    return _materialize_as_view(spark, sf_dir, "stg_suppliers")


def order_items_enriched(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each line with its header, five monetary amounts and a late-delivery flag."""
    return _materialize_as_view(spark, sf_dir, "order_items_enriched")


def line_amounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the amounts and late-delivery flag for every line, including lines without a header."""
    priced_lines = marts.priced_lines(Dataset(spark, sf_dir).stg_line_items)
    return priced_lines.select(
        "order_key", "line_number", *marts.AMOUNTS, "is_late_delivery"
    )


def order_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate lines by order key, counting each line once regardless of the header count."""
    return marts.order_totals(marts.priced_lines(Dataset(spark, sf_dir).stg_line_items))


def customer_geography(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all customers with their nation and region names."""
    return _materialize_as_view(spark, sf_dir, "customer_geography")


def customer_order_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return first and latest order dates and order count per customer key, including orphan keys."""
    return marts.customer_order_summary(Dataset(spark, sf_dir).stg_orders)


def fct_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the order fact table by joining each header to its line totals."""
    return _materialize_as_table(spark, sf_dir, "fct_orders")


def dim_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the customer dimension with geography and a summary of each customer's orders."""
    return _materialize_as_table(spark, sf_dir, "dim_customers")


def dim_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the part dimension."""
    return _materialize_as_table(spark, sf_dir, "dim_parts")


def agg_monthly_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate order counts and revenue by month, region and market segment."""
    return _materialize_as_table(spark, sf_dir, "agg_monthly_revenue")


def orders_with_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return order amounts denormalized with current customer attributes for reporting."""
    data = Dataset(spark, sf_dir)
    return marts.orders_with_customer(data.fct_orders, data.customer_geography)


def fct_order_items(
    spark: SparkSession, sf_dir: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Build the line fact incrementally, with each run replacing the rows for its incoming keys."""
    return _build_refreshed_line_fact(Dataset(spark, sf_dir), run_times).read()


def fct_order_items_merge(
    spark: SparkSession, sf_dir: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Build the line fact with one row per key, using merges that reject duplicate keys."""
    return _build_merged_line_fact(Dataset(spark, sf_dir), run_times).read()


def merge_rejected_keys(
    spark: SparkSession, sf_dir: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Return the keys rejected by each merge, which the source must resend without duplicates."""
    return _build_merged_line_fact(Dataset(spark, sf_dir), run_times).rejected_keys()


def fct_order_items_backfill(
    spark: SparkSession,
    sf_dir: str,
    first_month: date = date(1998, 7, 1),
    last_month: date = date(1998, 8, 1),
) -> DataFrame:
    """Return the incremental line fact after backfilling a range of order months."""
    data = Dataset(spark, sf_dir)
    fact = _build_refreshed_line_fact(data, RUN_TIMES)
    items = marts.order_items_for_months(
        data.stg_line_items, data.stg_orders, first_month, last_month
    )
    fact.backfill(items, first_month, last_month)
    return fact.read()


def line_fact_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the incremental line fact and return its storage statistics by month."""
    fact = _build_refreshed_line_fact(Dataset(spark, sf_dir), RUN_TIMES)
    fact.compact()
    return fact.storage_by_month()


def orders_latest_upsert(
    spark: SparkSession, sf_dir: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Return the latest header per order, upserted incrementally from the append-only raw table."""
    table = latest_orders.latest_orders_table(
        spark, new_scratch_path(spark, "latest_orders")
    )
    pending_orders = read_table(spark, sf_dir, "raw_orders")
    for run_time in run_times:
        is_loaded = col("_loaded_at") < timestamp_ntz_literal(run_time)
        latest_orders.upsert_latest_orders(table, pending_orders.filter(is_loaded))
        pending_orders = pending_orders.filter(~is_loaded)
    latest_orders.upsert_latest_orders(table, pending_orders)
    return table.read()


def order_header_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build each order header's version history from redelivered records in the raw table."""
    return latest_orders.build_header_history(read_table(spark, sf_dir, "raw_orders"))


def snap_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the customer history table by snapshotting each extract in chronological order."""
    table = history_table(spark, new_scratch_path(spark, "snap_customers"))
    extracts = read_table(spark, sf_dir, "customer_extracts")
    run_times = sorted(
        time for (time,) in extracts.select("extracted_at").distinct().collect()
    )
    for run_time in run_times or [datetime.min]:
        extract = extracts.filter(
            col("extracted_at") == timestamp_ntz_literal(run_time)
        )
        take_snapshot(table, stage_customers(extract), run_time)
    return table.read()


def customers_as_of(
    spark: SparkSession, sf_dir: str, moment: datetime = datetime(1998, 8, 12, 2)
) -> DataFrame:
    """Return a point-in-time view of the customer history as of `moment`."""
    return get_customers_as_of(Dataset(spark, sf_dir).snap_customers, moment)


def update_customer_segment(
    spark: SparkSession, sf_dir: str, customer_key: int = 1, segment: str = "AUTOMOBILE"
) -> DataFrame:
    """Return a scratch copy of the raw customer table with one customer's segment updated."""
    table = new_scratch_table(spark, "customer")
    table.replace(read_table(spark, sf_dir, "raw_customer"))
    update_where(
        table, col("c_custkey") == customer_key, {"c_mktsegment": lit(segment)}
    )
    return table.read()


def iter_order_items_per_run(
    data: Dataset,
    run_times: Sequence[datetime],
    model: Callable[[DataFrame, DataFrame], DataFrame] = marts.order_items,
) -> Iterator[DataFrame]:
    """Yield order items built from the data loaded before each run time, then from all data."""
    lines = data.stg_line_items
    orders = data.stg_orders
    for run_time in run_times:
        is_loaded = col("_loaded_at") < timestamp_ntz_literal(run_time)
        yield model(lines.filter(is_loaded), orders.filter(is_loaded))
    yield model(lines, orders)


def _build_refreshed_line_fact(
    data: Dataset, run_times: Sequence[datetime]
) -> LineFact:
    fact = LineFact(data.spark, new_scratch_path(data.spark, "fct_order_items"))
    for items in iter_order_items_per_run(data, run_times):
        fact.refresh(items)
    return fact


def _build_merged_line_fact(data: Dataset, run_times: Sequence[datetime]) -> LineFact:
    fact = LineFact(data.spark, new_scratch_path(data.spark, "fct_order_items"))
    for items in iter_order_items_per_run(data, run_times, marts.unpaired_items):
        fact.merge(items)
    return fact


def _materialize_as_view(spark: SparkSession, sf_dir: str, model: str) -> DataFrame:
    df = getattr(Dataset(spark, sf_dir), model)
    df.createOrReplaceTempView(model)
    return df


def _materialize_as_table(spark: SparkSession, sf_dir: str, model: str) -> DataFrame:
    table = new_scratch_table(spark, model)
    table.replace(getattr(Dataset(spark, sf_dir), model))
    return table.read()
