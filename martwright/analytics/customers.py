"""Customer analytics: cohort retention, active customer counts and segment migration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    equal_null,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    month,
    row_number,
    year,
)

from martwright.functions.sketches import distinct_sketch
from martwright.functions.times import month_start, calendar_months_between
from martwright.operators.joins import deduplicate_with_counts, weighted_sum


def compute_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly retention by first-order cohort, for customers present in `customers`.

    Each customer's orders are reduced to a set of months before the shuffle, regardless of volume.
    """
    active_months = (
        orders.filter(col("order_date").isNotNull())
        .groupBy("customer_key")
        .agg(collect_set(month_start("order_date")).alias("months"))
        .join(customers.select("customer_key").distinct(), "customer_key")
        .select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
    )
    months_since = calendar_months_between(col("cohort_month"), col("month"))
    # The whole cohort is active in its first month, so the maximum count equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        active_months.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def estimate_active_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate monthly and rolling three-month distinct ordering customers per region.

    The rolling estimate merges the monthly HLL sketches, so orders are read and shuffled only once.
    """
    customer_order_counts = (
        orders.filter(col("order_date").isNotNull())
        .groupBy("customer_key", month_start("order_date").alias("order_month"))
        .agg(count("*").alias("order_count"))
    )
    monthly_sketches = (
        customer_order_counts.join(
            deduplicate_with_counts(customers, "customer_key", "region_name"),
            "customer_key",
        )
        .groupBy("order_month", "region_name")
        .agg(
            weighted_sum("order_count", "bigint").alias("order_count"),
            distinct_sketch("customer_key").alias("sketch"),
        )
    )
    month_index = year("order_month") * 12 + month("order_month")
    rolling_window = (
        Window.partitionBy("region_name").orderBy(month_index).rangeBetween(-2, 0)
    )
    merged_sketch = hll_union_agg("sketch").over(rolling_window)
    return monthly_sketches.select(
        "order_month",
        "region_name",
        "order_count",
        hll_sketch_estimate("sketch").alias("active_customers"),
        hll_sketch_estimate(merged_sketch).alias("active_customers_3m"),
    )


def compute_segment_migration(history: DataFrame) -> DataFrame:
    """Aggregate customer counts and account balances by snapshot and segment transition."""
    version_window = Window.partitionBy("customer_key").orderBy("valid_from")
    transitions = history.select(
        col("valid_from").alias("changed_at"),
        lag("market_segment").over(version_window).alias("from_segment"),
        col("market_segment").alias("to_segment"),
        row_number().over(version_window).alias("version"),
        "account_balance",
    )
    return (
        transitions.filter(
            (col("version") > 1) & ~equal_null("from_segment", "to_segment")
        )
        .groupBy("changed_at", "from_segment", "to_segment")
        .agg(
            count("*").alias("customer_count"),
            F.sum("account_balance").alias("balance_moved"),
        )
    )
