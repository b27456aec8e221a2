"""Revenue analytics: restatements, deduplication, segment attribution and forecasting."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    greatest,
    lit,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from martwright.functions.times import month_start, calendar_months_between
from martwright.models import marts
from martwright.operators.history import is_valid_at
from martwright.operators.joins import deduplicate_with_counts, weighted_sum
from martwright.operators.ordered import max_row_per_key


def compute_restatements(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute incremental and cumulative net revenue by order month and load date.

    A line item counts from the later of its own load date and its order header's. Both sides are
    pre-aggregated by order and load date, so even the largest order has one row per day per side.
    """
    load_date = col("_loaded_at").cast("date")
    line_loads = (
        marts.priced_lines(lines)
        .groupBy("order_key", load_date.alias("line_day"))
        .agg(count("*").alias("line_count"), F.sum("net_amount").alias("net_amount"))
    )
    order_month = month_start("order_date").alias("order_month")
    header_loads = deduplicate_with_counts(
        orders, "order_key", order_month, load_date.alias("header_day")
    )
    daily_increments = (
        line_loads.join(header_loads, "order_key")
        .groupBy("order_month", greatest("line_day", "header_day").alias("load_date"))
        .agg(
            weighted_sum("line_count", "bigint").alias("line_count"),
            zeroifnull(weighted_sum("net_amount", "decimal(38,4)")).alias("net_added"),
        )
    )
    cumulative_window = Window.partitionBy("order_month").orderBy("load_date")
    return daily_increments.withColumn(
        "net_to_date", F.sum("net_added").over(cumulative_window)
    )


def compute_deduplicated_revenue(
    lines: DataFrame, current_orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute the monthly revenue summary, counting each order, line item and customer once.

    `current_orders` must have one row per order. The latest load of each line item is used, with
    ties broken by highest price, discount and tax. If a customer's rows conflict on region or
    segment, that column is set to null so the revenue is retained without being misattributed.
    """
    order_cols = ["_loaded_at", "extended_price", "discount_rate", "tax_rate"]
    order_cols += ["quantity", "commit_date", "receipt_date"]
    current_lines = max_row_per_key(lines, ["order_key", "line_number"], order_cols)

    def unique_value_or_null(name: str) -> Column:
        is_consistent = (F.min(name) == F.max(name)) & (count(name) == count("*"))
        return when(is_consistent, F.min(name)).alias(name)

    deduplicated_customers = customers.groupBy("customer_key").agg(
        unique_value_or_null("region_name"), unique_value_or_null("market_segment")
    )
    orders = marts.order_fact(marts.priced_lines(current_lines), current_orders)
    return marts.monthly_revenue(orders, deduplicated_customers)


def compute_revenue_by_historic_segment(
    order_fact: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute monthly revenue by customer segment as of the start of the order date.

    Orders that predate a customer's first version use that version. Orders are aggregated by
    customer and day before the point-in-time join, limiting a hot key to one row per day.
    """
    daily_totals = (
        order_fact.filter(col("order_date").isNotNull())
        .groupBy("customer_key", "order_date")
        .agg(
            count("*").alias("order_count"),
            F.sum("net_amount").alias("net_revenue"),
            F.sum("total_amount").alias("gross_revenue_incl_tax"),
        )
    )
    is_first = (
        row_number().over(Window.partitionBy("customer_key").orderBy("valid_from")) == 1
    )
    versions = history.select(
        "customer_key",
        "market_segment",
        "valid_from",
        "valid_to",
        is_first.alias("is_first"),
    )
    day_start = col("order_date").cast("timestamp_ntz")
    measures = ["order_count", "net_revenue", "gross_revenue_incl_tax"]
    return (
        daily_totals.join(versions, "customer_key")
        .filter(
            is_valid_at(day_start) | (col("is_first") & (day_start < col("valid_from")))
        )
        .groupBy(month_start("order_date").alias("order_month"), "market_segment")
        .agg(*[F.sum(name).alias(name) for name in measures])
    )


def forecast_revenue_trend(
    monthly_revenue: DataFrame, first_month: date, months: int, horizon: int = 3
) -> DataFrame:
    """Forecast `horizon` months of revenue per region and segment with a least-squares trend.

    The fit covers `months` months from `first_month`, treating missing months as zero revenue.
    All series therefore share the same x values, so each fit needs only two exact sums and no
    gap filling.
    """
    if months < 2:
        raise ValueError("a trend needs at least two months")
    x = calendar_months_between(lit(first_month), col("order_month"))
    x_mean = (months - 1) / 2
    x_sum_squares = months * (months**2 - 1) / 12
    # Weight by 2 * (x - x_mean), which is always an integer, so the sum stays an exact decimal.
    cross_product_sum = zeroifnull(
        F.sum((2 * x - (months - 1)) * col("net_revenue"))
    ).cast("double")
    total = zeroifnull(F.sum("net_revenue")).cast("double")
    trends = (
        monthly_revenue.filter(x.between(0, months - 1))
        .groupBy("region_name", "market_segment")
        .agg(
            (cross_product_sum / (2 * x_sum_squares)).alias("monthly_trend"),
            (total / months).alias("mean"),
        )
    )
    forecast = col("mean") + col("monthly_trend") * (col("x") - x_mean)
    forecast_offsets = explode(sequence(lit(months), lit(months + horizon - 1)))
    return trends.withColumn("x", forecast_offsets).select(
        "region_name",
        "market_segment",
        add_months(lit(first_month), "x").alias("forecast_month"),
        "monthly_trend",
        forecast.alias("forecast_net_revenue"),
    )
