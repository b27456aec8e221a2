"""Product analytics: revenue by brand and top parts by region."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count_distinct, desc

from martwright.functions.times import month_start
from martwright.models.marts import collapsed_items
from martwright.operators.joins import (
    COPIES_COLUMN,
    deduplicate_with_counts,
    join_lookup,
    weighted_sum,
)
from martwright.operators.ordered import top_n_per_group


def compute_brand_revenue(
    lines: DataFrame, orders: DataFrame, parts: DataFrame
) -> DataFrame:
    """Aggregate monthly sales by manufacturer and brand. Unmatched parts are grouped under null."""
    items = collapsed_items(
        lines, orders, month_start("order_date").alias("order_month")
    )
    return (
        items.join(
            parts.select("part_key", "manufacturer", "brand"), "part_key", "left"
        )
        .groupBy("order_month", "manufacturer", "brand")
        .agg(
            F.sum(COPIES_COLUMN).alias("line_count"),
            count_distinct("order_key").alias("order_count"),
            weighted_sum("quantity", "decimal(22,2)").alias("total_quantity"),
            weighted_sum("discount_amount", "decimal(35,4)").alias("discount_amount"),
            weighted_sum("net_amount", "decimal(36,4)").alias("net_revenue"),
        )
    )


def get_top_parts(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    parts: DataFrame,
    top_n: int = 10,
) -> DataFrame:
    """Return the top parts by net revenue per customer region, breaking ties by lowest part key.

    Line items are aggregated before the join to `parts`, so a hot key has only one row per region.
    Parts missing from `parts` are excluded.
    """
    customer_regions = deduplicate_with_counts(customers, "customer_key", "region_name")
    orders_with_region = join_lookup(orders, customer_regions, "customer_key")
    sales = (
        collapsed_items(lines, orders_with_region, "region_name")
        .filter(col("net_amount").isNotNull())
        .groupBy("region_name", "part_key")
        .agg(
            F.sum(COPIES_COLUMN).alias("line_count"),
            weighted_sum("net_amount", "decimal(36,4)").alias("net_revenue"),
        )
        .join(parts.select("part_key", "part_name"), "part_key")
    )
    top_parts = top_n_per_group(
        sales, ["region_name"], [desc("net_revenue"), asc("part_key")], top_n
    )
    return top_parts.select(
        "region_name", "place", "part_key", "part_name", "line_count", "net_revenue"
    )
