"""Fact, dimension and revenue summary models built from the staging relations.

Models do not deduplicate: a header delivered twice is counted twice, and the assertions in
`quality` report it. Where only totals are needed, duplicates become weights to avoid join fan-out.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from martwright.functions.orders import is_late, line_amounts
from martwright.functions.times import month_start
from martwright.models.narrow import to_narrow_form, from_narrow_form
from martwright.operators.joins import (
    COPIES_COLUMN,
    deduplicate_with_counts,
    join_lookup,
    split_by_bloom_filter,
    weighted_sum,
)

AMOUNTS = (
    "gross_amount",
    "discount_amount",
    "net_amount",
    "tax_amount",
    "total_amount",
)
REVENUE_GROUP_COLUMNS = ("order_month", "region_name", "market_segment")

# The header columns joined onto each order item, followed by the full order item column list.
ITEM_HEADER_COLUMNS = ("order_key", "customer_key", "order_date", "order_status")
ORDER_ITEM_COLUMNS = (
    "order_item_key",
    "order_key",
    "line_number",
    "customer_key",
    "part_key",
    "supplier_key",
    "order_date",
    "order_status",
    "ship_date",
    "commit_date",
    "receipt_date",
    "ship_mode",
    "return_flag",
    "quantity",
    *AMOUNTS,
    "is_late_delivery",
    "_loaded_at",
)
_ORDER_HEADER_COLUMNS = (*ITEM_HEADER_COLUMNS, "order_priority", "total_price")
_PRICING_EXPRESSIONS = line_amounts("extended_price", "discount_rate", "tax_rate") | {
    "is_late_delivery": is_late("receipt_date", "commit_date")
}


def priced_lines(lines: DataFrame) -> DataFrame:
    """Add the five monetary amounts and the late-delivery flag to staged lines."""
    return lines.withColumns(
        {name: F.expr(expr) for name, expr in _PRICING_EXPRESSIONS.items()}
    )


def order_items(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Join each priced line to every header of its order, dropping lines without a header."""
    headers = orders.select(*ITEM_HEADER_COLUMNS)
    return _join_and_price_lines(headers, lines).select(*ORDER_ITEM_COLUMNS)


def order_items_for_months(
    lines: DataFrame, orders: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Build `order_items` for an order month range, pruning most other lines before the shuffle."""
    orders_in_range = orders.filter(
        month_start("order_date").between(first_month.replace(day=1), last_month)
    )
    candidate_lines, _ = split_by_bloom_filter(
        lines, orders_in_range.select("order_key")
    )
    return order_items(candidate_lines, orders_in_range)


def _join_and_price_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    # Compute the surrogate key and amounts after the join to keep them out of the shuffle.
    return priced_lines(
        from_narrow_form(join_lookup(to_narrow_form(lines), headers, "order_key"))
    )


def order_items_sql(lines: str, orders: str) -> str:
    """Return the view SQL equivalent to `order_items` over the named relations."""
    columns = ", ".join(
        f"{_PRICING_EXPRESSIONS.get(name, name)} AS {name}"
        for name in ORDER_ITEM_COLUMNS
    )
    headers_sql = f"SELECT {', '.join(ITEM_HEADER_COLUMNS)} FROM {orders}"
    return f"SELECT {columns} FROM {lines} JOIN ({headers_sql}) USING (order_key)"


def collapsed_items(
    lines: DataFrame, orders: DataFrame, *header_columns: str | Column
) -> DataFrame:
    """Build `order_items` for aggregation, counting headers with equal `header_columns` as `copies`."""
    return priced_lines(
        join_lookup(
            lines,
            deduplicate_with_counts(orders, "order_key", *header_columns),
            "order_key",
        )
    )


def unpaired_items(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Build `order_items` for a merge: one row per line, with its order's header count as `copies`.

    A merge rejects the lines of an order with multiple headers, so it needs the match count but
    not the join fan-out. Only rows with `copies` = 1 are guaranteed to hold a real header's values.
    """
    header_aggs = [
        F.min(name).alias(name) for name in ITEM_HEADER_COLUMNS if name != "order_key"
    ]
    headers = orders.groupBy("order_key").agg(
        *header_aggs, count("*").alias(COPIES_COLUMN)
    )
    return _join_and_price_lines(headers, lines).select(
        *ORDER_ITEM_COLUMNS, COPIES_COLUMN
    )


def order_totals(items: DataFrame) -> DataFrame:
    """Aggregate item count, quantity, amounts and late item count by order key."""
    return items.groupBy("order_key").agg(
        count("*").alias("item_count"),
        F.sum("quantity").alias("total_quantity"),
        *[F.sum(amount).alias(amount) for amount in AMOUNTS],
        count_if("is_late_delivery").alias("late_item_count"),
    )


def order_fact(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Join each header to its order's item totals, dropping orders without items.

    Unique headers are co-partitioned with the aggregation. Only the totals of orders that may have
    duplicate headers are shuffled a second time, so that a skewed key can be split across tasks.
    """
    if items.schema["order_key"].dataType != orders.schema["order_key"].dataType:
        # Equal keys of different types hash differently, so the Bloom filter would separate them.
        return _join_headers_with_totals(order_totals(items), orders)
    duplicate_keys = (
        deduplicate_with_counts(orders, "order_key")
        .filter(col(COPIES_COLUMN) > 1)
        .drop(COPIES_COLUMN)
    )
    candidate_items, other_items = split_by_bloom_filter(items, duplicate_keys)
    candidate_headers, unique_headers = split_by_bloom_filter(
        orders.select(*_ORDER_HEADER_COLUMNS), duplicate_keys
    )
    joined = unique_headers.join(order_totals(other_items), "order_key")
    return joined.unionByName(
        _join_headers_with_totals(order_totals(candidate_items), candidate_headers)
    )


def order_fact_from_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute `order_fact(order_items(lines, orders), orders)` without building the items.

    Lines are pre-aggregated by order before any shuffle. In `order_items`, each line appears once
    per header of its order, so the totals are multiplied by the header count.
    """
    totals = order_totals(priced_lines(lines))
    scaled_columns = {
        field.name: (col(field.name) * col(COPIES_COLUMN)).cast(field.dataType)
        for field in totals.schema
        if field.name != "order_key"
    }
    per_order = totals.join(deduplicate_with_counts(orders, "order_key"), "order_key")
    return _join_headers_with_totals(
        per_order.withColumns(scaled_columns).drop(COPIES_COLUMN), orders
    )


def _join_headers_with_totals(totals: DataFrame, orders: DataFrame) -> DataFrame:
    return join_lookup(orders.select(*_ORDER_HEADER_COLUMNS), totals, "order_key")


def customer_geography(
    customers: DataFrame, nations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Enrich customers with their nation and region names, which are null when unknown."""
    geography = nations.join(regions, "region_key", "left")
    return customers.join(geography, "nation_key", "left").select(
        "customer_key",
        "customer_name",
        "market_segment",
        "account_balance",
        "nation_name",
        "region_name",
    )


def customer_order_summary(orders: DataFrame) -> DataFrame:
    """Return the first and latest order dates and the header row count for each customer key."""
    return orders.groupBy("customer_key").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("most_recent_order_date"),
        count("*").alias("lifetime_orders"),
    )


def customer_dimension(
    customers: DataFrame, nations: DataFrame, regions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Enrich every customer row with geography and an order summary, including orders without lines."""
    with_geography = customer_geography(customers, nations, regions)
    with_summary = join_lookup(
        with_geography, customer_order_summary(orders), "customer_key", "left"
    )
    return with_summary.fillna({"lifetime_orders": 0})


def part_dimension(parts: DataFrame) -> DataFrame:
    """Return all staged parts, including those never ordered."""
    return parts


def orders_with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Join the order fact to each customer's current name, geography and segment."""
    order_amounts = orders.select(
        "order_key",
        "customer_key",
        "order_date",
        "order_status",
        "net_amount",
        "total_amount",
    )
    customer_columns = ["customer_name", "nation_name", "region_name", "market_segment"]
    return join_lookup(
        order_amounts,
        customers.select("customer_key", *customer_columns),
        "customer_key",
    )


def monthly_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate the order fact by order month and the customer's current region and market segment.

    Both revenue measures are net of discount; `gross_revenue_incl_tax` also includes tax.
    """
    per_customer = orders.groupBy(
        "customer_key", month_start("order_date").alias("order_month")
    ).agg(
        count("*").alias("order_count"),
        F.sum("net_amount").alias("net_amount"),
        F.sum("total_amount").alias("total_amount"),
    )
    # Pre-aggregating by customer and month avoids join skew: even a hot key has only a few rows.
    joined = per_customer.join(_customer_groups(customers), "customer_key")
    return _revenue_summary(joined, "order_count")


def revenue_groups_by_order(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Map each order key to its revenue groups, with `copies` as a line's weight in each group."""
    month = month_start("order_date").alias("order_month")
    headers = orders.select("order_key", "customer_key", month)
    joined = join_lookup(headers, _customer_groups(customers), "customer_key")
    return deduplicate_with_counts(joined, "order_key", *REVENUE_GROUP_COLUMNS)


def revenue_by_order(lines: DataFrame) -> DataFrame:
    """Aggregate staged lines into a line count, net amount and total amount per order key."""
    totals = order_totals(priced_lines(lines)).withColumnRenamed(
        "item_count", "line_count"
    )
    return totals.select("order_key", "line_count", "net_amount", "total_amount")


def line_revenue(order_revenue: DataFrame, revenue_groups: DataFrame) -> DataFrame:
    """Aggregate revenue and line counts by revenue group. Results are additive across batches."""
    return _revenue_summary(
        join_lookup(revenue_groups, order_revenue, "order_key"), "line_count"
    )


def _customer_groups(customers: DataFrame) -> DataFrame:
    return deduplicate_with_counts(
        customers, "customer_key", "region_name", "market_segment"
    )


def _revenue_summary(df: DataFrame, count_column: str) -> DataFrame:
    return df.groupBy(*REVENUE_GROUP_COLUMNS).agg(
        weighted_sum(count_column, "bigint").alias(count_column),
        weighted_sum("net_amount", "decimal(38,4)").alias("net_revenue"),
        weighted_sum("total_amount", "decimal(38,6)").alias("gross_revenue_incl_tax"),
    )
