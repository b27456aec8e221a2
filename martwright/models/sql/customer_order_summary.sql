SELECT
    customer_key: o_custkey,
    first_order_date: min(o_orderdate),
    most_recent_order_date: max(o_orderdate),
    lifetime_orders: count(*)
FROM raw_orders
GROUP BY ALL
