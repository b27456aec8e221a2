SELECT
    customer_key: o_custkey,
    recency_days: (DATE '1998-10-01' - max(o_orderdate))::INT,
    order_count: count(*),
    total_spent: ifnull(sum(o_totalprice), 0)::DECIMAL(22, 2)
FROM raw_orders SEMI JOIN raw_customer ON c_custkey = o_custkey
WHERE o_orderdate IS NOT NULL
GROUP BY o_custkey
