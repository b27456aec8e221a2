SELECT
    order_key: o_orderkey,
    customer_key: o_custkey,
    order_status_code: o_orderstatus,
    order_status: MAP {'F': 'fulfilled', 'O': 'open', 'P': 'partially_fulfilled'}[o_orderstatus],
    total_price: o_totalprice,
    order_date: o_orderdate,
    order_priority: o_orderpriority,
    clerk_name: o_clerk,
    ship_priority: o_shippriority,
    _loaded_at
FROM raw_orders
