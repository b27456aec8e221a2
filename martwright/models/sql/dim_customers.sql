SELECT
    customer_key: c_custkey,
    customer_name: c_name,
    market_segment: c_mktsegment,
    account_balance: c_acctbal,
    nation_name: (SELECT n_name FROM raw_nation WHERE n_nationkey = c_nationkey),
    region_name: (
        SELECT r_name FROM raw_nation JOIN raw_region ON r_regionkey = n_regionkey
        WHERE n_nationkey = c_nationkey
    ),
    first_order_date: (SELECT min(o_orderdate) FROM raw_orders WHERE o_custkey = c_custkey),
    most_recent_order_date: (SELECT max(o_orderdate) FROM raw_orders WHERE o_custkey = c_custkey),
    lifetime_orders: (SELECT count(*) FROM raw_orders WHERE o_custkey = c_custkey)
FROM raw_customer
