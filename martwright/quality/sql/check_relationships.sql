WITH strays AS (
    SELECT order_key: o_orderkey, customer_key: o_custkey
    FROM raw_orders ANTI JOIN raw_customer ON c_custkey = o_custkey
    WHERE o_custkey IS NOT NULL
)
SELECT relation: 'stg_orders', * FROM strays
UNION ALL
SELECT 'fct_orders', * FROM strays SEMI JOIN raw_lineitem ON l_orderkey = order_key
