SELECT
    order_key: l_orderkey,
    line_number: l_linenumber,
    line_loaded_at: l._loaded_at,
    customer_key: o_custkey,
    order_date: o_orderdate,
    header_loaded_at: h._loaded_at,
    "matched": o_orderkey IS NOT NULL
FROM raw_lineitem l
LEFT JOIN raw_orders h
  ON o_orderkey = l_orderkey
 AND h._loaded_at BETWEEN l._loaded_at - INTERVAL 7 DAY AND l._loaded_at + INTERVAL 7 DAY
