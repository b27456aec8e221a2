SELECT
    order_key: l_orderkey,
    line_number: l_linenumber,
    net_amount: (l_extendedprice::DECIMAL(20, 2) * (1 - l_discount))::DECIMAL(26, 4),
    _loaded_at,
    _source_file
FROM raw_lineitem
WHERE NOT EXISTS (SELECT 1 FROM raw_orders WHERE o_orderkey = l_orderkey)
