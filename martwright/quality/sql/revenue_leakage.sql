WITH judged AS (
    SELECT
        *,
        headers: (SELECT count(*) FROM raw_orders WHERE o_orderkey = l_orderkey),
        customers: (
            SELECT count(*) FROM raw_orders JOIN raw_customer ON c_custkey = o_custkey
            WHERE o_orderkey = l_orderkey
        )
    FROM raw_lineitem
)
SELECT
    load_month: date_trunc('month', _loaded_at)::DATE,
    fate: CASE
        WHEN headers = 0 THEN 'no_header'
        WHEN headers > 1 THEN 'repeated_header'
        WHEN customers = 0 THEN 'unknown_customer'
        WHEN customers > 1 THEN 'repeated_customer'
        ELSE 'counted_once'
    END,
    line_count: count(*),
    net_amount: sum(l_extendedprice::DECIMAL(20, 2) * (1 - l_discount))::DECIMAL(36, 4)
FROM judged
GROUP BY ALL
