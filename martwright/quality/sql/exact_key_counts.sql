SELECT
    column_name,
    key_value,
    key_rows: count(*),
    total_rows: (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT
FROM (
    SELECT column_name: 'l_partkey', key_value: l_partkey FROM raw_lineitem
    UNION ALL SELECT 'l_suppkey', l_suppkey FROM raw_lineitem
    UNION ALL SELECT 'o_custkey', o_custkey FROM raw_orders
)
WHERE key_value IS NOT NULL
GROUP BY column_name, key_value
