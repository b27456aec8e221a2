-- uses: stg_customers, fct_orders, dim_customers
SELECT relation, key_value, n_records: count(*)
FROM (
    SELECT relation: 'stg_orders', key_value: order_key::VARCHAR FROM stg_orders
    UNION ALL SELECT 'stg_line_items', order_item_key FROM stg_line_items
    UNION ALL SELECT 'stg_customers', customer_key::VARCHAR FROM stg_customers
    UNION ALL SELECT 'fct_order_items', order_item_key FROM order_items_enriched
    UNION ALL SELECT 'fct_orders', order_key::VARCHAR FROM fct_orders
    UNION ALL SELECT 'dim_customers', customer_key::VARCHAR FROM dim_customers
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
