-- uses: stg_customers, fct_orders, dim_customers
SELECT relation: 'stg_orders', column_name: 'order_key', order_key, customer_key
FROM stg_orders WHERE order_key IS NULL
UNION ALL SELECT 'stg_orders', 'customer_key', order_key, customer_key
FROM stg_orders WHERE customer_key IS NULL
UNION ALL SELECT 'stg_line_items', 'order_item_key', order_key, NULL
FROM stg_line_items WHERE order_item_key IS NULL
UNION ALL SELECT 'stg_customers', 'customer_key', NULL, customer_key
FROM stg_customers WHERE customer_key IS NULL
UNION ALL SELECT 'fct_order_items', 'order_item_key', order_key, customer_key
FROM order_items_enriched WHERE order_item_key IS NULL
UNION ALL SELECT 'fct_orders', 'order_key', order_key, customer_key
FROM fct_orders WHERE order_key IS NULL
UNION ALL SELECT 'dim_customers', 'customer_key', NULL, customer_key
FROM dim_customers WHERE customer_key IS NULL
UNION ALL SELECT 'dim_customers', 'region_name', NULL, customer_key
FROM dim_customers WHERE region_name IS NULL
