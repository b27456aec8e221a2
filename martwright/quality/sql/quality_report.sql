-- uses: check_unique, check_not_null, check_accepted_values, check_relationships
-- uses: check_accepted_range, check_net_amount, check_order_totals
WITH keys (relation, column_name) AS (
    VALUES
        ('stg_orders', 'order_key'), ('stg_line_items', 'order_item_key'),
        ('stg_customers', 'customer_key'), ('fct_order_items', 'order_item_key'),
        ('fct_orders', 'order_key'), ('dim_customers', 'customer_key')
), required AS (
    SELECT * FROM keys
    UNION ALL VALUES ('stg_orders', 'customer_key'), ('dim_customers', 'region_name')
), counted (relation, column_name, check_name, failures) AS (
    SELECT *, 'unique', (SELECT count(*) FROM check_unique v WHERE v.relation = keys.relation)
    FROM keys
    UNION ALL
    SELECT r.relation, r.column_name, 'not_null', count(v.relation)
    FROM required r LEFT JOIN check_not_null v USING (relation, column_name) GROUP BY ALL
    UNION ALL
    SELECT r.relation, 'customer_key', 'relationships', count(v.relation)
    FROM (VALUES ('stg_orders'), ('fct_orders')) r (relation)
    LEFT JOIN check_relationships v USING (relation) GROUP BY ALL
    UNION ALL
    SELECT 'stg_orders', 'order_status', 'accepted_values', count(*)
    FROM check_accepted_values WHERE column_name = 'order_status'
    UNION ALL
    SELECT 'stg_line_items', 'discount_rate', 'accepted_range', count(*) FROM check_accepted_range
    UNION ALL
    SELECT 'fct_order_items', 'net_amount', 'not_negative', count(*) FROM check_net_amount
    UNION ALL
    SELECT 'fct_orders', 'total_price', 'matches_lines', count(*) FROM check_order_totals
)
SELECT *, status: if(failures = 0, 'pass', 'fail') FROM counted
