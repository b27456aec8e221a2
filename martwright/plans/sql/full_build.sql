-- uses: quality_report, agg_monthly_revenue
WITH relations (relation, kind, row_count, net_total) AS (
    SELECT 'order_items_enriched', 'view', count(*), sum(net_amount) FROM order_items_enriched
    UNION ALL SELECT 'stg_orders', 'view', count(*), NULL FROM raw_orders
    UNION ALL SELECT 'stg_line_items', 'view', count(*), NULL FROM raw_lineitem
    UNION ALL SELECT 'stg_customers', 'view', count(*), NULL FROM raw_customer
    UNION ALL SELECT 'stg_parts', 'view', count(*), NULL FROM raw_part
    UNION ALL SELECT 'stg_suppliers', 'view', count(*), NULL FROM supplier
    UNION ALL SELECT 'stg_nations', 'view', count(*), NULL FROM raw_nation
    UNION ALL SELECT 'stg_regions', 'view', count(*), NULL FROM raw_region
    UNION ALL SELECT 'fct_order_items', 'incremental', count(*), sum(net_amount)
    FROM order_items_enriched
    UNION ALL SELECT 'fct_orders', 'table', count(*), sum(net_amount) FROM fct_orders
    UNION ALL SELECT 'dim_customers', 'table', count(*), NULL FROM dim_customers
    UNION ALL SELECT 'dim_parts', 'table', count(*), NULL FROM raw_part
    UNION ALL SELECT 'agg_monthly_revenue', 'table', count(*), sum(net_revenue)
    FROM agg_monthly_revenue
    UNION ALL SELECT 'snap_customers', 'snapshot', count(customer_key), NULL FROM (
        SELECT customer_key FROM (SELECT DISTINCT * FROM stg_customers)
        GROUP BY customer_key HAVING count(*) = 1
    )
)
SELECT r.*, failed_checks: count(*) FILTER (status = 'fail')
FROM relations r LEFT JOIN quality_report USING (relation)
GROUP BY ALL
