-- uses: line_fact_merge_deltas, stg_orders, dim_customers
WITH builds (run_no, sees_before) AS (
    VALUES (1, TIMESTAMP '1998-08-01'), (2, '1998-09-01'), (3, 'infinity')
), facts AS (
    SELECT * FROM builds JOIN line_fact_merge_deltas ON run_number <= run_no AND n_records = 1
    QUALIFY run_number = max(run_number) OVER (PARTITION BY run_no, order_item_key)
), totals AS (
    SELECT run_no, sees_before, order_key, net: sum(net_amount), total: sum(total_amount)
    FROM facts
    GROUP BY ALL
)
SELECT
    run_no,
    order_month: date_trunc('month', order_date)::DATE,
    region_name,
    market_segment,
    order_count: count(*),
    net_revenue: sum(net),
    gross_revenue_incl_tax: sum(total)
FROM totals JOIN stg_orders USING (order_key) JOIN dim_customers USING (customer_key)
WHERE _loaded_at < sees_before
GROUP BY ALL
