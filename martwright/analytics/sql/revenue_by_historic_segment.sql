-- uses: fct_orders, snap_customers
WITH versions AS (
    SELECT *, first_seen: min(valid_from) OVER (PARTITION BY customer_key) FROM snap_customers
)
SELECT
    order_month: date_trunc('month', order_date)::DATE,
    market_segment,
    order_count: count(*),
    net_revenue: sum(net_amount),
    gross_revenue_incl_tax: sum(total_amount)
FROM fct_orders JOIN versions USING (customer_key)
WHERE order_date IS NOT NULL
  AND greatest(order_date::TIMESTAMP, first_seen) >= valid_from
  AND greatest(order_date::TIMESTAMP, first_seen) < ifnull(valid_to, 'infinity')
GROUP BY ALL
