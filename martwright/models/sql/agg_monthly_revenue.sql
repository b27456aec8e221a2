-- uses: orders_with_customer
SELECT
    order_month: date_trunc('month', order_date)::DATE,
    region_name,
    market_segment,
    order_count: count(*),
    net_revenue: sum(net_amount),
    gross_revenue_incl_tax: sum(total_amount)
FROM orders_with_customer
GROUP BY ALL
