-- uses: order_items_enriched, dim_customers
SELECT
    order_month: date_trunc('month', order_date)::DATE,
    region_name,
    market_segment,
    line_count: count(*),
    net_revenue: sum(net_amount),
    gross_revenue_incl_tax: sum(total_amount)
FROM order_items_enriched JOIN dim_customers USING (customer_key)
GROUP BY ALL
