-- uses: order_items_enriched, dim_parts
SELECT
    order_month: date_trunc('month', order_date)::DATE,
    manufacturer,
    brand,
    line_count: count(*),
    order_count: count(DISTINCT order_key),
    total_quantity: sum(quantity)::DECIMAL(22, 2),
    discount_amount: sum(discount_amount)::DECIMAL(35, 4),
    net_revenue: sum(net_amount)::DECIMAL(36, 4)
FROM order_items_enriched LEFT JOIN dim_parts USING (part_key)
GROUP BY ALL
