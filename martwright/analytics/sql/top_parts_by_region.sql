-- uses: order_items_enriched, dim_customers, dim_parts
SELECT
    region_name,
    place: row_number() OVER (
        PARTITION BY region_name ORDER BY sum(net_amount) DESC, part_key
    )::INT,
    part_key,
    part_name,
    line_count: count(*),
    net_revenue: sum(net_amount)::DECIMAL(36, 4)
FROM order_items_enriched JOIN dim_customers USING (customer_key) JOIN dim_parts USING (part_key)
WHERE net_amount IS NOT NULL
GROUP BY region_name, part_key, part_name
QUALIFY place <= 10
