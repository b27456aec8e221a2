-- uses: priced_lines
SELECT
    order_key,
    item_count: count(*),
    total_quantity: sum(quantity)::DECIMAL(22, 2),
    gross_amount: sum(gross_amount)::DECIMAL(22, 2),
    discount_amount: sum(discount_amount)::DECIMAL(35, 4),
    net_amount: sum(net_amount)::DECIMAL(36, 4),
    tax_amount: sum(tax_amount),
    total_amount: sum(total_amount),
    late_item_count: count(*) FILTER (is_late_delivery)
FROM priced_lines
GROUP BY ALL
