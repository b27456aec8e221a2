-- uses: order_items_enriched, stg_orders
SELECT h.order_key, customer_key, order_date, order_status, order_priority, total_price, totals.*
FROM stg_orders h, LATERAL (
    SELECT
        item_count: count(*),
        total_quantity: sum(i.quantity)::DECIMAL(22, 2),
        gross_amount: sum(i.gross_amount)::DECIMAL(22, 2),
        discount_amount: sum(i.discount_amount)::DECIMAL(35, 4),
        net_amount: sum(i.net_amount)::DECIMAL(36, 4),
        tax_amount: sum(i.tax_amount),
        total_amount: sum(i.total_amount),
        late_item_count: count(*) FILTER (i.is_late_delivery)
    FROM order_items_enriched i
    WHERE i.order_key = h.order_key
) totals
WHERE item_count > 0
