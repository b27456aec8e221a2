-- uses: order_items_enriched
SELECT is_held_out: order_date >= '1998-07-01', order_key, line_number, is_late_delivery
FROM order_items_enriched
WHERE order_date IS NOT NULL
