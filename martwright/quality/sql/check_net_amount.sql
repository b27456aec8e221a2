-- uses: order_items_enriched
SELECT order_item_key, order_key, line_number, gross_amount, net_amount
FROM order_items_enriched
WHERE net_amount < 0
