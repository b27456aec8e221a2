-- uses: stg_line_items
SELECT order_item_key, order_key, line_number, discount_rate, _loaded_at
FROM stg_line_items
WHERE discount_rate < 0 OR discount_rate > 0.1
