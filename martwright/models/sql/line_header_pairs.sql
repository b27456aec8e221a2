-- uses: priced_lines, stg_orders
SELECT
    order_item_key, order_key, line_number, customer_key, part_key, supplier_key, order_date,
    order_status, ship_date, commit_date, receipt_date, ship_mode, return_flag, quantity,
    COLUMNS('_amount$'), is_late_delivery, l._loaded_at,
    complete_at: greatest(l._loaded_at, h._loaded_at)
FROM priced_lines l JOIN stg_orders h USING (order_key)
