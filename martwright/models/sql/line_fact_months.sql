-- uses: fct_order_items
SELECT
    order_month: date_trunc('month', order_date)::DATE,
    row_count: count(*),
    key_count: count(DISTINCT order_item_key),
    net_amount: sum(f.net_amount)::DECIMAL(36, 4),
    max_loaded_at: max(_loaded_at)
FROM fct_order_items f
GROUP BY ALL
