-- uses: stg_orders
SELECT column_name: 'order_status', bad_value: order_status, n_records: count(*)
FROM stg_orders WHERE order_status NOT IN ('fulfilled', 'open', 'partially_fulfilled') GROUP BY ALL
UNION ALL
SELECT 'order_status_code', order_status_code, count(*)
FROM stg_orders WHERE order_status_code NOT IN ('F', 'O', 'P') GROUP BY ALL
