-- uses: line_fact_merge_deltas
SELECT DISTINCT order_item_key, n_records, run_number
FROM line_fact_merge_deltas
WHERE n_records > 1
