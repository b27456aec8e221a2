-- uses: line_fact_merge_deltas
SELECT * EXCLUDE (complete_at, run_number, n_records)
FROM line_fact_merge_deltas
WHERE n_records = 1
QUALIFY run_number = max(run_number) OVER (PARTITION BY order_item_key)
