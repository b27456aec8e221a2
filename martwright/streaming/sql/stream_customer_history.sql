-- uses: snap_customers
SELECT * EXCLUDE (scd_id, updated_at) FROM snap_customers
