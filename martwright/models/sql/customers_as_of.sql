-- uses: snap_customers
SELECT * EXCLUDE (scd_id, updated_at)
FROM snap_customers
WHERE valid_from <= '1998-08-12 02:00:00' AND ifnull(valid_to > '1998-08-12 02:00:00', true)
