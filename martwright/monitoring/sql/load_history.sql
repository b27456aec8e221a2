SELECT * EXCLUDE (table_name)
FROM copy_history
WHERE table_name = 'ORDERS' AND last_load_time >= '1998-09-30 06:00:00'
