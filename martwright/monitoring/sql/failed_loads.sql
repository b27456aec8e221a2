SELECT table_name, * EXCLUDE (table_name)
FROM copy_history
WHERE status != 'Loaded' AND last_load_time >= '1998-09-24 06:00:00'
ORDER BY last_load_time DESC
