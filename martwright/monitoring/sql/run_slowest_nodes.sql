-- uses: run_entries
SELECT
    run_id,
    place: row_number() OVER (PARTITION BY run_id ORDER BY execution_time DESC, "position")::INT,
    unique_id,
    node_name: ifnull(string_split(unique_id, '.')[3], ''),
    execution_time
FROM run_entries
WHERE execution_time IS NOT NULL
QUALIFY place <= 5
