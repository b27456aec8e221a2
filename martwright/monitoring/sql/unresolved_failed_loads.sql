SELECT
    table_name,
    file_name,
    failed_attempts: count(*),
    first_failed_at: min(last_load_time),
    last_failed_at: max(last_load_time),
    last_error: first(
        first_error_message ORDER BY last_load_time DESC, first_error_message DESC NULLS LAST
    )
FROM (SELECT DISTINCT * FROM copy_history) failure
WHERE status IN ('Load failed', 'Partially loaded') AND NOT EXISTS (
    SELECT 1 FROM copy_history later
    WHERE later.table_name = failure.table_name
      AND later.file_name = failure.file_name
      AND later.status = 'Loaded'
      AND later.last_load_time >= failure.last_load_time
)
GROUP BY ALL
