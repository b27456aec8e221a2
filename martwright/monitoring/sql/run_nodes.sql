-- uses: run_entries
SELECT run_id, unique_id, status, duration: greatest(ifnull(execution_time, 0), 0)
FROM run_entries
WHERE unique_id IS NOT NULL
QUALIFY "position" = min("position") OVER (PARTITION BY run_id, unique_id)
