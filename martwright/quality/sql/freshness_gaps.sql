-- uses: loaded_rows
SELECT
    *,
    gap_seconds: date_diff('microsecond', previous_load, next_load) // 1000000,
    status: if(gap_seconds > 48 * 3600, 'error', 'warn')
FROM (
    SELECT
        source_name,
        previous_load: loaded_at,
        next_load: lead(loaded_at) OVER (PARTITION BY source_name ORDER BY loaded_at)
    FROM loaded_rows
)
WHERE gap_seconds > 24 * 3600
