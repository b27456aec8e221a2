-- uses: run_entries
SELECT
    unique_id,
    earlier_count: count(*) FILTER (NOT is_recent),
    recent_count: count(*) FILTER (is_recent),
    earlier_median: median(execution_time) FILTER (NOT is_recent),
    recent_median: median(execution_time) FILTER (is_recent),
    slowdown: recent_median / nullif(earlier_median, 0)
FROM (SELECT *, is_recent: written_at >= '1998-09-24 06:00:00' FROM run_entries)
WHERE unique_id IS NOT NULL AND execution_time IS NOT NULL AND status IN ('success', 'pass')
GROUP BY unique_id
HAVING earlier_count > 0 AND recent_count > 0
