-- Halves are rounded away from zero in whole numbers, since division would give a double.
SELECT
    query_id,
    start_time,
    "seconds": (
        ((total_elapsed_time::HUGEINT + sign(total_elapsed_time) * 50) // 100)::DECIMAL(20, 0) * 0.1
    )::DECIMAL(20, 1),
    gb_scanned: (
        (
            (bytes_scanned::HUGEINT * 100 + sign(bytes_scanned) * 536870912) // 1073741824
        )::DECIMAL(20, 0) * 0.01
    )::DECIMAL(20, 2),
    partitions_scanned,
    partitions_total,
    query_start: query_text[:120]
FROM query_history
WHERE start_time >= '1998-09-24 06:00:00' AND query_tag = 'retail_build'
ORDER BY total_elapsed_time DESC NULLS LAST, query_id
LIMIT 20
