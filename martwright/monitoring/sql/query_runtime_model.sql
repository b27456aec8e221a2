WITH measured AS (
    SELECT * FROM query_history WHERE total_elapsed_time > 0 AND bytes_scanned > 0
), fitted AS (
    SELECT
        warehouse_name,
        slope: regr_slope(ln(total_elapsed_time), ln(bytes_scanned)),
        intercept: regr_intercept(ln(total_elapsed_time), ln(bytes_scanned))
    FROM measured
    GROUP BY ALL
    HAVING count(*) >= 30 AND count(DISTINCT bytes_scanned) >= 2
)
SELECT
    query_id,
    warehouse_name,
    total_elapsed_time,
    expected_ms: exp(intercept + slope * ln(bytes_scanned)),
    slowdown: total_elapsed_time / expected_ms
FROM measured JOIN fitted USING (warehouse_name)
WHERE slowdown > 5
