SELECT "day": start_time::DATE, credits: round(sum(credits_used), 2)::DECIMAL(22, 2)
FROM metering_history
WHERE start_time >= '1998-09-01 06:00:00' AND warehouse_name = 'TRANSFORM_WH'
GROUP BY ALL
ORDER BY ALL
