SELECT warehouse_name, credits: round(sum(credits_used), 2)::DECIMAL(22, 2)
FROM metering_history
WHERE start_time >= '1998-09-01 06:00:00'
GROUP BY ALL
ORDER BY credits DESC NULLS LAST
