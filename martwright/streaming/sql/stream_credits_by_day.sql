SELECT
    warehouse_name,
    "day": start_time::DATE,
    reading_count: count(*),
    credits: round(sum(credits_used), 2)::DECIMAL(22, 2)
FROM metering_history
GROUP BY ALL
