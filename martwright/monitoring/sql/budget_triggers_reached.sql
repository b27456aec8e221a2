WITH running AS (
    SELECT
        warehouse_name,
        start_time,
        used: sum(ifnull(credits_used, 0)) OVER (
            PARTITION BY warehouse_name, date_trunc('month', start_time) ORDER BY start_time
        )
    FROM metering_history
    WHERE warehouse_name IS NOT NULL
), triggers ("percent", action) AS (
    VALUES (75, 'notify'), (100, 'suspend'), (110, 'suspend_immediate')
)
SELECT
    warehouse_name,
    "month": date_trunc('month', start_time)::DATE,
    "percent",
    action,
    reached_at: min(start_time)
FROM running JOIN triggers ON used * 100 >= 30 * "percent"
GROUP BY ALL
