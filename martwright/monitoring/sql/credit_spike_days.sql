WITH daily AS (
    SELECT warehouse_name, "day": start_time::DATE, credits: sum(credits_used)::DECIMAL(28, 9)
    FROM metering_history
    WHERE credits_used IS NOT NULL
    GROUP BY ALL
)
SELECT d.*, baseline_days: count(*)::INT, baseline_credits: avg(b.credits)
FROM daily d
JOIN daily b ON b.warehouse_name = d.warehouse_name AND d."day" - b."day" BETWEEN 1 AND 14
GROUP BY d.warehouse_name, d."day", d.credits
HAVING count(*) >= 5 AND d.credits * count(*)::INT > 3 * sum(b.credits)
