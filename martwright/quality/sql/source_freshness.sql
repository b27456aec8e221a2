SELECT
    *,
    age_seconds: date_diff('microsecond', max_loaded_at, TIMESTAMP '1998-10-01 06:00') // 1000000,
    status: CASE
        WHEN max_loaded_at IS NULL OR age_seconds > 48 * 3600 THEN 'error'
        WHEN age_seconds > 24 * 3600 THEN 'warn'
        ELSE 'pass'
    END
FROM (
    SELECT source_name: 'orders', max_loaded_at: max(_loaded_at) FROM raw_orders
    UNION ALL
    SELECT 'lineitem', max(_loaded_at) FROM raw_lineitem
)
