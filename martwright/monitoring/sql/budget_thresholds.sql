-- uses: budget_triggers_reached
SELECT "month", warehouse_name, "percent", action, reached_at
FROM budget_triggers_reached
WHERE warehouse_name = 'TRANSFORM_WH'
