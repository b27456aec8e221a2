-- uses: budget_triggers_reached
SELECT * FROM budget_triggers_reached
