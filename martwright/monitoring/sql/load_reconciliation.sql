WITH counted AS (
    SELECT table_name: 'ORDERS', file_name: _source_file, present: 1, logged: NULL FROM raw_orders
    UNION ALL
    SELECT 'LINEITEM', _source_file, 1, NULL FROM raw_lineitem
    UNION ALL
    SELECT table_name, file_name, NULL, ifnull(row_count, 0)
    FROM (SELECT DISTINCT * FROM copy_history)
    WHERE table_name IN ('ORDERS', 'LINEITEM') AND status IN ('Loaded', 'Partially loaded')
)
SELECT
    table_name,
    file_name,
    raw_rows: sum(present)::BIGINT,
    logged_rows: sum(logged)::BIGINT,
    outcome: CASE
        WHEN logged_rows IS NULL THEN 'not_logged'
        WHEN raw_rows IS NULL THEN 'not_in_table'
        ELSE if(raw_rows = logged_rows, 'match', 'mismatch')
    END
FROM counted
GROUP BY table_name, file_name
