WITH per_table AS (
    FROM (UNPIVOT (
        SELECT source_name: 'orders', [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
        FROM raw_orders
    ) ON COLUMNS(* EXCLUDE source_name) INTO NAME column_name VALUE counts)
    UNION ALL
    FROM (UNPIVOT (
        SELECT source_name: 'lineitem', [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
        FROM raw_lineitem
    ) ON COLUMNS(* EXCLUDE source_name) INTO NAME column_name VALUE counts)
)
SELECT
    source_name,
    column_name,
    row_count: counts[1],
    null_count: counts[1] - counts[2],
    distinct_count: counts[3]
FROM per_table
