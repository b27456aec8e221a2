WITH costs AS (
    SELECT warehouse_name, slot: date_trunc('hour', start_time), cost: sum(ifnull(credits_used, 0))
    FROM metering_history
    WHERE warehouse_name IS NOT NULL AND start_time >= '1998-09-01 06:00:00'
    GROUP BY ALL
), statements AS (
    SELECT
        warehouse_name,
        slot: date_trunc('hour', start_time),
        tag: ifnull(nullif(query_tag, ''), '(untagged)'),
        fraction: total_elapsed_time / sum(total_elapsed_time) OVER (
            PARTITION BY warehouse_name, date_trunc('hour', start_time)
        )
    FROM query_history
    WHERE total_elapsed_time > 0 AND start_time >= '1998-09-01 06:00:00'
)
SELECT
    warehouse_name,
    workload: ifnull(tag, '(idle)'),
    credits: sum(cost::DOUBLE * ifnull(fraction, 1)),
    query_count: count(tag)
FROM costs LEFT JOIN statements USING (warehouse_name, slot)
GROUP BY ALL
