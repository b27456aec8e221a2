SELECT warehouse_name, query_tag, times: list_sort(list(total_elapsed_time))
FROM query_history
WHERE total_elapsed_time IS NOT NULL
GROUP BY ALL
