-- uses: line_header_pairs
SELECT *, net_to_date: sum(net_added) OVER (PARTITION BY order_month ORDER BY load_date)
FROM (
    SELECT
        order_month: date_trunc('month', order_date)::DATE,
        load_date: complete_at::DATE,
        line_count: count(*),
        net_added: sum(ifnull(net_amount, 0))
    FROM line_header_pairs
    GROUP BY ALL
)
