SELECT
    supplier_key: l_suppkey,
    ship_mode: l_shipmode,
    line_count: count(*),
    dated_count: count(delay),
    late_count: count(*) FILTER (delay > 0),
    late_rate: late_count / nullif(dated_count, 0),
    avg_days_late: avg(delay) FILTER (delay > 0),
    max_days_late: (max(delay) FILTER (delay > 0))::INT
FROM (SELECT *, delay: l_receiptdate - l_commitdate FROM raw_lineitem)
GROUP BY l_suppkey, l_shipmode
