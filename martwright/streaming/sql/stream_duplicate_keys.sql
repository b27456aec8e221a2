SELECT
    order_key: l_orderkey,
    line_number: l_linenumber,
    n_records: count(*),
    first_loaded_at: min(_loaded_at),
    last_loaded_at: max(_loaded_at)
FROM raw_lineitem
GROUP BY ALL
HAVING count(*) > 1
