-- uses: line_header_pairs
WITH july AS (
    SELECT *, run_number: 1, n_records: count(*) OVER (PARTITION BY order_item_key)
    FROM line_header_pairs
    WHERE complete_at < '1998-08-01'
), through_august AS (
    SELECT * FROM july
    UNION ALL
    SELECT *, 2, count(*) OVER (PARTITION BY order_item_key)
    FROM line_header_pairs
    WHERE complete_at < '1998-09-01'
      AND _loaded_at > (SELECT ifnull(max(_loaded_at), '-infinity') FROM july WHERE n_records = 1)
)
SELECT * FROM through_august
UNION ALL
SELECT *, 3, count(*) OVER (PARTITION BY order_item_key)
FROM line_header_pairs
WHERE _loaded_at > (
    SELECT ifnull(max(_loaded_at), '-infinity') FROM through_august WHERE n_records = 1
)
