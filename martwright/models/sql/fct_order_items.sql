-- uses: line_header_pairs
WITH after_july AS (
    SELECT * FROM line_header_pairs WHERE complete_at < '1998-08-01'
), august AS (
    SELECT * FROM line_header_pairs
    WHERE complete_at < '1998-09-01'
      AND _loaded_at > (SELECT ifnull(max(_loaded_at), '-infinity') FROM after_july)
), after_august AS (
    SELECT * FROM after_july ANTI JOIN august USING (order_item_key)
    UNION ALL SELECT * FROM august
), rest AS (
    SELECT * FROM line_header_pairs
    WHERE _loaded_at > (SELECT ifnull(max(_loaded_at), '-infinity') FROM after_august)
)
SELECT * EXCLUDE (complete_at) FROM after_august ANTI JOIN rest USING (order_item_key)
UNION ALL SELECT * EXCLUDE (complete_at) FROM rest
