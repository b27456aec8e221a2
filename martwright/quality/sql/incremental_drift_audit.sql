-- uses: fct_order_items, order_items_enriched
WITH drifted AS (
    SELECT DISTINCT order_item_key, order_key, line_number FROM (
        (SELECT * FROM fct_order_items EXCEPT ALL SELECT * FROM order_items_enriched)
        UNION ALL
        (SELECT * FROM order_items_enriched EXCEPT ALL SELECT * FROM fct_order_items)
    )
), kept AS (
    SELECT order_item_key, n: count(*), net: sum(net_amount) FROM fct_order_items GROUP BY ALL
), rebuilt AS (
    SELECT order_item_key, n: count(*), net: sum(net_amount) FROM order_items_enriched GROUP BY ALL
)
SELECT
    drifted.*,
    drift: if(kept.n IS NULL, 'missing', 'different'),
    stored_rows: ifnull(kept.n, 0),
    rebuilt_rows: ifnull(rebuilt.n, 0),
    stored_net: kept.net::DECIMAL(36, 4),
    rebuilt_net: rebuilt.net::DECIMAL(36, 4)
FROM drifted LEFT JOIN kept USING (order_item_key) LEFT JOIN rebuilt USING (order_item_key)
