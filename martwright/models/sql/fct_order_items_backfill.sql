-- uses: fct_order_items, order_items_enriched
SELECT * FROM fct_order_items WHERE (order_date BETWEEN '1998-07-01' AND '1998-08-31') IS NOT TRUE
UNION ALL
SELECT * FROM order_items_enriched WHERE order_date BETWEEN '1998-07-01' AND '1998-08-31'
