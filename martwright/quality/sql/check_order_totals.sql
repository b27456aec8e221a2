-- uses: fct_orders
SELECT order_key, total_price, total_amount, difference: total_price - total_amount
FROM fct_orders
WHERE difference NOT BETWEEN -1 AND 1
