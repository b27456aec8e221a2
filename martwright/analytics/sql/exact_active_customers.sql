-- uses: dim_customers
WITH activity AS (
    SELECT order_month: date_trunc('month', o_orderdate)::DATE, region_name, customer_key
    FROM raw_orders JOIN dim_customers ON customer_key = o_custkey
    WHERE o_orderdate IS NOT NULL
)
SELECT
    reported.order_month,
    reported.region_name,
    order_count: count(*) FILTER (a.order_month = reported.order_month),
    active_customers: count(DISTINCT customer_key) FILTER (a.order_month = reported.order_month),
    active_customers_3m: count(DISTINCT customer_key)
FROM (SELECT DISTINCT order_month, region_name FROM activity) reported
JOIN activity a
  ON a.region_name IS NOT DISTINCT FROM reported.region_name
 AND date_diff('month', a.order_month, reported.order_month) BETWEEN 0 AND 2
GROUP BY reported.order_month, reported.region_name
