-- uses: fct_orders, dim_customers
SELECT
    order_key, customer_key, order_date, order_status, net_amount, total_amount,
    customer_name, nation_name, region_name, market_segment
FROM fct_orders JOIN dim_customers USING (customer_key)
