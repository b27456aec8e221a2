-- uses: dim_customers
SELECT * EXCLUDE (first_order_date, most_recent_order_date, lifetime_orders) FROM dim_customers
