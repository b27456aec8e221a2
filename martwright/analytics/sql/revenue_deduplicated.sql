-- uses: priced_lines, orders_latest_upsert, dim_customers
WITH current_lines AS (
    SELECT * FROM priced_lines
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_item_key
        ORDER BY
            _loaded_at DESC, extended_price DESC NULLS LAST, discount_rate DESC NULLS LAST,
            tax_rate DESC NULLS LAST
    )
), single_customers AS (
    SELECT
        customer_key,
        region_name: if(count(DISTINCT [c.region_name]) = 1, min(c.region_name), NULL),
        market_segment: if(count(DISTINCT [c.market_segment]) = 1, min(c.market_segment), NULL)
    FROM dim_customers c
    GROUP BY customer_key
)
SELECT
    order_month: date_trunc('month', o_orderdate)::DATE,
    region_name,
    market_segment,
    order_count: count(DISTINCT order_key),
    net_revenue: sum(net_amount),
    gross_revenue_incl_tax: sum(total_amount)
FROM current_lines
JOIN orders_latest_upsert ON o_orderkey = order_key
JOIN single_customers ON customer_key = o_custkey
GROUP BY ALL
