-- uses: agg_monthly_revenue
WITH months AS (
    SELECT *, x: date_diff('month', DATE '1997-01-01', order_month)
    FROM agg_monthly_revenue
    WHERE order_month BETWEEN '1997-01-01' AND '1998-09-01'
), points AS (
    SELECT *, x: unnest(range(21)) FROM (SELECT DISTINCT region_name, market_segment FROM months)
), fitted AS (
    SELECT
        p.region_name,
        p.market_segment,
        slope: regr_slope(ifnull(net_revenue, 0), p.x),
        intercept: regr_intercept(ifnull(net_revenue, 0), p.x)
    FROM points p LEFT JOIN months m
      ON m.x = p.x
     AND m.region_name IS NOT DISTINCT FROM p.region_name
     AND m.market_segment IS NOT DISTINCT FROM p.market_segment
    GROUP BY ALL
)
SELECT
    region_name,
    market_segment,
    forecast_month: (DATE '1997-01-01' + to_months(x))::DATE,
    monthly_trend: slope,
    forecast_net_revenue: intercept + slope * x
FROM (SELECT *, x: unnest([21, 22, 23]) FROM fitted)
