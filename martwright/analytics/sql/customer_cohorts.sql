WITH activity AS (
    SELECT
        o_custkey,
        o_orderdate,
        cohort_month: date_trunc('month', min(o_orderdate) OVER (PARTITION BY o_custkey))::DATE
    FROM raw_orders SEMI JOIN raw_customer ON c_custkey = o_custkey
    WHERE o_orderdate IS NOT NULL
), cohorts AS (
    SELECT cohort_month, cohort_size: count(DISTINCT o_custkey) FROM activity GROUP BY ALL
)
SELECT
    cohort_month,
    months_since: date_diff('month', cohort_month, o_orderdate)::INT,
    active_customers: count(DISTINCT o_custkey),
    cohort_size,
    retention: active_customers / cohort_size
FROM activity JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
