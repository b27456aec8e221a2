-- uses: full_build
WITH RECURSIVE reads (relation, parents) AS (
    VALUES
        ('order_items_enriched', ['stg_line_items', 'stg_orders']),
        ('fct_order_items', ['order_items_enriched']),
        ('fct_orders', ['fct_order_items', 'stg_orders']),
        ('dim_customers', ['stg_customers', 'stg_nations', 'stg_regions', 'stg_orders']),
        ('dim_parts', ['stg_parts']),
        ('snap_customers', ['stg_customers']),
        ('agg_monthly_revenue', ['fct_orders', 'dim_customers'])
), stopped (relation, is_skipped) AS (
    SELECT relation, false FROM quality_report WHERE status = 'fail'
    UNION
    SELECT reads.relation, true FROM stopped JOIN reads ON list_contains(parents, stopped.relation)
), judged AS (
    SELECT
        *,
        is_skipped: relation IN (SELECT relation FROM stopped WHERE is_skipped),
        total: (SELECT sum(failures) FROM quality_report q WHERE q.relation = full_build.relation)
    FROM full_build
)
SELECT
    relation,
    status: if(is_skipped, 'skipped', if(failed_checks > 0, 'fail', 'pass')),
    row_count: if(is_skipped, NULL, row_count),
    failures: if(is_skipped, NULL, ifnull(total, 0))::BIGINT
FROM judged
