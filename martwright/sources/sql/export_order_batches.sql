SELECT
    batch_name: if(o_orderdate < '1998-07-01', 'batch_1998_06', 'batch_1998_08'),
    * EXCLUDE (_loaded_at, _source_file) REPLACE (
        nullif(o_orderstatus, '') AS o_orderstatus,
        nullif(o_orderpriority, '') AS o_orderpriority,
        nullif(o_clerk, '') AS o_clerk,
        nullif(o_comment, '') AS o_comment
    )
FROM raw_orders
WHERE o_orderdate IS NOT NULL
