-- uses: export_order_batches
SELECT
    batch_name,
    l.* EXCLUDE (_loaded_at, _source_file) REPLACE (
        nullif(l_returnflag, '') AS l_returnflag,
        nullif(l_linestatus, '') AS l_linestatus,
        nullif(l_shipinstruct, '') AS l_shipinstruct,
        nullif(l_shipmode, '') AS l_shipmode,
        nullif(l_comment, '') AS l_comment
    )
FROM raw_lineitem l
JOIN (SELECT DISTINCT batch_name, o_orderkey FROM export_order_batches) ON o_orderkey = l_orderkey
