SELECT *, first_loaded_at: min(_loaded_at) OVER (PARTITION BY o_orderkey)
FROM raw_orders
WHERE o_orderkey IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY o_orderkey
    ORDER BY
        _loaded_at DESC, _source_file DESC, o_custkey DESC NULLS LAST,
        o_orderstatus DESC NULLS LAST, o_totalprice DESC NULLS LAST, o_orderdate DESC NULLS LAST,
        o_orderpriority DESC NULLS LAST, o_clerk DESC NULLS LAST, o_shippriority DESC NULLS LAST,
        o_comment DESC NULLS LAST
)
