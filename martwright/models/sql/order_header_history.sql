WITH states AS (
    SELECT
        order_key: o_orderkey,
        customer_key: o_custkey,
        order_status_code: o_orderstatus,
        order_status: MAP {'F': 'fulfilled', 'O': 'open', 'P': 'partially_fulfilled'}[o_orderstatus],
        order_date: o_orderdate,
        total_price: o_totalprice,
        _loaded_at,
        tracked: json_array(o_custkey, o_orderstatus, o_orderdate, o_totalprice)::VARCHAR
    FROM raw_orders
    WHERE o_orderkey IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY o_orderkey, _loaded_at
        ORDER BY
            _source_file DESC, o_custkey DESC NULLS LAST, o_orderstatus DESC NULLS LAST,
            o_totalprice DESC NULLS LAST, o_orderdate DESC NULLS LAST
    )
), openings AS (
    SELECT * FROM states
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY order_key ORDER BY _loaded_at)
)
SELECT
    * EXCLUDE (tracked, _loaded_at),
    valid_from: _loaded_at,
    valid_to: lead(_loaded_at) OVER (PARTITION BY order_key ORDER BY _loaded_at)
FROM openings
