SELECT
    order_item_key: md5(
        ifnull(l_orderkey::VARCHAR, '_null_') || '-' || ifnull(l_linenumber::VARCHAR, '_null_')
    ),
    order_key: l_orderkey,
    line_number: l_linenumber,
    part_key: l_partkey,
    supplier_key: l_suppkey,
    quantity: l_quantity,
    extended_price: l_extendedprice,
    discount_rate: l_discount,
    tax_rate: l_tax,
    return_flag: l_returnflag,
    line_status: l_linestatus,
    ship_date: l_shipdate,
    commit_date: l_commitdate,
    receipt_date: l_receiptdate,
    ship_mode: l_shipmode,
    _loaded_at
FROM raw_lineitem
