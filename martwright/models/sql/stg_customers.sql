SELECT
    customer_key: c_custkey,
    customer_name: c_name,
    customer_address: c_address,
    nation_key: c_nationkey,
    phone_number: c_phone,
    account_balance: c_acctbal,
    market_segment: c_mktsegment
FROM raw_customer
