WITH distinct_rows AS (
    SELECT DISTINCT * EXCLUDE (c_comment) FROM customer_extracts WHERE c_custkey IS NOT NULL
), unambiguous AS (
    SELECT *, tracked: to_json([c_mktsegment, c_acctbal::VARCHAR, c_address])::VARCHAR
    FROM distinct_rows
    QUALIFY count(*) OVER (PARTITION BY c_custkey, extracted_at) = 1
), openings AS (
    SELECT * FROM unambiguous
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (
        PARTITION BY c_custkey ORDER BY extracted_at
    )
)
SELECT
    customer_key: c_custkey,
    customer_name: c_name,
    customer_address: c_address,
    nation_key: c_nationkey,
    phone_number: c_phone,
    account_balance: c_acctbal,
    market_segment: c_mktsegment,
    scd_id: md5(c_custkey || '-' || extracted_at),
    updated_at: extracted_at,
    valid_from: extracted_at,
    valid_to: lead(extracted_at) OVER (PARTITION BY c_custkey ORDER BY extracted_at)
FROM openings
