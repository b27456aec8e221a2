SELECT
    supplier_key: s_suppkey,
    supplier_name: s_name,
    nation_key: s_nationkey,
    account_balance: s_acctbal
FROM supplier
