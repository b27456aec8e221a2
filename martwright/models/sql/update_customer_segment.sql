SELECT * REPLACE (if(c_custkey = 1, 'AUTOMOBILE', c_mktsegment) AS c_mktsegment)
FROM raw_customer
