SELECT
    part_key: p_partkey,
    part_name: p_name,
    manufacturer: p_mfgr,
    brand: p_brand,
    part_type: p_type,
    part_size: p_size,
    container: p_container,
    retail_price: p_retailprice
FROM raw_part
