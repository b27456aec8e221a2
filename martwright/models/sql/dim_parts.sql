-- uses: stg_parts
SELECT * FROM stg_parts
