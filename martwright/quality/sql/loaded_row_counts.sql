-- uses: loaded_rows
SELECT
    source_name,
    loaded_at,
    file_count: count(DISTINCT _source_file),
    row_count: count(*),
    total_rows: (sum(count(*)) OVER (PARTITION BY source_name ORDER BY loaded_at))::BIGINT
FROM loaded_rows
GROUP BY source_name, loaded_at
