SELECT
    shape: (query_text)
        .translate('ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        .regexp_replace($$'([^']|'')*'$$, '?', 'g')
        .regexp_replace('[0-9]+', '?', 'g')
        .regexp_replace('[ \t\r\n]+', ' ', 'g')
        .regexp_replace('^ | $', '', 'g'),
    query_count: count(*),
    total_ms: sum(total_elapsed_time)::BIGINT,
    max_ms: max(total_elapsed_time),
    total_bytes: sum(bytes_scanned)::DECIMAL(38, 0),
    scan_ratio: sum(partitions_scanned) FILTER (partitions_total IS NOT NULL)
        / nullif(sum(partitions_total) FILTER (partitions_scanned IS NOT NULL), 0)
FROM query_history
WHERE query_text IS NOT NULL
GROUP BY ALL
