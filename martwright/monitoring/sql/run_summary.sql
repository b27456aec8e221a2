-- uses: run_entries
SELECT
    run_id,
    readable,
    node_count: if(readable, count("position"), NULL),
    problem_count: node_count - count(*) FILTER (status IN ('success', 'pass')),
    failed: if(readable, count(*) FILTER (status IN ('error', 'fail')) > 0, NULL)
FROM (SELECT run_id, readable: results IS NOT NULL FROM run_documents)
LEFT JOIN run_entries USING (run_id)
GROUP BY run_id, readable
