-- uses: run_documents
SELECT
    run_id,
    written_at,
    "position": (number - 1)::INT,
    unique_id: (entry ->> 'unique_id'),
    status: (entry ->> 'status'),
    execution_time: try_cast(entry ->> 'execution_time' AS DOUBLE),
    message: (entry ->> 'message')
FROM (SELECT *, entry: unnest(results), number: generate_subscripts(results, 1) FROM run_documents)
