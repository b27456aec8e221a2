-- uses: run_documents
SELECT run_id, reason: if(is_object, 'no results array', 'not a valid JSON object')
FROM run_documents
WHERE results IS NULL
