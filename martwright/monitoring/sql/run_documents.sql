SELECT
    run_id,
    written_at,
    is_object: ifnull(json_type(doc) = 'OBJECT', false),
    results: if(json_type(doc, '$.results') = 'ARRAY', json_extract(doc, '$.results[*]'), NULL)
FROM (SELECT *, doc: try_cast(results_json AS JSON) FROM run_artifacts)
