SELECT DISTINCT run_id, child: link.key, parent: unnest(link.value)
FROM (
    SELECT run_id, link: unnest(map_entries(
        try_cast(json_extract(try_cast(manifest_json AS JSON), '$.parent_map') AS MAP(TEXT, TEXT[]))
    ))
    FROM run_artifacts
)
