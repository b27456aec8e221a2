-- uses: run_entries
SELECT
    run_id,
    "position",
    status: upper(ifnull(e.status, '')),
    unique_id,
    message: ifnull(e.message, '')[:80]
FROM run_entries e
WHERE ifnull(e.status NOT IN ('success', 'pass'), true)
