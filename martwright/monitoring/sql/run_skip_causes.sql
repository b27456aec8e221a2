-- uses: run_nodes, run_links
WITH RECURSIVE reached (run_id, cause_id, node, distance) AS (
    SELECT run_id, unique_id, unique_id, 0
    FROM run_nodes
    WHERE status IN ('error', 'fail', 'runtime error')
    UNION
    SELECT r.run_id, cause_id, child, distance + 1
    FROM reached r
    JOIN run_links l ON l.run_id = r.run_id AND parent = node
    JOIN (
        SELECT *, longest: count(*) OVER (PARTITION BY run_id)
        FROM run_nodes WHERE status = 'skipped'
    ) n ON n.run_id = r.run_id AND unique_id = child
    WHERE distance < longest
)
SELECT run_id, cause_id, skipped_id: node, distance: min(distance)
FROM reached
WHERE distance > 0
GROUP BY run_id, cause_id, node
