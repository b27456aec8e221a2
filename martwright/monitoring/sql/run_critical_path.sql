-- uses: run_nodes, run_links
-- A chain with more nodes than its run has must have gone through a cycle.
WITH RECURSIVE runs AS (
    SELECT run_id, node_count: count(*), total_seconds: sum(duration) FROM run_nodes GROUP BY ALL
), chains (run_id, node, depth, elapsed) AS (
    SELECT run_id, unique_id, 1, duration FROM run_nodes
    UNION ALL
    SELECT c.run_id, child, depth + 1, max(elapsed + duration)
    FROM chains c
    JOIN run_links l ON l.run_id = c.run_id AND parent = node
    JOIN run_nodes n ON n.run_id = c.run_id AND unique_id = child
    JOIN runs r ON r.run_id = c.run_id AND depth <= node_count
    GROUP BY ALL
)
SELECT
    runs.*,
    critical_seconds: if(max(depth) <= node_count, max(elapsed), NULL),
    max_depth: if(max(depth) <= node_count, max(depth), NULL)
FROM runs JOIN chains USING (run_id)
GROUP BY runs.run_id, node_count, total_seconds
