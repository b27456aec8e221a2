-- uses: loaded_rows
WITH daily AS (
    SELECT source_name, load_date: loaded_at::DATE, row_count: count(*)
    FROM loaded_rows
    GROUP BY ALL
)
SELECT
    d.*,
    baseline_days: count(*)::INT,
    baseline_rows: median(b.row_count),
    ratio: d.row_count / baseline_rows
FROM daily d
JOIN daily b ON b.source_name = d.source_name AND d.load_date - b.load_date BETWEEN 1 AND 14
GROUP BY d.source_name, d.load_date, d.row_count
HAVING baseline_days >= 5 AND ratio NOT BETWEEN 0.5 AND 1.5
