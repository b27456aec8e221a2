-- uses: run_entries
WITH judged AS (
    SELECT *, verdict: CASE
        WHEN status IN ('success', 'pass', 'warn') THEN 'good'
        WHEN status IN ('error', 'fail', 'runtime error') THEN 'bad'
    END
    FROM run_entries
    WHERE unique_id IS NOT NULL
), ordered AS (
    SELECT *, previous: lag(verdict) OVER (
        PARTITION BY unique_id, verdict IS NULL ORDER BY written_at, run_id, "position"
    )
    FROM judged
)
SELECT
    unique_id,
    entry_count: count(*),
    good_count: count(*) FILTER (verdict = 'good'),
    bad_count: count(*) FILTER (verdict = 'bad'),
    skipped_count: count(*) FILTER (status = 'skipped'),
    flip_count: count(*) FILTER (verdict != previous),
    last_failed_at: max(written_at) FILTER (verdict = 'bad')
FROM ordered
GROUP BY ALL
