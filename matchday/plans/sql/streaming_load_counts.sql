SELECT timezone('UTC', d::TIMESTAMP) AS window_start,
       timezone('UTC', (d + INTERVAL 1 DAY)::TIMESTAMP) AS window_end, rows, files
FROM (
    SELECT (loaded_at AT TIME ZONE 'UTC')::DATE AS d, count(*)::BIGINT AS rows,
           count(DISTINCT source_file)::BIGINT AS files
    FROM match_results GROUP BY 1
)
