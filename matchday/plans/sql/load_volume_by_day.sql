SELECT (loaded_at AT TIME ZONE 'UTC')::DATE AS load_date, count(*)::BIGINT AS rows,
       count(DISTINCT Match_ID)::BIGINT AS matches, count(DISTINCT source_file)::BIGINT AS files
FROM match_results GROUP BY 1
