SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Match_ID ORDER BY loaded_at DESC) AS rn
    FROM match_results
) WHERE rn = 1
