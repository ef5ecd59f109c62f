-- uses: normalize_team_names
WITH occ AS (
    SELECT raw_name, count(*) AS n
    FROM (SELECT HomeTeam AS raw_name FROM match_results
          UNION ALL SELECT AwayTeam FROM match_results)
    WHERE raw_name IS NOT NULL
    GROUP BY raw_name
)
SELECT team, count(*)::BIGINT AS spellings, sum(n)::BIGINT AS occurrences,
       sum(CASE WHEN raw_name <> team THEN n ELSE 0 END)::BIGINT AS variant_occurrences
FROM occ JOIN normalize_team_names USING (raw_name)
GROUP BY team
