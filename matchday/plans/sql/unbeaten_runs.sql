-- uses: team_match_rows
WITH o AS (
    SELECT Div, Season, Team, match_date, result,
           row_number() OVER w AS pos,
           sum(CASE WHEN result = 'L' THEN 1 ELSE 0 END) OVER w AS losses_so_far
    FROM team_match_rows
    WINDOW w AS (PARTITION BY Div, Season, Team ORDER BY match_date, Match_ID
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), runs AS (
    SELECT Div, Season, Team, losses_so_far, count(*) AS len, min(pos) AS start_pos,
           min(match_date) AS start_date
    FROM o WHERE result <> 'L' GROUP BY ALL
), best AS (
    SELECT Div, Season, Team, len, start_date FROM (
        SELECT *, row_number() OVER (PARTITION BY Div, Season, Team ORDER BY len DESC, start_pos) AS rn
        FROM runs
    ) WHERE rn = 1
)
SELECT t.Div, t.Season, t.Team, coalesce(b.len, 0)::INTEGER AS longest_unbeaten, b.start_date AS run_start
FROM (SELECT DISTINCT Div, Season, Team FROM team_match_rows) t
LEFT JOIN best b USING (Div, Season, Team)
