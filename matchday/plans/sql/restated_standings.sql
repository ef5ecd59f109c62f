-- uses: match_dates, validate_match_rows, normalize_team_names, all_division_standings
WITH m AS (
    SELECT DISTINCT ON (Match_ID) * FROM match_results ORDER BY Match_ID, loaded_at
), c AS (
    SELECT m.Div, m.Season, h.team AS home, a.team AS away, m.FTHG, m.FTAG
    FROM m
    JOIN normalize_team_names h ON h.raw_name = m.HomeTeam
    JOIN normalize_team_names a ON a.raw_name = m.AwayTeam
    ANTI JOIN validate_match_rows v ON v.Match_ID = m.Match_ID AND v.loaded_at = m.loaded_at
    WHERE h.team <> a.team
), g AS (
    SELECT Div, Season, Team, sum(scored - against)::BIGINT AS diff,
           round((count(*) FILTER (WHERE scored > against) / count(*) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS pct
    FROM (SELECT Div, Season, home AS Team, FTHG AS scored, FTAG AS against FROM c
          UNION ALL SELECT Div, Season, away, FTAG, FTHG FROM c)
    GROUP BY Div, Season, Team
), f AS (
    SELECT *, row_number() OVER (PARTITION BY Div, Season ORDER BY pct DESC, diff DESC, Team)::INTEGER AS place FROM g
)
SELECT Div, Season, Team, f.place AS first_position, l.TeamPosition AS latest_position,
       f.pct AS first_win_percentage, l.WinPercentage AS latest_win_percentage,
       f.diff AS first_goal_difference, l.GoalDifferentials AS latest_goal_difference
FROM f FULL JOIN all_division_standings l USING (Div, Season, Team)
WHERE (f.place, f.pct, f.diff) IS DISTINCT FROM (l.TeamPosition, l.WinPercentage, l.GoalDifferentials)
