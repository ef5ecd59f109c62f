-- uses: team_match_rows
WITH days AS (SELECT DISTINCT Div, Season, match_date AS day FROM team_match_rows),
tables AS (
    SELECT d.Div, d.Season, d.day, t.Team,
           row_number() OVER (PARTITION BY d.Div, d.Season, d.day
                              ORDER BY sum(CASE result WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END) DESC,
                                       sum(scored - against) DESC, sum(scored) DESC, t.Team) AS place
    FROM days d JOIN team_match_rows t ON t.Div = d.Div AND t.Season = d.Season AND t.match_date <= d.day
    GROUP BY d.Div, d.Season, d.day, t.Team
), leaders AS (
    SELECT *, row_number() OVER (PARTITION BY Div, Season ORDER BY day)
              - row_number() OVER (PARTITION BY Div, Season, Team ORDER BY day) AS run
    FROM tables WHERE place = 1
), spells AS (
    SELECT Div, Season, Team, min(day) AS from_date, max(day) AS to_date, count(*) AS match_days FROM leaders GROUP BY Div, Season, Team, run
)
SELECT Div, Season, row_number() OVER (PARTITION BY Div, Season ORDER BY from_date)::INTEGER AS spell, Team, from_date, to_date, match_days
FROM spells
