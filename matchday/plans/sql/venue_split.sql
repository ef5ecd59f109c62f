-- uses: team_match_rows
SELECT Div, Season, Team, home_played, away_played, home_win_pct, away_win_pct,
       home_win_pct - away_win_pct AS gap
FROM (
    SELECT Div, Season, Team,
           count(*) FILTER (WHERE side = 'home')::BIGINT AS home_played,
           count(*) FILTER (WHERE side = 'away')::BIGINT AS away_played,
           CASE WHEN count(*) FILTER (WHERE side = 'home') > 0 THEN
               count(*) FILTER (WHERE side = 'home' AND result = 'W') / count(*) FILTER (WHERE side = 'home') * 100
           END AS home_win_pct,
           CASE WHEN count(*) FILTER (WHERE side = 'away') > 0 THEN
               count(*) FILTER (WHERE side = 'away' AND result = 'W') / count(*) FILTER (WHERE side = 'away') * 100
           END AS away_win_pct
    FROM team_match_rows GROUP BY Div, Season, Team
)
