-- uses: all_division_standings
SELECT c.Div, c.Season, c.Team, c.TeamPosition, p.TeamPosition AS previous_position,
       p.TeamPosition - c.TeamPosition AS change
FROM all_division_standings c
LEFT JOIN all_division_standings p
       ON p.Div = c.Div AND p.Team = c.Team AND p.Season = c.Season - 1
