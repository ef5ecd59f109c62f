-- uses: team_match_rows
WITH p AS (SELECT DISTINCT Div, Season, Team FROM team_match_rows),
ds AS (SELECT DISTINCT Div, Season FROM p),
best AS (
    SELECT Team, Season, arg_min(p.Div, {'t': d.tier, 'd': p.Div}) AS other_div
    FROM p LEFT JOIN divisions d ON d.Div = p.Div GROUP BY Team, Season
),
moves AS (
    SELECT c.Div, c.Season, c.Team, 'arrived' AS movement, c.Season - 1 AS look
    FROM p c
    JOIN ds prev ON prev.Div = c.Div AND prev.Season = c.Season - 1
    WHERE NOT EXISTS (SELECT 1 FROM p x WHERE x.Div = c.Div AND x.Season = c.Season - 1 AND x.Team = c.Team)
    UNION ALL
    SELECT o.Div, o.Season + 1, o.Team, 'left', o.Season + 1
    FROM p o
    JOIN ds nxt ON nxt.Div = o.Div AND nxt.Season = o.Season + 1
    WHERE NOT EXISTS (SELECT 1 FROM p x WHERE x.Div = o.Div AND x.Season = o.Season + 1 AND x.Team = o.Team)
)
SELECT m.Div, m.Season::INTEGER AS Season, m.Team, m.movement, b.other_div
FROM moves m LEFT JOIN best b ON b.Team = m.Team AND b.Season = m.look
